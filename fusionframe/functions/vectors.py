"""Checks and arithmetic on stored feature vectors (``array<float>``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fusionframe import DIMS

STD_EPS = 1e-9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def expected_width(modality: Column | str, dims: dict[str, int] = DIMS) -> Column:
    m = _col(modality)
    out = None
    for name, width in dims.items():
        out = (F.when(m == name, F.lit(width)) if out is None else out.when(m == name, F.lit(width)))
    return out


def all_finite(vector: Column | str) -> Column:
    """Whether no value is NaN or infinite. Three searches through the array, as a function per value takes many times as long."""
    nan, above, below = (F.array_contains(_col(vector), F.lit(x).cast("float")) for x in (float("nan"), float("inf"), float("-inf")))
    return ~(nan | above | below)


def all_zero(vector: Column | str) -> Column:
    return F.forall(_col(vector), lambda x: x == 0)


def invalid_reason(vector: Column | str, modality: Column | str, dims: dict[str, int] = DIMS) -> Column:
    """Why a stored vector cannot be used: 'null', 'width', 'nonfinite', else null."""
    v = _col(vector)
    width = expected_width(modality, dims)
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(width.isNull() | (F.size(v) != width), F.lit("width"))
        .when(~all_finite(v), F.lit("nonfinite"))
    )


def zeros(width: int) -> Column:
    return F.array_repeat(F.lit(0.0).cast("float"), width)


def standardize_within(df, vector: str, width: int, out: str = "out", ok: str = "ok"):
    """Standardise a vector within itself: (x - mean) / (std + 1e-9) with the
    population std, as columns ``out`` and ``ok``; null, wrong-width,
    non-finite or constant input gives zeros and ``ok`` false.

    Mean and std are computed once per row in their own columns, so each
    element costs O(1) work.
    """
    v = F.col(vector)
    xs = F.transform(v, lambda x: x.cast("double"))
    n = F.size(v).cast("double")
    good = v.isNotNull() & (F.size(v) == width) & all_finite(v)
    staged = df.withColumn("_xs", F.when(good, xs)).withColumn(
        "_mean", F.aggregate("_xs", F.lit(0.0), lambda a, x: a + x) / n
    )
    staged = staged.withColumn(
        "_std", F.sqrt(F.aggregate("_xs", F.lit(0.0), lambda a, x: a + (x - F.col("_mean")) * (x - F.col("_mean"))) / n)
    ).withColumn("_const", F.forall("_xs", lambda x: x == F.element_at(F.col("_xs"), 1)))
    is_ok = F.coalesce(good & ~F.col("_const"), F.lit(False))
    scaled = F.transform("_xs", lambda x: ((x - F.col("_mean")) / (F.col("_std") + F.lit(STD_EPS))).cast("float"))
    return (
        staged.withColumn(out, F.when(is_ok, scaled).otherwise(zeros(width)))
        .withColumn(ok, is_ok)
        .drop("_xs", "_mean", "_std", "_const")
    )
