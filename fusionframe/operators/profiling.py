"""Approximate profiles of the clean metadata: quantiles and distinct counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.25, 0.5, 0.75, 0.99)
QUANTILE_ACCURACY = 1000
"""``percentile_approx`` accuracy: rank error at most n / 1000."""

DISTINCT_RSD = 0.01
"""HyperLogLog++ relative standard deviation; 2.5 sigma stays under 5 %."""


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def end_seconds_quantiles(clean: DataFrame, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    vals = clean.filter(F.col("end_seconds").isNotNull())
    q = F.percentile_approx("end_seconds", list(quantiles), accuracy)
    out = vals.groupBy("show").agg(F.count("*").alias("n"), q.alias("_q"))
    names = [f"q{int(round(p * 100))}" for p in quantiles]
    return out.select("show", "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def distinct_keys_by_day(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    return (
        lines.withColumn("day", utc_date("loaded_at"))
        .groupBy("day")
        .agg(F.count("*").alias("rows"), F.approx_count_distinct("key", rsd).alias("keys"))
    )
