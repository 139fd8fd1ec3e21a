"""The feature store: validity checks, the current vector per modality and
key, point-in-time views and quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fusionframe import DIMS
from fusionframe.functions import vectors as V
from fusionframe.operators.dedupe import latest_per_key
from fusionframe.operators.lines import count_if

STORE_KEYS = ("modality", "key")
STORE_ORDER = ("extracted_at", "feature_id")
STORE_COLUMNS = ["modality", "key", "vector", "feature_id", "extracted_at", "extractor"]


def drop_exact_repeats(features: DataFrame) -> DataFrame:
    """Exact repeated rows share their feature_id."""
    return features.dropDuplicates(["feature_id"])


def split_valid(features: DataFrame, dims: dict[str, int] = DIMS) -> tuple[DataFrame, DataFrame]:
    """(valid rows, invalid rows with a ``reason``: null, width or nonfinite)."""
    flagged = features.withColumn("reason", V.invalid_reason("vector", "modality", dims))
    return flagged.filter(F.col("reason").isNull()).drop("reason"), flagged.filter(F.col("reason").isNotNull())


def current_store(features: DataFrame, dims: dict[str, int] = DIMS, columns=STORE_COLUMNS) -> DataFrame:
    """One valid vector per (modality, key): latest extracted_at, ties to the
    larger feature_id. A stored all-zero vector is a valid entry."""
    valid, _ = split_valid(features.select(*columns), dims)
    return latest_per_key(valid, STORE_KEYS, STORE_ORDER)


def outdated_vectors(lines: DataFrame, features: DataFrame, dims: dict[str, int] = DIMS) -> DataFrame:
    """Vectors that are missing or older than what they were made from.

    ``lines`` holds key, blank, loaded_at and, of the line's clip, path and
    clip_modified_at. A line needs a text vector unless its sentence is blank,
    and audio and visual ones if it has a clip; the picture also depends on the
    line's end time. Only times and keys are shuffled, never vectors.
    """
    clip, has_clip = F.col("clip_modified_at"), F.col("path").isNotNull()
    needs = [("text", ~F.col("blank"), F.lit(None), F.col("loaded_at")), ("audio", has_clip, F.col("path"), clip), ("visual", has_clip, F.col("path"), F.greatest("loaded_at", clip))]
    each = F.array(*(F.struct(F.lit(m).alias("modality"), needed.alias("needed"), path.cast("string").alias("path"), time.alias("source_time")) for m, needed, path, time in needs))
    needed = lines.select("key", F.inline(each)).where("needed")
    valid, _ = split_valid(features, dims)
    held = valid.groupBy(*STORE_KEYS).agg(F.max("extracted_at").alias("extracted_at"))
    state = F.when(F.col("extracted_at").isNull(), "missing").when(F.col("extracted_at") < F.col("source_time"), "stale")
    return needed.join(held, list(STORE_KEYS), "left").select("key", "modality", state.alias("reason"), "path", "source_time").where("reason is not null")


def store_as_of(features: DataFrame, as_of, dims: dict[str, int] = DIMS) -> DataFrame:
    """The store as it stood at ``as_of``: only rows extracted at or before it."""
    past = features.filter(F.col("extracted_at") <= F.lit(as_of).cast("timestamp"))
    return current_store(past, dims)


def quality_report(features: DataFrame, dims: dict[str, int] = DIMS) -> DataFrame:
    """Per (modality, extractor): rows, exact repeats, null vectors, wrong
    widths, non-finite and all-zero vectors (repeats counted as they occur),
    and distinct keys. Flags are computed in the scan stage, so no vector is
    shuffled."""
    width = V.expected_width("modality", dims)
    v = F.col("vector")
    right = v.isNotNull() & width.isNotNull() & (F.size(v) == width)
    return features.groupBy("modality", "extractor").agg(
        F.count("*").alias("rows"),
        (F.count("*") - F.countDistinct("feature_id")).alias("exact_repeats"),
        count_if(v.isNull()).alias("null_vectors"),
        count_if(v.isNotNull() & ~right).alias("wrong_width"),
        count_if(right & ~V.all_finite(v)).alias("nonfinite"),
        count_if(right & V.all_zero(v)).alias("all_zero"),
        F.countDistinct("key").alias("keys"),
    )


def standardize_audio(features: DataFrame, width: int = DIMS["audio"]) -> DataFrame:
    """Each stored audio vector standardised within itself (zeros when bad)."""
    audio = drop_exact_repeats(features.filter(F.col("modality") == "audio"))
    return V.standardize_within(audio, "vector", width).select("feature_id", "key", "out", "ok")



DRIFT_QUANTILES = (0.5, 0.9, 0.99)


def cosine_distance(a: F.Column | str, b: F.Column | str) -> F.Column:
    """1 - cos(a, b) of two equally wide vectors, in double precision; null
    when either vector is all zero (no direction to compare)."""
    a, b = V._col(a), V._col(b)
    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")), F.lit(0.0), lambda s, x: s + x)
    na = F.sqrt(F.aggregate(a, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    nb = F.sqrt(F.aggregate(b, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    return F.when((na > 0) & (nb > 0), F.lit(1.0) - dot / (na * nb))


def extractor_drift(features: DataFrame, dims: dict[str, int] = DIMS, accuracy: int = 10_000) -> DataFrame:
    """How far stored vectors move when a key is extracted again by another
    extractor, per modality and pair of consecutive extractors.

    Per (modality, extractor, key) the current valid vector is taken (latest
    ``extracted_at``, ties to the larger ``feature_id``), so repeated
    extractions by one extractor collapse map-side. Per (modality, key) these
    current vectors are then ordered by time and each is compared with the
    one before it, which names the pair ``from_extractor -> to_extractor``.
    A key holds one row per extractor at that point, so the window stays
    small whatever the data size.

    Returns per modality and extractor pair: ``keys`` compared, ``undefined``
    (one side all zero), ``identical`` vectors, the exact mean and largest
    cosine distance and its approximate 50th, 90th and 99th percentiles
    (``percentile_approx`` with ``accuracy``; a sketch per group, so a
    modality holding most keys never gathers its distances in one task).
    """
    valid, _ = split_valid(features.select(*STORE_COLUMNS), dims)
    current = latest_per_key(valid, ("modality", "extractor", "key"), STORE_ORDER)
    w = Window.partitionBy("modality", "key").orderBy("extracted_at", "feature_id")
    pairs = (
        current.select("modality", "key", "extractor", "extracted_at", "feature_id", "vector")
        .withColumn("from_extractor", F.lag("extractor").over(w))
        .withColumn("from_vector", F.lag("vector").over(w))
        .filter(F.col("from_extractor").isNotNull())
        .select("modality", "from_extractor", F.col("extractor").alias("to_extractor"),
                cosine_distance("from_vector", "vector").alias("distance"),
                (F.col("from_vector") == F.col("vector")).alias("identical"))
    )
    q = F.percentile_approx("distance", list(DRIFT_QUANTILES), accuracy)
    out = pairs.groupBy("modality", "from_extractor", "to_extractor").agg(
        F.count("*").alias("keys"),
        count_if(F.col("distance").isNull()).alias("undefined"),
        count_if(F.col("identical")).alias("identical"),
        F.avg("distance").alias("mean_distance"),
        q.alias("_q"),
        F.max("distance").alias("max_distance"),
    )
    return out.select(
        "modality", "from_extractor", "to_extractor", "keys", "undefined", "identical", "mean_distance",
        *[F.col("_q")[i].alias(f"p{int(round(p * 100))}_distance") for i, p in enumerate(DRIFT_QUANTILES)],
        "max_distance",
    )
