"""Jobs over the feature store and assembled examples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fusionframe import DIMS, MODALITIES
from fusionframe.operators import assemble as A
from fusionframe.operators import features as FS
from fusionframe.operators.lines import utterances
from fusionframe.operators.media import resolve
from fusionframe.plans.lines import CLEAN_LINES_SQL, clean_table
from fusionframe.plans.media import CURRENT_CLIPS_SQL, RESOLVED_LINES_SQL
from fusionframe.session import source_dir
from fusionframe.sources import feature_store
from fusionframe.sources.tables import read_table

DEFAULT_AS_OF = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_vectors")


def current_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return FS.current_store(_features(spark, data_dir))


def examples(spark: SparkSession, data_dir: str, with_vectors: bool = True, one_shuffle: bool = False) -> DataFrame:
    """Assembled examples of every clean utterance (``one_shuffle``: see ``assemble_examples``).

    The valid stored rows go straight into the per-key pivot, whose filtered
    ``max_by`` keeps the latest vector per modality, so vectors are shuffled
    once instead of once for the current store and again for the pivot.
    """
    return examples_of(utterances(clean_table(spark, data_dir)).select("key", "label", "show"), spark, data_dir, with_vectors, one_shuffle)


def examples_of(lines: DataFrame, spark: SparkSession, data_dir: str, with_vectors: bool = True, one_shuffle: bool = False) -> DataFrame:
    """Assembled examples of some lines, with all of their columns."""
    valid, _ = FS.split_valid(_features(spark, data_dir).select(*FS.STORE_COLUMNS), DIMS)
    return A.assemble_examples(lines, valid, DIMS, with_vectors, one_shuffle)


EXAMPLE_COLUMNS = ["key", "scene", "label", *MODALITIES, *[f"{m}_source" for m in MODALITIES]]


def assemble_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return examples(spark, data_dir).select(*EXAMPLE_COLUMNS)


def modality_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.modality_coverage(examples(spark, data_dir, with_vectors=False))


def feature_store_as_of(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    s = FS.store_as_of(_features(spark, data_dir), as_of)
    return s.select("modality", "key", "feature_id", "extracted_at", "vector")


def feature_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return FS.quality_report(_features(spark, data_dir))


def feature_drift_by_extractor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per modality, how far the vectors of keys re-extracted by a newer
    extractor moved from their older version (cosine distance: count, mean,
    percentiles, largest), to judge an extractor before switching the store
    and retraining on it."""
    return FS.extractor_drift(_features(spark, data_dir))


def standardize_audio_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return FS.standardize_audio(_features(spark, data_dir))


def upsert_feature_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extracted vectors into the store kept in the work folder.

    The store is versioned: each merge writes its own rows, partitioned by
    modality, as a new version, and invalid rows go to a quarantine table with their reason.
    Rerunning with the same input yields an identical store.
    """
    store = feature_store.FeatureStore(spark, source_dir(spark, "feature_store", data_dir))
    store.upsert(_features(spark, data_dir))
    return store.read().select(*FS.STORE_COLUMNS)


def import_feature_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors kept as one file each, moved into a feature store."""
    store = feature_store.FeatureStore(spark, source_dir(spark, "imported_features", data_dir))
    return feature_store.import_feature_files(read_table(spark, data_dir, "feature_files"), store)


def plan_reextraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors to extract: those a clean line needs and that are missing or older than the line or its clip."""
    lines = clean_table(spark, data_dir).select("key", "scene", "blank", "loaded_at")
    return FS.outdated_vectors(resolve(lines, read_table(spark, data_dir, "clips"), extra=("modified_at",)), _features(spark, data_dir))


# DuckDB SQL that states what the feature-store jobs return, over the raw
# ``feature_vectors`` and ``dialogue_lines`` tables registered as views.
# Tests compare the jobs with it.

WIDTH_SQL = "CASE modality WHEN 'text' THEN 768 WHEN 'audio' THEN 64 WHEN 'visual' THEN 512 END"
FINITE_SQL = "list_bool_and(list_transform(vector, lambda x: isfinite(x)))"
VALID_VECTOR_SQL = f"(vector IS NOT NULL AND len(vector) = {WIDTH_SQL} AND {FINITE_SQL})"

CURRENT_STORE_SQL = f"""
SELECT modality, key, vector, feature_id, extracted_at, extractor FROM (
  SELECT *, row_number() OVER (PARTITION BY modality, key ORDER BY extracted_at DESC, feature_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM feature_vectors) WHERE {VALID_VECTOR_SQL}
) WHERE rn = 1
"""

STORE_AS_OF_SQL = f"""
SELECT modality, key, feature_id, extracted_at, vector FROM (
  SELECT *, row_number() OVER (PARTITION BY modality, key ORDER BY extracted_at DESC, feature_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM feature_vectors WHERE extracted_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00')
  WHERE {VALID_VECTOR_SQL}
) WHERE rn = 1
"""

FEATURE_QUALITY_SQL = f"""
WITH d AS (
  SELECT modality, extractor, count(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM feature_vectors) GROUP BY ALL
)
SELECT f.modality, f.extractor, count(*) AS rows, count(*) - max(d.distinct_rows) AS exact_repeats,
  count(*) FILTER (WHERE vector IS NULL) AS null_vectors,
  count(*) FILTER (WHERE vector IS NOT NULL AND len(vector) <> {WIDTH_SQL}) AS wrong_width,
  count(*) FILTER (WHERE len(vector) = {WIDTH_SQL} AND NOT {FINITE_SQL}) AS nonfinite,
  count(*) FILTER (WHERE len(vector) = {WIDTH_SQL} AND list_bool_and(list_transform(vector, lambda x: x = 0))) AS all_zero,
  count(DISTINCT key) AS keys
FROM feature_vectors f JOIN d USING (modality, extractor) GROUP BY ALL
"""

STANDARDIZED_AUDIO_SQL = f"""
WITH a AS (
  SELECT feature_id, key, vector, {VALID_VECTOR_SQL} AND len(list_distinct(vector)) > 1 AS ok
  FROM (SELECT DISTINCT * FROM feature_vectors WHERE modality = 'audio')
), s AS (
  SELECT *, list_avg(list_transform(vector, lambda x: CAST(x AS DOUBLE))) AS m FROM a
), t AS (
  SELECT *, sqrt(list_avg(list_transform(vector, lambda x: (CAST(x AS DOUBLE) - m) ** 2))) AS sd FROM s
)
SELECT feature_id, key,
  CASE WHEN ok THEN list_transform(vector, lambda x: CAST((CAST(x AS DOUBLE) - m) / (sd + 1e-9) AS FLOAT))
       ELSE list_transform(range(64), lambda i: CAST(0 AS FLOAT)) END AS out,
  coalesce(ok, false) AS ok
FROM t
"""

EXAMPLES_SQL = f"""
WITH u AS (SELECT key, scene, label, "show" FROM ({CLEAN_LINES_SQL}) WHERE is_utterance),
s AS ({CURRENT_STORE_SQL}),
e AS (
  SELECT u.*,
    coalesce(tk.vector, ts.vector, list_transform(range(768), lambda i: CAST(0 AS FLOAT))) AS text,
    coalesce(ak.vector, as_.vector, list_transform(range(64), lambda i: CAST(0 AS FLOAT))) AS audio,
    coalesce(vk.vector, vs.vector, list_transform(range(512), lambda i: CAST(0 AS FLOAT))) AS visual,
    CASE WHEN tk.key IS NOT NULL THEN 'key' WHEN ts.key IS NOT NULL THEN 'scene' ELSE 'zero' END AS text_source,
    CASE WHEN ak.key IS NOT NULL THEN 'key' WHEN as_.key IS NOT NULL THEN 'scene' ELSE 'zero' END AS audio_source,
    CASE WHEN vk.key IS NOT NULL THEN 'key' WHEN vs.key IS NOT NULL THEN 'scene' ELSE 'zero' END AS visual_source
  FROM u
  LEFT JOIN s tk ON tk.modality = 'text' AND tk.key = u.key
  LEFT JOIN s ts ON ts.modality = 'text' AND ts.key = u.scene
  LEFT JOIN s ak ON ak.modality = 'audio' AND ak.key = u.key
  LEFT JOIN s as_ ON as_.modality = 'audio' AND as_.key = u.scene
  LEFT JOIN s vk ON vk.modality = 'visual' AND vk.key = u.key
  LEFT JOIN s vs ON vs.modality = 'visual' AND vs.key = u.scene
)
SELECT * FROM e
"""

ASSEMBLED_EXAMPLES_SQL = f"""
SELECT key, scene, label, text, audio, visual, text_source, audio_source, visual_source FROM ({EXAMPLES_SQL})
"""

MODALITY_COVERAGE_SQL = f"""
WITH e AS ({EXAMPLES_SQL}),
m AS (
  SELECT "show", 'text' AS modality, text_source AS src,
         text_source = 'zero' AND audio_source = 'zero' AND visual_source = 'zero' AS none FROM e
  UNION ALL SELECT "show", 'audio', audio_source,
         text_source = 'zero' AND audio_source = 'zero' AND visual_source = 'zero' FROM e
  UNION ALL SELECT "show", 'visual', visual_source,
         text_source = 'zero' AND audio_source = 'zero' AND visual_source = 'zero' FROM e
)
SELECT "show", modality, count(*) AS utterances,
  count(*) FILTER (WHERE src = 'key') AS by_key,
  count(*) FILTER (WHERE src = 'scene') AS by_scene,
  count(*) FILTER (WHERE src = 'zero') AS zero,
  count(*) FILTER (WHERE none) AS all_missing
FROM m GROUP BY ALL
"""

OUTDATED_VECTORS_SQL = f"""
WITH l AS (
  SELECT r.key, r.blank, r.path, c.loaded_at, m.modified_at
  FROM ({RESOLVED_LINES_SQL}) r JOIN ({CLEAN_LINES_SQL}) c USING (key) LEFT JOIN ({CURRENT_CLIPS_SQL}) m USING (path)
), needed AS (
  SELECT key, 'text' AS modality, NULL AS path, loaded_at AS source_time FROM l WHERE NOT blank
  UNION ALL SELECT key, 'audio', path, modified_at FROM l WHERE path IS NOT NULL
  UNION ALL SELECT key, 'visual', path, greatest(loaded_at, modified_at) FROM l WHERE path IS NOT NULL
)
SELECT n.key, n.modality, CASE WHEN s.key IS NULL THEN 'missing' ELSE 'stale' END AS reason, n.path, n.source_time
FROM needed n LEFT JOIN ({CURRENT_STORE_SQL}) s USING (key, modality)
WHERE s.key IS NULL OR s.extracted_at < n.source_time
"""
