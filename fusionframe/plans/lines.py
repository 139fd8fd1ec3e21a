"""Jobs over exported dialogue lines. Each takes a session and the folder that
holds the tables and returns the result DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fusionframe.functions import keys as K
from fusionframe.functions import parsing as P
from fusionframe.operators import lines as L
from fusionframe.operators import profiling
from fusionframe.session import source_dir
from fusionframe.sources import metadata as M
from fusionframe.sources.tables import read_table
from fusionframe.sources.versioned import VersionedTable


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dialogue_lines")


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.clean_lines(_lines(spark, data_dir))


def write_clean_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write the clean table and the quarantine of null or blank keys.

    Both are versioned tables: readers keep the last whole version while a new
    one is written, and a rerun gives the same rows. Returns the clean table
    as read back.
    """
    spark = lines.sparkSession
    good, quarantine = L.split_quarantine(lines)
    clean = L.derive_line_columns(L.latest_per_key(good, ["key"], L.LATEST_ORDER)).select(*L.CLEAN_COLUMNS)
    VersionedTable(spark, os.path.join(out_dir, "quarantine")).commit(L.drop_exact_repeats(quarantine))
    table = VersionedTable(spark, os.path.join(out_dir, "clean"))
    return table.read(table.commit(clean))


def ingest_dialogue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean metadata, one row per key, written to the work folder."""
    return write_clean_lines(_lines(spark, data_dir), source_dir(spark, "ingest_dialogue_lines", data_dir))


def export_metadata_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean lines written as a metadata CSV (header ``KEY, SENTENCE,
    SPEAKER, SHOW, END_TIME, Sarcasm``; end times in seconds, labels 0/1) for
    the per-file scripts and other tools, then read back with the metadata
    reader and derived again, so the result shows what those tools will see.
    """
    out = os.path.join(source_dir(spark, "export_metadata_csv", data_dir), "metadata_csv")
    M.write_metadata(clean_table(spark, data_dir), out, end_time="end_seconds")
    return L.metadata_lines(M.read_metadata(spark, out))


def with_scene(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _lines(spark, data_dir)
    return df.select("line_id", "key", K.scene_primary("key").alias("scene_primary"),
                     K.scene_helper("key").alias("scene_helper"))


def filter_utterances(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).filter(K.is_utterance("key")).select("line_id", "key")


def with_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).select("line_id", P.clean_label("sarcasm").alias("label"))


def with_end_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return _lines(spark, data_dir).select("line_id", P.end_seconds("end_time").alias("end_seconds"))


def with_transcript(spark: SparkSession, data_dir: str) -> DataFrame:
    s = P.clean_sentence("sentence")
    return _lines(spark, data_dir).select("line_id", s.alias("sentence"), P.is_blank(s).alias("blank"))


def label_corrections_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.label_corrections(_lines(spark, data_dir))


def duplicate_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.duplicate_keys(_lines(spark, data_dir))


def end_time_parse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.end_time_report(_lines(spark, data_dir))


def sarcasm_rate_by_speaker(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.sarcasm_rate_by_speaker(clean_table(spark, data_dir))


def utterance_context_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.utterance_context(clean_table(spark, data_dir))


def end_seconds_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.end_seconds_quantiles(clean_table(spark, data_dir))


def approx_distinct_keys_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_keys_by_day(_lines(spark, data_dir))


def select_keys(spark: SparkSession, data_dir: str, set_name: str = "holdout_2026q1") -> DataFrame:
    """Clean utterance lines whose key is listed (exactly) in a named key set."""
    from fusionframe.operators.assemble import select_keys as pick

    keys = read_table(spark, data_dir, "key_sets").filter(F.col("set_name") == set_name)
    clean = clean_table(spark, data_dir)
    return pick(L.utterances(clean), keys).select("key", "label")


def tokenize_text(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """64 token ids and an attention mask for every clean line's sentence, by the
    text encoder's tokenizer file (default: ``byte_bpe_50k.json`` in the folder
    that TOKENIZER_DIR names)."""
    from fusionframe.operators.text import tokenize_with

    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return tokenize_with(clean_table(spark, data_dir).select("key", "sentence"), path).select(
        "key", "input_ids", "attention_mask")


# DuckDB SQL that states what the line jobs return, over the raw
# ``dialogue_lines`` (and ``key_sets``) tables registered as views. Tests run
# it next to the Spark job and compare the rows.

# Unicode white space as one regular-expression class.
WHITE_SPACE_CLASS = r"[\s\x{0B}\x{85}\p{Z}]"
# A decimal number with optional sign, fraction and exponent.
DECIMAL_REGEX = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"

def _strip(column: str) -> str:
    return f"regexp_replace({column}, '^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$', '', 'g')"


LABEL_SQL = (
    "coalesce(CASE WHEN regexp_full_match(" + _strip("sarcasm") + f", '{DECIMAL_REGEX}') "
    "THEN TRY_CAST(trunc(CAST(" + _strip("sarcasm") + " AS DOUBLE)) AS INTEGER) END, 0)"
)
END_SECONDS_SQL = (
    "CASE WHEN end_time IS NOT NULL AND len(string_split(" + _strip("end_time") + ", ':')) <= 3 "
    "AND list_bool_and(list_transform(string_split(" + _strip("end_time") + ", ':'), "
    f"lambda x: regexp_full_match(x, '{DECIMAL_REGEX}'))) "
    "THEN list_reduce(list_prepend(0.0::DOUBLE, list_transform(string_split(" + _strip("end_time")
    + ", ':'), lambda x: CAST(x AS DOUBLE))), lambda a, b: a * 60 + b) END"
)
SENTENCE_SQL = (
    "CASE WHEN sentence IS NULL OR sentence IN ('NA', 'N/A', 'NULL', 'null', 'None', 'NaN', 'nan', 'n/a', '<NA>') "
    "THEN '' ELSE sentence END"
)
SCENE_PRIMARY_SQL = (
    "CASE WHEN suffix(key, '_u') THEN left(key, length(key) - 2) "
    "WHEN contains(key, '_c_') THEN split_part(key, '_c_', 1) ELSE key END"
)

SCENES_BY_BOTH_RULES_SQL = f"""
SELECT line_id, key,
  {SCENE_PRIMARY_SQL} AS scene_primary,
  CASE WHEN contains(key, '_c_') THEN split_part(key, '_c_', 1)
       WHEN suffix(key, '_u') THEN left(key, length(key) - 2)
       WHEN contains(key, '_') THEN split_part(key, '_', 1) || '_' || split_part(key, '_', 2)
       ELSE key END AS scene_helper
FROM dialogue_lines
"""

UTTERANCE_LINES_SQL = "SELECT line_id, key FROM dialogue_lines WHERE suffix(key, '_u')"

CLEAN_LABELS_SQL = f"SELECT line_id, {LABEL_SQL} AS label FROM dialogue_lines"

END_SECONDS_PER_LINE_SQL = f"SELECT line_id, {END_SECONDS_SQL} AS end_seconds FROM dialogue_lines"

TRANSCRIPTS_SQL = f"""
SELECT line_id, {SENTENCE_SQL} AS sentence,
       regexp_full_match({SENTENCE_SQL}, '{WHITE_SPACE_CLASS}*') AS blank
FROM dialogue_lines
"""

CLEAN_LINES_SQL = f"""
WITH good AS (
  SELECT DISTINCT * FROM dialogue_lines
  WHERE key IS NOT NULL AND NOT regexp_full_match(key, '{WHITE_SPACE_CLASS}*')
), latest AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY loaded_at DESC, line_id DESC) AS rn FROM good
)
SELECT line_id, key, {SCENE_PRIMARY_SQL} AS scene, suffix(key, '_u') AS is_utterance,
       {SENTENCE_SQL} AS sentence,
       regexp_full_match({SENTENCE_SQL}, '{WHITE_SPACE_CLASS}*') AS blank,
       {LABEL_SQL} AS label, {END_SECONDS_SQL} AS end_seconds,
       speaker, "show", recorded_at, loaded_at
FROM latest WHERE rn = 1
"""

LABEL_CORRECTIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM dialogue_lines WHERE key IS NOT NULL),
l AS (
  SELECT key, sentence, {LABEL_SQL} AS label,
         row_number() OVER (PARTITION BY key ORDER BY loaded_at, line_id) AS first_rank,
         row_number() OVER (PARTITION BY key ORDER BY loaded_at DESC, line_id DESC) AS last_rank,
         count(*) OVER (PARTITION BY key) AS versions
  FROM d
)
SELECT f.key, f.versions, f.label AS first_label, c.label AS current_label,
       f.label <> c.label AS label_changed,
       f.sentence IS DISTINCT FROM c.sentence AS sentence_changed
FROM l f JOIN l c ON f.key = c.key AND f.first_rank = 1 AND c.last_rank = 1
WHERE f.versions >= 2
"""

DUPLICATE_KEYS_SQL = f"""
WITH r AS (SELECT key, count(*) AS rows FROM dialogue_lines WHERE key IS NOT NULL GROUP BY key),
d AS (
  SELECT key, count(*) AS distinct_rows, count(DISTINCT line_id) AS distinct_line_ids,
         count(DISTINCT {LABEL_SQL}) AS distinct_labels
  FROM (SELECT DISTINCT * FROM dialogue_lines WHERE key IS NOT NULL) GROUP BY key
)
SELECT r.key, r.rows, d.distinct_rows, r.rows - d.distinct_rows AS exact_repeats,
       d.distinct_line_ids, d.distinct_labels
FROM r JOIN d USING (key) WHERE r.rows > 1
"""

END_TIME_REPORT_SQL = f"""
WITH t AS (
  SELECT source_file,
         end_time IS NULL OR {_strip("end_time")} = '' AS missing,
         {END_SECONDS_SQL} AS secs,
         len(string_split({_strip("end_time")}, ':')) AS parts,
         TRY_CAST(string_split({_strip("end_time")}, ':')[-1] AS DOUBLE) AS last_part
  FROM dialogue_lines
)
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE missing) AS missing,
       count(*) FILTER (WHERE secs IS NOT NULL) AS parsed,
       count(*) FILTER (WHERE NOT missing AND secs IS NULL) AS failed,
       count(*) FILTER (WHERE secs < 0) AS negative,
       count(*) FILTER (WHERE secs IS NOT NULL AND parts >= 2 AND last_part >= 60) AS over_minute_part
FROM t GROUP BY source_file
"""

SARCASM_RATE_SQL = f"""
SELECT "show", speaker, count(*) AS utterances,
       count(*) FILTER (WHERE label = 1) AS sarcastic,
       count(*) FILTER (WHERE label = 1) / count(*) AS rate
FROM ({CLEAN_LINES_SQL}) WHERE is_utterance GROUP BY "show", speaker
"""

UTTERANCE_CONTEXT_SQL = f"""
WITH c AS ({CLEAN_LINES_SQL}),
u AS (SELECT key, scene FROM c WHERE is_utterance),
ctx AS (
  SELECT u.key AS ukey, c.key AS ckey, c.sentence,
         TRY_CAST(substr(c.key, length(u.scene) + 4) AS BIGINT) AS turn
  FROM u JOIN c ON starts_with(c.key, u.scene || '_c_')
)
SELECT u.key, count(ctx.ckey) AS turns,
       coalesce(string_agg(ctx.sentence, chr(10) ORDER BY ctx.turn NULLS LAST, ctx.ckey), '') AS context
FROM u LEFT JOIN ctx ON ctx.ukey = u.key GROUP BY u.key
"""

SELECTED_KEYS_SQL = f"""
SELECT key, label FROM ({CLEAN_LINES_SQL})
WHERE is_utterance AND key IN (SELECT key FROM key_sets WHERE set_name = 'holdout_2026q1' AND key IS NOT NULL)
"""
