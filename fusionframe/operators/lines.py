"""Cleaning exported dialogue lines into metadata, and reports over them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fusionframe.functions import keys as K
from fusionframe.functions import parsing as P
from fusionframe.operators.dedupe import latest_per_key

CLEAN_COLUMNS = [
    "line_id", "key", "scene", "is_utterance", "sentence", "blank", "label",
    "end_seconds", "speaker", "show", "recorded_at", "loaded_at",
]

LATEST_ORDER = ("loaded_at", "line_id")


def drop_exact_repeats(lines: DataFrame) -> DataFrame:
    """Exact repeated exports share their line_id, so one row per line_id."""
    return lines.dropDuplicates(["line_id"])


def split_quarantine(lines: DataFrame, key: str = "key") -> tuple[DataFrame, DataFrame]:
    """(rows with a usable key, rows whose key is null or only white space)."""
    bad = P.is_blank_key(key)
    quarantine = lines.filter(bad).withColumn("reason", F.when(F.col(key).isNull(), "null_key").otherwise("blank_key"))
    return lines.filter(~bad), quarantine


def derive_line_columns(df: DataFrame) -> DataFrame:
    """Scene, utterance flag, transcript, blank flag, label and end seconds."""
    return (
        df.withColumn("scene", K.scene_primary("key"))
        .withColumn("is_utterance", K.is_utterance("key"))
        .withColumn("sentence", P.clean_sentence("sentence"))
        .withColumn("blank", P.is_blank("sentence"))
        .withColumn("label", P.clean_label("sarcasm"))
        .withColumn("end_seconds", P.end_seconds("end_time"))
    )


METADATA_LINE_COLUMNS = [
    "key", "scene", "is_utterance", "sentence", "blank", "label", "end_seconds", "speaker", "show",
]


def metadata_lines(metadata: DataFrame) -> DataFrame:
    """Rows of a metadata file (see ``sources.metadata.read_metadata``) with
    the derived scene, utterance flag, transcript, blank flag, label and end
    seconds. Every row is kept, as the per-file scripts keep them; rows with
    a null key get a null scene and are not utterances."""
    return derive_line_columns(metadata).select(*METADATA_LINE_COLUMNS)


def current_lines(lines: DataFrame) -> DataFrame:
    """The current raw row per key (latest loaded_at, ties to larger line_id),
    for keys that are not null or blank."""
    good, _ = split_quarantine(lines)
    return latest_per_key(good, ["key"], LATEST_ORDER)


def clean_lines(lines: DataFrame, keep_all: bool = False) -> DataFrame:
    """One clean metadata row per key.

    Null and blank keys are left out (see ``split_quarantine``). Per key the
    row with the latest ``loaded_at`` wins, ties to the larger ``line_id``;
    exact repeats collapse. With ``keep_all`` every input column passes through,
    else the standard clean columns are returned.
    """
    out = derive_line_columns(current_lines(lines))
    return out if keep_all else out.select(*CLEAN_COLUMNS)


def utterances(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("is_utterance"))


def label_corrections(lines: DataFrame) -> DataFrame:
    """Keys exported more than once with different content: first and current
    label and whether label or sentence changed.

    One aggregate per key gives the version count and the first and current
    row (``min_by``/``max_by`` over loaded_at, then line_id), so the lines are
    shuffled once by key, combined map-side.
    """
    rows = drop_exact_repeats(lines.filter(F.col("key").isNotNull())).withColumn("label", P.clean_label("sarcasm"))
    content = F.struct("label", "sentence")
    order = F.struct(*LATEST_ORDER)
    per_key = rows.groupBy("key").agg(
        F.count("*").alias("versions"),
        F.min_by(content, order).alias("_first"),
        F.max_by(content, order).alias("_current"),
    )
    return per_key.filter(F.col("versions") >= 2).select(
        "key", "versions",
        F.col("_first.label").alias("first_label"), F.col("_current.label").alias("current_label"),
        (F.col("_first.label") != F.col("_current.label")).alias("label_changed"),
        (~F.col("_first.sentence").eqNullSafe(F.col("_current.sentence"))).alias("sentence_changed"),
    )


def duplicate_keys(lines: DataFrame) -> DataFrame:
    """Keys on more than one raw row: rows, distinct rows, exact repeats,
    distinct line ids and distinct clean labels."""
    keyed = lines.filter(F.col("key").isNotNull())
    per_row = keyed.groupBy(*keyed.columns).agg(F.count("*").alias("_n"))
    per_row = per_row.withColumn("_label", P.clean_label("sarcasm"))
    out = per_row.groupBy("key").agg(
        F.sum("_n").alias("rows"),
        F.count("*").alias("distinct_rows"),
        F.countDistinct("line_id").alias("distinct_line_ids"),
        F.countDistinct("_label").alias("distinct_labels"),
    )
    return out.filter("rows > 1").select(
        "key", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("exact_repeats"),
        "distinct_line_ids", "distinct_labels",
    )


def count_if(cond) -> F.Column:
    """Rows where ``cond`` holds, as a bigint (0 when none)."""
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def end_time_report(lines: DataFrame) -> DataFrame:
    """Per source file: rows, missing, parsed, failed, negative and parsed times
    whose last part (of two or three) is 60 or more."""
    t = P.strip_space("end_time")
    missing = F.col("end_time").isNull() | (t == "")
    secs = P.end_seconds("end_time")
    parts = P.time_part_count("end_time")
    over = secs.isNotNull() & (parts >= 2) & (P.last_time_part("end_time") >= 60)
    return lines.groupBy("source_file").agg(
        F.count("*").alias("rows"),
        count_if(missing).alias("missing"),
        count_if(secs.isNotNull()).alias("parsed"),
        count_if(~missing & secs.isNull()).alias("failed"),
        count_if(secs < 0).alias("negative"),
        count_if(over).alias("over_minute_part"),
    )


def sarcasm_rate_by_speaker(clean: DataFrame) -> DataFrame:
    u = utterances(clean)
    return u.groupBy("show", "speaker").agg(
        F.count("*").alias("utterances"),
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("bigint").alias("sarcastic"),
    ).withColumn("rate", F.col("sarcastic") / F.col("utterances"))


CONTEXT_CHUNK = 1024


def utterance_context(clean: DataFrame) -> DataFrame:
    """Each utterance with the sentences of its scene's context lines, ordered
    by turn number (the text after ``<scene>_c_`` read as an integer), ties by
    key, joined with newlines.

    A scene may hold a large share of all context lines, so sentences are
    first joined per (scene, block of turns) and then the block texts per scene;
    no single step sorts the whole scene as individual rows.
    """
    u = utterances(clean).select("key", "scene")
    # Every prefix that ends before an occurrence of '_c_' is a candidate scene; occurrences may overlap.
    prefixes = F.transform(
        F.filter(F.sequence(F.lit(1), F.length("key")), lambda i: F.substr(F.col("key"), i, F.lit(len(K.CONTEXT_MARK))) == K.CONTEXT_MARK),
        lambda i: F.left(F.col("key"), i - 1),
    )
    ctx = (
        clean.filter(F.col("key").contains(K.CONTEXT_MARK))
        .select(F.col("key").alias("ckey"), F.col("sentence").alias("csentence"),
                F.explode(prefixes).alias("cscene"))
        .withColumn("turn", F.expr("try_cast(substring(ckey, length(cscene) + 4) AS BIGINT)"))
        .withColumn("_null_turn", F.col("turn").isNull())
        .withColumn("chunk", F.when(F.col("turn").isNotNull(), F.floor(F.col("turn") / CONTEXT_CHUNK)))
    )
    ctx = ctx.join(u.select(F.col("scene").alias("cscene")).distinct(), "cscene", "left_semi")
    blocks = ctx.groupBy("cscene", "_null_turn", "chunk").agg(
        F.count("*").alias("n"),
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("turn", "ckey", "csentence"))),
                lambda s: F.coalesce(s["csentence"], F.lit("")),
            ),
            "\n",
        ).alias("text"),
    )
    per_scene = blocks.groupBy("cscene").agg(
        F.sum("n").alias("turns"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_null_turn", "chunk", "text"))), lambda s: s["text"]),
            "\n",
        ).alias("context"),
    )
    joined = u.join(per_scene, u.scene == per_scene.cscene, "left")
    return joined.select(
        "key",
        F.coalesce(F.col("turns"), F.lit(0)).cast("bigint").alias("turns"),
        F.coalesce(F.col("context"), F.lit("")).alias("context"),
    )
