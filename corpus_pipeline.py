"""From raw documents to token ids, one stage after another.

Each stage takes the documents that the one before it has kept, as a table, and
returns those that it keeps with the columns of ``documents``; the last one
returns token ids. Every stage's result is written to the shared work folder, so
a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fusionframe.llm.hyper_minhash import near_duplicates
from fusionframe.llm.ownership import mask_secrets
from fusionframe.llm.positional_index import contamination
from fusionframe.llm.word_bpe import encode_documents, tokenizer_path
from fusionframe.llm.word_vectors import held_out, with_quality
from fusionframe.session import written
from fusionframe.sources.tables import read_table

ROW = "_row"


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely junk than not, judging by the labelled ones."""
    labels = read_table(spark, data_dir, "labels").where(~held_out())
    return with_quality(docs, labels, "_quality").where("_quality >= 0.5").drop("_quality")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, as a table: ids may be missing or repeated."""
    return written(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


def texts_by_row(rows: DataFrame) -> DataFrame:
    return rows.select(F.col(ROW).alias("doc_id"), "text")


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group that shares 80 % of its runs of five words; of rows with one doc_id, the first."""
    rows = numbered(docs)
    found = written(near_duplicates(texts_by_row(rows)).select(F.col("doc_id").alias(ROW), "component_id", "kept"), "near-copies")
    groups = found.where("not kept").select("component_id").distinct()
    members = found.join(groups, "component_id").join(rows.select(ROW, "doc_id"), ROW)
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW].alias("first"))
    copies = members.join(first, "component_id").where(F.col(ROW) != F.col("first")).select(ROW)
    return rows.join(copies, ROW, "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item, or a whole shorter item."""
    rows = numbered(docs)
    leaks = contamination(texts_by_row(rows), read_table(spark, data_dir, "benchmark")).where("contaminated").select(F.col("doc_id").alias(ROW))
    return rows.join(leaks, ROW, "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts; the documents stay."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def to_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, with a digest of what they decode to."""
    return encode_documents(docs, tokenizer_path()).select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", keep_good_quality),
    ("near-duplicates", keep_one_of_near_copies),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", hide_secrets),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
