"""Streaming jobs run over a table folder until all available rows are in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fusionframe.operators.features import STORE_COLUMNS
from fusionframe.session import source_dir
from fusionframe.streaming.jobs import (
    STREAM_LINE_COLUMNS,
    EpochMetricsStream,
    FeatureUpsertStream,
    HourlyLinesStream,
    LineIngestStream,
)


def _source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file name pattern of one table: its part files, or the one file that it is."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return (path.toString(), "*.parquet") if store.getFileStatus(path).isDirectory() else (data_dir, f"{name}.parquet")


def stream_dialogue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    job = LineIngestStream(spark, source_dir(spark, "stream_dialogue_lines", data_dir))
    return job.run(*_source(spark, data_dir, "dialogue_lines")).select(*STREAM_LINE_COLUMNS)


def stream_feature_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    job = FeatureUpsertStream(spark, source_dir(spark, "stream_feature_upserts", data_dir))
    return job.run(*_source(spark, data_dir, "feature_vectors")).select(*STORE_COLUMNS[:3], "feature_id", "extracted_at")


def stream_epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    job = EpochMetricsStream(spark, source_dir(spark, "stream_epoch_metrics", data_dir))
    return job.run(*_source(spark, data_dir, "forward_log"))


def lines_per_hour_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    job = HourlyLinesStream(spark, source_dir(spark, "lines_per_hour_stream", data_dir))
    return job.run(*_source(spark, data_dir, "dialogue_lines"))
