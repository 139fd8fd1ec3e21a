"""Streaming ingest, feature upserts and live metrics."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fusionframe.functions import keys as K
from fusionframe.operators import lines as L
from fusionframe.operators import metrics as MT
from fusionframe.sources.feature_store import FeatureStore
from fusionframe.sources.versioned import KeyedTable, VersionedTable
from fusionframe.streaming.common import batch_path, file_stream, run_available

STREAM_LINE_COLUMNS = [
    "line_id", "key", "scene", "is_utterance", "sentence", "blank", "label", "end_seconds", "loaded_at",
]


class LineIngestStream:
    """Keeps a clean metadata table current from a stream of exported lines.

    State is the current raw row per key, kept as a keyed table; each
    micro-batch is merged in (latest loaded_at wins, ties to larger line_id,
    whatever the arrival order), and rows with a null or blank key go to the
    quarantine folder of that batch.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.state = KeyedTable(spark, os.path.join(root, "current_rows"), ["key"], L.LATEST_ORDER)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        good, bad = L.split_quarantine(batch)
        bad.write.mode("overwrite").parquet(batch_path(os.path.join(self.root, "quarantine"), batch_id))
        self.state.merge(good, batch_id)

    def run(self, folder: str, glob: str = "*.parquet") -> DataFrame:
        run_available(file_stream(self.spark, folder, glob), self.handle, os.path.join(self.root, "_checkpoint"))
        return self.clean()

    def clean(self) -> DataFrame:
        cur = self.state.read()
        if cur is None:
            raise ValueError("the stream has not committed any batch yet")
        return L.derive_line_columns(cur)


class FeatureUpsertStream:
    """Applies streamed feature vectors to a feature store; invalid vectors go
    to the quarantine of their batch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = FeatureStore(spark, root)
        self.root = root

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.store.upsert(batch, version=batch_id)

    def run(self, folder: str, glob: str = "*.parquet") -> DataFrame:
        run_available(file_stream(self.spark, folder, glob), self.handle, os.path.join(self.root, "_checkpoint"))
        return self.store.read()


class EpochMetricsStream:
    """Maintains loss, accuracy and weighted F1 per run, epoch and split from
    streamed forward logs.

    Streaming ``dropDuplicates`` removes exact repeats across micro-batches
    (its state never expires, since late rows still count). Each batch adds its
    partial sums per (run, epoch, split, batch, label, pred) to a versioned
    table of partials; metrics are recomputed from that small table.
    """

    PARTIAL_KEYS = ["run_id", "epoch", "split", "batch_id", "label", "pred"]

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.partials = VersionedTable(spark, os.path.join(root, "partials"))
        self.metrics_root = os.path.join(root, "metrics")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        rows = MT.with_row_loss(MT.with_logit_columns(batch))
        part = rows.groupBy(*self.PARTIAL_KEYS).agg(F.count("*").alias("n"), F.sum("loss").alias("loss_sum"))
        prev = self.partials.read(before=batch_id)
        combined = part if prev is None else prev.unionByName(part)
        merged = combined.groupBy(*self.PARTIAL_KEYS).agg(F.sum("n").alias("n"), F.sum("loss_sum").alias("loss_sum"))
        self.partials.commit(merged, batch_id)
        self.metrics(self.partials.read(batch_id)).write.mode("overwrite").parquet(
            batch_path(self.metrics_root, batch_id))

    @staticmethod
    def metrics(partials: DataFrame) -> DataFrame:
        g = list(MT.LOG_GROUP)
        counts = partials.groupBy(*g, "label", "pred").agg(F.sum("n").alias("n"))
        s = MT.summary(counts, g)
        per_batch = partials.groupBy(*g, "batch_id").agg((F.sum("loss_sum") / F.sum("n")).alias("_bl"))
        loss = per_batch.groupBy(*g).agg(F.avg("_bl").alias("loss"))
        return s.join(loss, g).select(*g, "rows", "loss", "f1", "accuracy")

    def run(self, folder: str, glob: str = "*.parquet") -> DataFrame:
        stream = file_stream(self.spark, folder, glob).dropDuplicates(["run_id", "epoch", "split", "key"])
        run_available(stream, self.handle, os.path.join(self.root, "_checkpoint"))
        return self.metrics(self.partials.read())


class HourlyLinesStream:
    """Lines per UTC hour of recording time.

    Rows loaded more than 24 hours after they were recorded are late: they go
    to the side table of their batch and are not counted. A row's lateness
    depends on the row alone, so exact repeats are dropped by their line_id
    however far apart they come. Counts are kept per (hour,
    speaker) in a versioned table, so distinct speakers stay exact. An hour is
    closed once the stream has seen a row loaded 24 hours after the hour ends;
    each closed hour is appended to the output once. Files that are there
    together are taken together, as their rows may be of any date.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.counts = VersionedTable(spark, os.path.join(root, "hour_speaker"))
        self.progress = VersionedTable(spark, os.path.join(root, "progress"))
        self.closed = os.path.join(root, "closed_hours")

    @staticmethod
    def is_late():
        return F.col("loaded_at") > F.col("recorded_at") + F.expr("INTERVAL 24 HOURS")

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        batch.filter(self.is_late()).write.mode("overwrite").parquet(batch_path(os.path.join(self.root, "late"), batch_id))
        on_time = batch.filter(~self.is_late())
        part = on_time.groupBy(F.window("recorded_at", "1 hour").start.alias("window_start"), "speaker").agg(
            F.count("*").alias("lines"),
            F.sum(F.when(K.is_utterance("key"), 1).otherwise(0)).cast("bigint").alias("utterances"),
        )
        prev = self.counts.read(before=batch_id)
        combined = part if prev is None else prev.unionByName(part)
        merged = combined.groupBy("window_start", "speaker").agg(
            F.sum("lines").alias("lines"), F.sum("utterances").alias("utterances"))
        self.counts.commit(merged, batch_id)
        prev_p = self.progress.read(before=batch_id)
        before = None if prev_p is None else prev_p.first()["max_loaded"]
        seen = batch.agg(F.max("loaded_at").alias("max_loaded"))
        if prev_p is not None:
            seen = seen.unionByName(prev_p).agg(F.max("max_loaded").alias("max_loaded"))
        self.progress.commit(seen, batch_id)
        horizon = self.progress.read(batch_id).first()["max_loaded"]
        if horizon is None:
            return
        # Hours closed by this batch: closed at the new horizon, not at the old one.
        end = F.col("window_start") + F.expr("INTERVAL 1 HOUR") + F.expr("INTERVAL 24 HOURS")
        newly = end <= F.lit(horizon)
        if before is not None:
            newly = newly & (end > F.lit(before))
        hours = self.hourly(self.counts.read(batch_id))
        hours.filter(newly).write.mode("overwrite").parquet(batch_path(self.closed, batch_id))

    @staticmethod
    def hourly(counts: DataFrame) -> DataFrame:
        return counts.groupBy("window_start").agg(
            F.sum("lines").cast("bigint").alias("lines"),
            F.sum("utterances").cast("bigint").alias("utterances"),
            F.count("speaker").alias("speakers"),
        )

    def run(self, folder: str, glob: str = "*.parquet") -> DataFrame:
        stream = file_stream(self.spark, folder, glob, batch_bytes=None).dropDuplicates(["line_id"])
        run_available(stream, self.handle, os.path.join(self.root, "_checkpoint"))
        return self.hourly(self.counts.read())
