"""Streaming jobs over a table replayed as several files in arrival order:
the final state equals the batch job, and a restart adds nothing twice."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from compare import spark_rows
from fusionframe.session import source_dir
from fusionframe.plans import streams
from fusionframe.plans import features, lines, logs
from fusionframe.streaming.jobs import EpochMetricsStream, FeatureUpsertStream, HourlyLinesStream, LineIngestStream

PARTS = 4


def replay_files(spark, data_dir, table, order_col, folder):
    """Write ``table`` as PARTS single files cut by arrival time, oldest first;
    the last part is only staged, so a test can add it after a restart."""
    df = spark.read.parquet(os.path.join(data_dir, f"{table}.parquet")).withColumn(
        "_row", F.monotonically_increasing_id())
    ranked = df.withColumn("_part", F.ntile(PARTS).over(Window.orderBy(order_col, "_row")))
    os.makedirs(folder, exist_ok=True)
    staged = []
    for i in range(PARTS):
        out = os.path.join(os.path.dirname(folder), f"staging-{i}")
        ranked.filter(F.col("_part") == i + 1).drop("_part", "_row").coalesce(1).write.parquet(out)
        staged.append([os.path.join(out, f) for f in os.listdir(out) if f.endswith(".parquet")][0])
    for i in range(PARTS - 1):
        add_part(folder, staged[i], i)
    return staged[-1]


def add_part(folder, staged_file, i):
    target = os.path.join(folder, f"part-{i:03d}.parquet")
    os.rename(staged_file, target)
    os.utime(target, (1_000_000 + i, 1_000_000 + i))


def add_last(folder, staged_file):
    add_part(folder, staged_file, PARTS - 1)


def _same(a, b, columns):
    assert spark_rows(a.select(*columns), columns) == spark_rows(b.select(*columns), columns)


def test_line_ingest_stream(spark, small_dir):
    root = tempfile.mkdtemp(prefix="stream-lines-")
    src = os.path.join(root, "src")
    last = replay_files(spark, small_dir, "dialogue_lines", "loaded_at", src)
    job = LineIngestStream(spark, os.path.join(root, "job"))
    job.run(src)
    add_last(src, last)
    out = LineIngestStream(spark, os.path.join(root, "job")).run(src)
    want = lines.ingest_dialogue_lines(spark, small_dir)
    cols = ["line_id", "key", "scene", "is_utterance", "sentence", "blank", "label", "end_seconds", "loaded_at"]
    assert out.count() == want.count()
    _same(out, want, cols)


def test_feature_upsert_stream(spark, small_dir):
    root = tempfile.mkdtemp(prefix="stream-features-")
    src = os.path.join(root, "src")
    last = replay_files(spark, small_dir, "feature_vectors", "feature_id", src)
    FeatureUpsertStream(spark, os.path.join(root, "job")).run(src)
    add_last(src, last)
    out = FeatureUpsertStream(spark, os.path.join(root, "job")).run(src)
    want = features.upsert_feature_store(spark, small_dir)
    _same(out, want, ["modality", "key", "feature_id", "extracted_at", "vector"])


def test_epoch_metric_stream(spark, small_dir):
    root = tempfile.mkdtemp(prefix="stream-metrics-")
    src = os.path.join(root, "src")
    last = replay_files(spark, small_dir, "forward_log", "logged_at", src)
    EpochMetricsStream(spark, os.path.join(root, "job")).run(src)
    add_last(src, last)
    out = EpochMetricsStream(spark, os.path.join(root, "job")).run(src)
    want = logs.training_history(spark, small_dir)
    _same(out, want, ["run_id", "epoch", "split", "rows", "loss", "f1", "accuracy"])


def test_hourly_line_stream(spark, small_dir):
    root = tempfile.mkdtemp(prefix="stream-hours-")
    src = os.path.join(root, "src")
    last = replay_files(spark, small_dir, "dialogue_lines", "loaded_at", src)
    HourlyLinesStream(spark, os.path.join(root, "job")).run(src)
    add_last(src, last)
    out = HourlyLinesStream(spark, os.path.join(root, "job")).run(src)
    raw = spark.read.parquet(os.path.join(small_dir, "dialogue_lines.parquet")).dropDuplicates(["line_id"])
    on_time = raw.filter(~(F.col("loaded_at") > F.col("recorded_at") + F.expr("INTERVAL 24 HOURS")))
    want = on_time.groupBy(F.window("recorded_at", "1 hour").start.alias("window_start")).agg(
        F.count("*").alias("lines"),
        F.sum(F.when(F.col("key").endswith("_u"), 1).otherwise(0)).cast("bigint").alias("utterances"),
        F.countDistinct("speaker").alias("speakers"))
    _same(out, want, ["window_start", "lines", "utterances", "speakers"])


def test_streams_read_tables_of_several_files_and_set_late_rows_aside(spark, small_dir, tmp_path):
    lines = spark.read.parquet(os.path.join(small_dir, "dialogue_lines.parquet"))
    for since, until in (("2026-01-01", "2026-03-01"), ("2026-03-01", "2026-05-01"), ("2026-05-01", "2027-01-01")):
        arrived = lines.filter(f"loaded_at >= '{since}' AND loaded_at < '{until}'").coalesce(1)
        arrived.write.mode("append").parquet(str(tmp_path / "dialogue_lines.parquet"))
    assert streams.lines_per_hour_stream(spark, str(tmp_path)).count() > 0
    late = os.path.join(source_dir(spark, "lines_per_hour_stream", str(tmp_path)), "late")
    expected = lines.filter("loaded_at > recorded_at + INTERVAL 24 HOURS").select("line_id").distinct().count()
    assert spark.read.parquet(late).select("line_id").distinct().count() == expected > 0


def test_hours_count_rows_from_files_of_mixed_dates(spark, small_dir, tmp_path):
    table = spark.read.parquet(os.path.join(small_dir, "dialogue_lines.parquet"))
    table.repartition(4, "speaker", "key").write.parquet(str(tmp_path / "mixed" / "dialogue_lines.parquet"))
    one, many = (streams.lines_per_hour_stream(spark, folder) for folder in (small_dir, str(tmp_path / "mixed")))
    _same(many, one, ["window_start", "lines", "utterances", "speakers"])
    closed = spark.read.parquet(os.path.join(source_dir(spark, "lines_per_hour_stream", str(tmp_path / "mixed")), "closed_hours"))
    assert closed.count() == closed.select("window_start").distinct().count() > 0
    _same(closed, one.join(closed.select("window_start"), "window_start", "left_semi"), ["window_start", "lines", "utterances", "speakers"])


def small_files(spark, data_dir, table, folder):
    spark.read.parquet(os.path.join(data_dir, f"{table}.parquet")).repartition(6).write.parquet(str(folder))
    return str(folder)


def test_small_log_files_share_a_micro_batch(spark, tiny_dir, tmp_path):
    job = EpochMetricsStream(spark, str(tmp_path / "job"))
    job.run(small_files(spark, tiny_dir, "forward_log", tmp_path / "src"))
    assert job.partials.manifest().count() == 1


def test_small_vector_files_share_a_version(spark, tiny_dir, tmp_path):
    job = FeatureUpsertStream(spark, str(tmp_path / "job"))
    job.run(small_files(spark, tiny_dir, "feature_vectors", tmp_path / "src"))
    assert job.store.table.parts() == [0]


def test_small_line_files_share_a_version(spark, tiny_dir, tmp_path):
    job = LineIngestStream(spark, str(tmp_path / "job"))
    job.run(small_files(spark, tiny_dir, "dialogue_lines", tmp_path / "src"))
    assert job.state.parts() == [0]
