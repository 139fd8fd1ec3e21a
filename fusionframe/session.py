"""Session helpers: the shared work folder and recommended settings."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Spark's setting that removes a query's shuffle files when the query has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and written tables.

    The folder comes from ``spark.checkpoint.dir`` and may be a path or a URI.
    On a cluster that setting names shared storage and must be set by whoever
    runs the job; without it this raises a ``ValueError``. Only a session on a
    local master gets a fresh local folder instead.
    """
    current = spark.conf.get(CHECKPOINT_CONF, None)
    if not current:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^\]]*\])?", master):
            raise ValueError(f"{CHECKPOINT_CONF} must name a shared folder on {master}")
        current = tempfile.mkdtemp(prefix="fusionframe-")
        spark.conf.set(CHECKPOINT_CONF, current)
    jsc = spark.sparkContext._jsc
    if not jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(os.path.join(current, "rdd-checkpoints"))
    return current


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the work folder and read it back: a
    result that is used more than once, with its lineage cut, on storage that
    outlives executors."""
    path = job_dir(df.sparkSession, name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Steps:
    """Tables that one run hands from step to step, with no more on disk than the next step needs.

    A table replaces the one that this run wrote before under the same name.
    Shuffle files of a step go when its table is written, as nothing reads them again.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self._made = spark, {}

    def written(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df``, which may read the table it replaces, and read it back."""
        path, before = job_dir(self.spark, name, fresh=True), self.spark.conf.get(SHUFFLE_CLEANUP)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        self.remove(name)
        self._made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self, *names: str) -> None:
        """Remove this run's tables of these names."""
        for name in names:
            if name in self._made:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(self._made.pop(name))
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def job_dir(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A folder for one job under the work folder.

    With ``fresh`` a new unique subfolder is returned, so that one run never
    reads or overwrites another run's files.
    """
    base = os.path.join(work_dir(spark), name)
    if fresh:
        base = os.path.join(base, uuid.uuid4().hex)
    return base


def source_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """A job's folder for one input folder: tables a job keeps between runs
    (a store, a stream's progress) belong to the source they were built from."""
    known = data_dir if "://" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(known.encode()).hexdigest()[:12]
    return os.path.join(job_dir(spark, name), tag)


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread rows evenly over ``partitions`` tasks (default: the session's
    ``spark.sql.shuffle.partitions``, which is set to suit the data, and one per
    core of the application at least) before heavy per-row Python work such as decoding media,
    running an encoder or transcribing.

    Such a stage costs far more per row than moving the row, and its input
    (a few thousand clip paths, a list of frames to decode) is small in bytes,
    so file splits or adaptive coalescing would otherwise put it in one or two
    tasks. The explicit count is kept by adaptive execution. Callers pass
    narrow rows (paths, indices, short text), never decoded media.
    """
    spark = df.sparkSession
    return df.repartition(partitions or max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def unbroadcast(vectors: DataFrame) -> DataFrame:
    """Keep rows with vectors from being broadcast in a join.

    Spark takes an array of a thousand values for a few bytes when it plans, so
    it would collect large tables of vectors on the driver.
    """
    return vectors.hint("merge")


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 8) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a task holds the decoded media of a few rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are designed for; apply them when building a session."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per application).

    Operators that run Python on executors call this before building their
    plan: the package is zipped into a temporary folder of the driver and added
    with ``addPyFile``, so executors receive it from Spark itself.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    # Jobs that start side by side may all be the first one; Spark refuses a second file of the same name.
    with _SHIPPING:
        if app in _SHIPPED:
            return
        pkg_dir = os.path.dirname(os.path.abspath(__file__))
        target = os.path.join(tempfile.mkdtemp(prefix="fusionframe-"), "fusionframe.zip")
        with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
            for root, _dirs, files in os.walk(pkg_dir):
                for f in files:
                    if f.endswith(".py") or f.endswith(".sql"):
                        full = os.path.join(root, f)
                        zf.write(full, os.path.join("fusionframe", os.path.relpath(full, pkg_dir)))
        sc.addPyFile(target)
        _SHIPPED.add(app)
