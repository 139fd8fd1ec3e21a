"""Running a file stream to completion."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


BATCH_BYTES = 1 << 29
"""Files taken into one micro-batch: few enough for any cluster, and enough that many small files aren't a batch each."""


def file_stream(spark: SparkSession, folder: str, glob: str = "*.parquet", batch_bytes: int | None = BATCH_BYTES) -> DataFrame:
    """A parquet file stream over the files in ``folder`` whose names match
    ``glob``, with the schema of the files already there. Files are taken
    oldest first, up to ``batch_bytes`` of them per micro-batch, or with None all at once."""
    schema = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
    stream = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    return (stream.option("maxBytesPerTrigger", batch_bytes) if batch_bytes else stream).parquet(folder)


def run_available(stream: DataFrame, handler, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now through ``handler(batch_df, batch_id)``
    and stop; progress is kept under ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    q = writer.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")
