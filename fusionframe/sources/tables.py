"""Named parquet tables in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections applied later
    are pushed into the scan by Catalyst."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
