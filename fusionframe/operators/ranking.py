"""Exact positions in a total order without a single-partition window.

``Window.partitionBy(g).orderBy(...)`` sends a whole group to one task; a
group may hold a third of all rows. Here the rows are range partitioned and
sorted by Spark (a distributed sort), each sorted partition numbers its rows
locally, and the per-partition row counts (one row per partition, a bounded
table) give the offset of each partition. The sorted, numbered rows are
checkpointed to the shared checkpoint folder so that the counts and the rows
come from one execution even if executors are lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fusionframe.session import work_dir

_LOCAL_BITS = 33


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def with_global_position(df: DataFrame, order: Sequence, name: str = "position") -> DataFrame:
    """Add ``name``: the 0-based position of each row in the given total order.

    The order must be total (end it with a unique column) for positions to be
    reproducible.
    """
    work_dir(df.sparkSession)
    numbered = df.orderBy(*_cols(order)).withColumn("_mid", F.monotonically_increasing_id())
    numbered = numbered.checkpoint(eager=True)
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid") - F.shiftleft(part, _LOCAL_BITS)
    numbered = numbered.withColumn("_part", part).withColumn("_local", local)
    counts = numbered.groupBy("_part").agg(F.count("*").alias("_cnt"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(w), F.lit(0))).select("_part", "_off")
    # One row per partition of the sorted data: bounded by the partition count.
    out = numbered.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, F.col("_off") + F.col("_local")).drop("_mid", "_part", "_local", "_off")


def rank_within(df: DataFrame, groups: Sequence[str], order: Sequence, name: str = "rank") -> DataFrame:
    """1-based position of each row within its group in the given order."""
    groups = list(groups)
    pos = with_global_position(df, [*groups, *order], "_gpos")
    starts = pos.groupBy(*groups).agg(F.min("_gpos").alias("_start"))
    out = pos.join(starts, groups)
    return out.withColumn(name, (F.col("_gpos") - F.col("_start") + 1).cast("int")).drop("_gpos", "_start")
