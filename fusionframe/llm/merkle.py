"""Fixity audit of web-archive replicas with Merkle trees.

Each replica is a table of records (file, offset, payload). Records are hashed,
the hashes of each offset range of a file make a leaf, and ``FAN_OUT`` ranges in
order make a node of the next level, up to one root per file. Two replicas are
compared root by root; only below roots and nodes that differ are the children
compared, so an audit of sound replicas reads one row per file, and damage is
followed down to its records.

Ranges are cut by offset, not by count, so a lost record changes the leaf it was
in and no other. A payload that is null counts as empty; a record without a file
or offset can't be located and is left out; a record that a replica holds more
than once counts as often. Trees of empty replicas are empty: all records of the
other one are then missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fusionframe.session import written

SPAN = 1 << 20
FAN_OUT = 16


def _together(order: str, digest: str) -> Column:
    """One hash of many, taken in order; a range's records and a node's children are bounded in number."""
    pairs = F.array_sort(F.collect_list(F.struct(order, digest)))
    return F.sha2(F.array_join(F.transform(pairs, lambda x: F.concat_ws(":", x[order], x[digest])), ","), 256)


def record_hashes(records: DataFrame, span: int = SPAN) -> DataFrame:
    """file, offset, node (the offset range) and hash of every record."""
    known = records.where("file is not null and offset is not null")
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    return known.select("file", F.col("offset").cast("long"), F.floor(F.col("offset") / span).alias("node"), F.sha2(payload, 256).alias("hash"))


def build_tree(hashes: DataFrame, levels: int, fan_out: int = FAN_OUT) -> DataFrame:
    """All nodes (file, level, node, hash) of the trees above some record hashes, written as a table."""
    level = written(hashes.groupBy("file", "node").agg(_together("offset", "hash").alias("hash")), "merkle-leaves")
    tree = level.select("file", F.lit(0).alias("level"), "node", "hash")
    for k in range(1, levels):
        level = level.groupBy("file", F.floor(F.col("node") / fan_out).alias("above")).agg(_together("node", "hash").alias("hash")).withColumnRenamed("above", "node")
        tree = tree.unionByName(level.select("file", F.lit(k).alias("level"), "node", "hash"))
    return written(tree, "merkle-tree")


def _differing(one: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    pair = one.withColumnRenamed("hash", "expected").join(other.withColumnRenamed("hash", "found"), keys, "full")
    return pair.where(~F.col("expected").eqNullSafe(F.col("found")))


def audit(original: DataFrame, replica: DataFrame, span: int = SPAN, fan_out: int = FAN_OUT) -> DataFrame:
    """Records on which two replicas differ.

    Returns file, offset, expected and found (SHA-256 of the payload, null where
    a replica lacks the record) and damage: ``missing``, ``unexpected`` or
    ``corrupt``.
    """
    sides = [written(record_hashes(x, span), "record-hashes") for x in (original, replica)]
    last = sides[0].select("node").union(sides[1].select("node")).agg(F.max("node")).first()[0] or 0
    levels = 1
    while last >= fan_out ** (levels - 1):
        levels += 1
    trees = [build_tree(x, levels, fan_out) for x in sides]
    suspects = None
    for level in reversed(range(levels)):
        nodes = [t.where(F.col("level") == level).drop("level") for t in trees]
        if suspects is not None:
            above = suspects.select("file", F.col("node").alias("above"))
            nodes = [n.withColumn("above", F.floor(F.col("node") / fan_out)).join(above, ["file", "above"], "left_semi").drop("above") for n in nodes]
        suspects = written(_differing(*nodes, ["file", "node"]).select("file", "node"), "merkle-suspects")
    records = [x.join(suspects, ["file", "node"], "left_semi") for x in sides]
    # A record held more than once shows all its hashes.
    records = [x.groupBy("file", "offset").agg(F.array_join(F.array_sort(F.collect_list("hash")), ",").alias("hash")) for x in records]
    damage = F.when(F.col("found").isNull(), "missing").when(F.col("expected").isNull(), "unexpected").otherwise("corrupt")
    return _differing(*records, ["file", "offset"]).select("file", "offset", "expected", "found", damage.alias("damage"))
