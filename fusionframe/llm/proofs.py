"""Merkle manifest of a dataset with an inclusion proof for every record.

Records are hashed into leaves. Per source, every ``FAN_OUT`` consecutive nodes
become the next level's node until one is left, the source's subroot; subroots
form a tree of the same kind below the dataset's root. A record's proof holds
its siblings on every level, so whoever knows the root can check one record
without seeing any other.

Proofs come from pointer jumping. A node starts with the siblings on its own
level and a pointer to its parent. In each round all nodes are joined with those
they point at, take over their pointers and append their siblings: distances
double until every pointer has reached the root. Records that share a parent
share everything above it, so they join last and the upper levels are held once
for all of them.

Records are numbered by a distributed sort, and every join is on a node that has
``FAN_OUT`` children at most: no source, however large, is gathered anywhere.
Records with one id follow in order of their leaves, those without an id come
first. An empty table has an empty manifest; a single record is its own root.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fusionframe.operators.ranking import with_global_position
from fusionframe.session import written

FAN_OUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<before string, after string>>"


def record_digest(fields: Sequence[str | Column] = FIELDS) -> Column:
    """SHA-256 of a record: each field as its length in bytes, a colon and its text; ``-`` if null."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from left to right and upwards."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _siblings(members: Column, place: Column) -> Column:
    """The members of a run before and after one of them."""
    return F.struct(
        F.array_join(F.slice(members, F.lit(1), place), "").alias("before"),
        F.array_join(F.slice(members, place + 2, F.lit(FAN_OUT)), "").alias("after"),
    )


def _above(count: Column) -> Column:
    return F.floor((count + (FAN_OUT - 1)) / FAN_OUT)


def _climb(level: DataFrame, largest: int) -> list[DataFrame]:
    """All nodes above a level of one or more trees, one table per level.

    ``level`` has tree, size (nodes of the tree on this level), place, node (its
    name) and digest; the tables above also have the names and digests of the
    ``children``. Trees of one node have none above.
    """
    levels = []
    while largest > 1:
        runs = level.where("size > 1").groupBy("tree", _above(F.col("size")).alias("size"), F.floor(F.col("place") / FAN_OUT).alias("place"))
        runs = runs.agg(F.array_sort(F.collect_list(F.struct("place", "node", "digest"))).alias("children"))
        digest = F.sha2(F.array_join(F.col("children")["digest"], ""), 256)
        level = written(runs.select("tree", "size", "place", F.concat_ws(":", "tree", "size", "place").alias("node"), digest.alias("digest"), "children"), "manifest-level")
        levels.append(level)
        largest = -(-largest // FAN_OUT)
    return levels


def _links(levels: list[DataFrame]) -> DataFrame:
    """node, up (its parent) and its siblings, for all children of some levels."""
    runs = reduce(DataFrame.unionByName, levels).select(F.col("node").alias("up"), F.col("children")["digest"].alias("members"), F.posexplode("children"))
    return runs.select(F.col("col")["node"].alias("node"), "up", F.array(_siblings(F.col("members"), F.col("pos"))).alias("proof"))


def jump_to_root(nodes: DataFrame) -> DataFrame:
    """Let the pointers of ``nodes`` (node, up, proof, subroot) reach the root, doubling their distance each round.

    A node without a subroot of its own takes that of the first node on its way.
    """
    nodes = written(nodes, "manifest-pointers")
    while nodes.where("up is not null").take(1):
        far = nodes.select(F.col("node").alias("up"), F.col("up").alias("far"), F.col("proof").alias("more"), F.col("subroot").alias("its"))
        proof = F.concat("proof", F.coalesce("more", F.array().cast(PROOF)))
        nodes = written(nodes.join(far, "up", "left").select("node", F.col("far").alias("up"), proof.alias("proof"), F.coalesce("subroot", "its").alias("subroot")), "manifest-pointers")
    return nodes


def manifest(leaves: DataFrame) -> DataFrame:
    """Add subroot, root and proof to ``leaves`` (doc_id, source, leaf and any other columns, which are kept)."""
    kept = leaves.columns
    order = [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), "leaf"]
    placed = with_global_position(written(leaves, "manifest-leaves"), order, "_n")
    sources = placed.groupBy("source").agg(F.min("_n").alias("_tree"), F.count("*").alias("_size"))
    sources = written(with_global_position(sources, ["_tree"], "_source").withColumnRenamed("source", "_name"), "manifest-sources")
    n_sources, largest = sources.agg(F.count("*"), F.coalesce(F.max("_size"), F.lit(0))).first()

    placed = placed.join(sources, placed["source"].eqNullSafe(sources["_name"])).withColumn("_place", F.col("_n") - F.col("_tree"))
    placed = written(placed.select(*kept, "_tree", "_size", "_place", "_source"), "manifest-placed")
    named = placed.select(F.col("_tree").alias("tree"), F.col("_size").alias("size"), F.col("_place").alias("place"), F.concat_ws(":", "_tree", "_size", "_place").alias("node"), F.col("leaf").alias("digest"))
    trees = _climb(named, largest)
    last = [level.where("size = 1").select("tree", "node", "digest") for level in [named, *trees]]
    subroots = written(reduce(DataFrame.unionByName, last), "manifest-subroots")
    top = subroots.join(sources.select(F.col("_tree").alias("tree"), F.col("_source").alias("place")), "tree")
    above = _climb(top.select(F.lit(-1).cast("long").alias("tree"), F.lit(n_sources).alias("size"), "place", "node", "digest"), n_sources)

    # Pointers start at the nodes above the leaves; a leaf that is its source's subroot is such a node itself.
    inner = reduce(DataFrame.unionByName, [x.select("node") for x in [named.where("size = 1"), *trees, *above]])
    nodes = inner.join(subroots.select("node", F.col("digest").alias("subroot")), "node", "left")
    linked = [*trees[1:], *above]
    if linked:
        nodes = nodes.join(_links(linked), "node", "left")
    else:
        nodes = nodes.select("*", F.lit(None).cast("string").alias("up"), F.lit(None).cast(PROOF).alias("proof"))
    paths = jump_to_root(nodes.select("node", "up", F.coalesce("proof", F.array().cast(PROOF)).alias("proof"), "subroot"))
    root = (above[-1] if above else subroots).select("digest").first()

    parent = F.concat_ws(":", "_tree", _above(F.col("_size")), F.floor(F.col("_place") / FAN_OUT))
    paths = paths.select(F.col("node").alias("_up"), F.col("proof").alias("_proof"), F.col("subroot").alias("_subroot"))
    if trees:
        paths = paths.join(trees[0].select(F.col("node").alias("_up"), F.col("children")["digest"].alias("_members")), "_up", "left")
    else:
        paths = paths.withColumn("_members", F.lit(None).cast("array<string>"))
    own = F.when(F.col("_size") > 1, F.array(_siblings(F.col("_members"), (F.col("_place") % FAN_OUT).cast("int")))).otherwise(F.array().cast(PROOF))
    proven = placed.withColumn("_up", parent).join(paths, "_up")
    return proven.select(*kept, F.col("_subroot").alias("subroot"), F.lit(root and root[0]).alias("root"), F.concat(own, "_proof").alias("proof"))
