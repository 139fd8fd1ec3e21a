"""Near-duplicate documents by HyperMinHash.

A document's set of word shingles is hashed into ``REGISTERS`` buckets. Of each
bucket's smallest hash, a register keeps the number of leading zeros and the next
ten bits: two bytes instead of eight. Four registers together make one band, and
documents that share a band are candidates. Their registers estimate the Jaccard
similarity, corrected for registers that agree by chance, and pairs that come
near the threshold are compared on their full shingle sets.

Copies and near copies come in groups of any size, so no pairs are made within a
group: documents with equal sets are one class from the start; within a band,
members are first compared with one hub, the member that shares most bands with
others. What the hub doesn't link, although another member might, is compared in
blocks with all that share the band, by registers; then what full sets leave
apart is compared in blocks with the rest of its group. A block yields at most
one link for each two parts of a group.

A text with fewer words than a shingle is one shingle; a null text, or one
without words, has none and is linked with nothing. Rows with the same doc_id
are one document with their smallest set; rows without one are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fusionframe.llm.components import connected_components
from fusionframe.llm.text import NOT_SPACE, Texts, groups_of, mixed, pieces
from fusionframe.session import ship_package, written
from fusionframe.sources.tables import read_table

BAND = 4
BANDS = 24
REGISTERS = BAND * BANDS
MANTISSA = 10
#: Standard errors that an estimate may lie below the threshold and still be compared in full.
MARGIN = 4.0
#: Documents on each side of a block comparison.
BLOCK = 256
#: Parts that a group of candidates is dealt into when its members look up its size.
SALTS = 64
#: Chance agreement of two registers for sets of equal size, times two to the number of mantissa bits.
CHANCE = 0.16991948715973909

SKETCH_SCHEMA = "doc_id long, n_shingles long, digest string, bands array<long>"

_PRIORITY = np.random.default_rng(77).random((REGISTERS, REGISTERS), np.float32)


def shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and per text the number of hashes before it."""
    starts, ends, bounds = texts.words(NOT_SPACE)
    words, count = texts.hashes(starts, ends), np.diff(bounds)
    doc = np.repeat(np.arange(len(texts)), count)
    left = np.repeat(bounds[1:], count) - np.arange(len(words))
    first = np.flatnonzero((left >= width) | (left == np.repeat(count, count)))
    total = np.zeros(len(first), np.uint64)
    for k in range(width):
        inside = np.flatnonzero(left[first] > k)
        total[inside] = mixed(total[inside] + words[first[inside] + k]) * np.uint64(0x9E3779B97F4A7C15)
    total, doc = mixed(total), doc[first]
    order = np.argsort(total, kind="stable")
    order = order[np.argsort(doc[order].astype(np.int32), kind="stable")]
    total, doc = total[order], doc[order]
    new = np.ones(len(total), bool)
    new[1:] = (total[1:] != total[:-1]) | (doc[1:] != doc[:-1])
    return total[new], np.append(0, np.cumsum(np.bincount(doc[new], minlength=len(texts))))


def registers(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Two bytes per bucket and text; a bucket without hashes takes the register of another one, the same for all texts that have it."""
    n = len(bounds) - 1
    doc = np.repeat(np.arange(n), np.diff(bounds))
    bucket = ((hashes >> np.uint64(32)) * np.uint64(REGISTERS)) >> np.uint64(32)
    first = groups_of(doc * REGISTERS + bucket.astype(np.int64))
    rest = ((hashes[first] * np.uint64(REGISTERS)) | np.uint64(1)).astype(np.float64)
    part, exponent = np.frexp(rest)
    out = np.zeros((n, REGISTERS), np.uint16)
    held = np.zeros((n, REGISTERS), bool)
    at = doc[first], bucket[first].astype(np.int64)
    out[at] = ((64 - exponent).clip(0, 63) << MANTISSA) | ((part * 2 - 1) * 2**MANTISSA).astype(np.int64).clip(0, 2**MANTISSA - 1)
    held[at] = True
    empty = np.argwhere(~held & held.any(axis=1, keepdims=True))
    for k in range(0, len(empty), 20_000):
        d, j = empty[k : k + 20_000].T
        out[d, j] = out[d, np.where(held[d], _PRIORITY[j], 2).argmin(axis=1)]
    return out


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """Set size, digest of the set, and registers in bands, for each row of ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                hashes, bounds = shingles(Texts(part.column("text")), width)
                sums = [np.append(np.uint64(0), np.cumsum(x)) for x in (hashes, mixed(hashes + np.uint64(1)))]
                digests = [f"{int(a):016x}{int(b):016x}" for a, b in zip(*(s[bounds[1:]] - s[bounds[:-1]] for s in sums))]
                bands = registers(hashes, bounds).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(np.diff(bounds)), pa.array(digests, pa.string()), lists], ["doc_id", "n_shingles", "digest", "bands"])

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(run, SKETCH_SCHEMA)


def estimate(one: np.ndarray, other: np.ndarray, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Jaccard similarity from registers, less the share of them that agrees by chance for sets of these sizes."""
    ratio = np.maximum(sizes, other_sizes) / np.maximum(np.minimum(sizes, other_sizes), 1)
    chance = CHANCE * 4 * ratio / (1 + ratio) ** 2 / 2**MANTISSA
    return (one == other).mean(axis=1) - chance


def _least(threshold: float) -> float:
    """The smallest estimate of pairs that are compared in full."""
    return threshold - MARGIN * (threshold * (1 - threshold) / REGISTERS) ** 0.5


def _likely(threshold: float):
    least = _least(threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (batch.column(c).flatten().to_numpy().view(np.uint16).reshape(-1, REGISTERS) for c in ("a_bands", "b_bands"))
            near = estimate(one, other, *(batch.column(c).to_numpy() for c in ("a_size", "b_size"))) >= least
            yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(near)) for c in ("a", "b")], ["a", "b"])

    return run


def _similar(threshold: float, width: int):
    """Keep the pairs whose full sets reach the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, "a_text", 1_000_000):
                sets = []
                for column in ("a_text", "b_text"):
                    hashes, bounds = shingles(Texts(part.column(column)), width)
                    sets.append([hashes[s:e] for s, e in zip(bounds, bounds[1:])])
                linked = [len(np.intersect1d(x, y, True)) for x, y in zip(*sets)]
                linked = [100 * both >= round(100 * threshold) * (len(x) + len(y) - both) for both, x, y in zip(linked, *sets)]
                yield pa.RecordBatch.from_arrays([part.column(c).filter(pa.array(linked, pa.bool_())) for c in ("a", "b")], ["a", "b"])

    return run


def _likely_blocks(threshold: float):
    """Pairs of a stray and another document of one block that come near the threshold, as few as join all parts that such pairs join."""
    least = _least(threshold)

    def run(table: pa.Table) -> pa.Table:
        ids, sizes, stray = (table.column(c).to_numpy() for c in ("doc_id", "size", "stray"))
        parts = np.unique(table.column("part").to_numpy(), return_inverse=True)[1]
        sketch = table.column("bands").combine_chunks().flatten().to_numpy().view(np.uint16).reshape(-1, REGISTERS)
        found = []
        for k in np.flatnonzero(stray):
            near = estimate(sketch[k], sketch, sizes[k], sizes)
            others = np.flatnonzero((near >= least) & (parts != parts[k]))
            others = others[np.argsort(-near[others], kind="stable")]
            joined, first = np.unique(parts[others], return_index=True)
            found += [(ids[k], ids[j]) for j in others[first]]
            parts[np.isin(parts, joined)] = parts[k]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs.max(axis=1), "b": pairs.min(axis=1)})

    return run


def _linked_blocks(threshold: float, width: int):
    """Links between the strays of one block and its other documents, at most one for each pair of parts."""

    def run(table: pa.Table) -> pa.Table:
        hashes, bounds = shingles(Texts(table.column("text")), width)
        ids, parts, stray = (table.column(c).to_numpy() for c in ("doc_id", "part", "stray"))
        owner, sizes = np.repeat(np.arange(len(ids)), np.diff(bounds)), np.diff(bounds)
        order = np.argsort(hashes, kind="stable")
        held, owner = hashes[order], owner[order]
        found: dict[tuple[int, int], tuple[int, int]] = {}
        for k in np.flatnonzero(stray):
            own = hashes[bounds[k] : bounds[k + 1]]
            low, high = np.searchsorted(held, own), np.searchsorted(held, own, "right")
            n = high - low
            spots = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            both = np.bincount(owner[spots], minlength=len(ids))
            for j in np.flatnonzero((100 * both >= round(100 * threshold) * (sizes + sizes[k] - both)) & (parts != parts[k])):
                found.setdefault((parts[k], parts[j]), (ids[k], ids[j]))
        pairs = np.array([*found.values()], np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return run


def _open_blocks(placed: DataFrame) -> DataFrame:
    """Blocks (group, i, j) in which the strays of each group, all outside its largest part, meet all its members (doc_id, part, group)."""
    sizes = placed.groupBy("group", "part").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("group").agg(F.sum("n").alias("n"), F.max(F.struct("n", "part")).alias("main"))
    # With all in one part nothing is left to link, and a group of two has been compared.
    open_groups = sizes.where("n > 2 and main.n < n").select("group", F.col("main.part").alias("main"), F.ceil((F.col("n") - F.col("main.n")) / BLOCK).alias("stray_blocks"), F.ceil(F.col("n") / BLOCK).alias("blocks"))
    # A group may hold a large share of all documents, so its members meet its size in many places.
    salted = open_groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    members = placed.withColumn("draw", F.abs(F.xxhash64("doc_id"))).withColumn("salt", (F.col("draw") % SALTS).cast("int"))
    members = members.join(salted, ["group", "salt"]).drop("salt")
    everyone = members.select("doc_id", "part", "group", F.lit(False).alias("stray"), F.explode(F.sequence(F.lit(1), F.col("stray_blocks"))).alias("i"), (F.col("draw") % F.col("blocks") + 1).alias("j"))
    strays = members.where("part != main").select("doc_id", "part", "group", F.lit(True).alias("stray"), (F.col("draw") % F.col("stray_blocks") + 1).alias("i"), F.explode(F.sequence(F.lit(1), F.col("blocks"))).alias("j"))
    return everyone.unionByName(strays)


def _parts(links: DataFrame, members: DataFrame) -> DataFrame:
    """``members`` with the ``part`` that ``links`` put each doc_id in, by default its own."""
    parts = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("part"))
    return members.join(parts, "doc_id", "left").withColumn("part", F.coalesce("part", "doc_id"))


def _missed_pairs(near: DataFrame, members: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """Likely pairs of ``members`` (a, band, key) that share a band whose hub is near to one of them at most."""
    placed = written(_parts(near, members.select(F.col("a").alias("doc_id"), F.xxhash64("band", "key").alias("group"))), "band-parts")
    sketched = classes.select(F.col("a").alias("doc_id"), "size", "bands")
    return _open_blocks(placed).join(sketched, "doc_id").groupBy("group", "i", "j").applyInArrow(_likely_blocks(threshold), "a long, b long")


def _remaining_links(near: DataFrame, links: DataFrame, texts: DataFrame, threshold: float, width: int) -> DataFrame:
    """Links that likely pairs have missed, between parts of one group of candidates."""
    groups = connected_components(near).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    placed = written(_parts(links, groups), "near-groups")
    return _open_blocks(placed).join(texts, "doc_id").groupBy("group", "i", "j").applyInArrow(_linked_blocks(threshold, width), "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """doc_id, n_shingles, component_id (the smallest doc_id that links lead to) and kept, for each document."""
    ship_package(docs.sparkSession)
    held = sketches(docs, width).groupBy("doc_id").agg(F.min(F.struct("n_shingles", "digest", "bands")).alias("s")).select("doc_id", "s.*")
    held = written(held, "sketches")
    classes = written(held.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("a"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")), "sketch-classes")

    each = classes.select("a", F.posexplode("bands").alias("band", "key"))
    shared = each.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    members = written(each.join(shared, ["band", "key"]), "band-members")
    degree = members.groupBy("a").agg(F.sum("n").alias("degree"))
    hubs = members.join(degree, "a").groupBy("band", "key").agg(F.max(F.struct("degree", -F.col("a"))).alias("hub"))
    hubs = hubs.select("band", "key", (-F.col("hub").getField("col2")).alias("b"))
    pairs = members.join(hubs, ["band", "key"]).where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("a").alias(side), F.col("size").alias(f"{side}_size"), F.col("bands").alias(f"{side}_bands")), side)
    near = written(pairs.mapInArrow(_likely(threshold), "a long, b long"), "hub-pairs")
    near = written(near.unionByName(_missed_pairs(near, members, classes, threshold)).distinct(), "near-pairs")

    sought = near.select(F.col("a").alias("doc_id")).union(near.select("b")).distinct()
    # The ids grow with the corpus, so they meet the texts in a shuffle at every size.
    texts = written(docs.select(F.col("doc_id").cast("long"), "text").join(sought.hint("merge"), "doc_id"), "near-texts")
    both = near
    for side in ("a", "b"):
        both = both.join(texts.select(F.col("doc_id").alias(side), F.col("text").alias(f"{side}_text")), side)
    links = written(both.mapInArrow(_similar(threshold, width), "a long, b long"), "near-links")
    links = links.unionByName(_remaining_links(near, links, texts, threshold, width))

    lead = connected_components(links).select(F.col("node").alias("a"), "component")
    lead = classes.select("digest", "a").join(lead, "a", "left").select("digest", F.coalesce("component", "a").alias("lead"))
    out = held.join(lead, "digest", "left").withColumn("component_id", F.coalesce("lead", "doc_id"))
    return out.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs."""
    return near_duplicates(read_table(spark, data_dir, "documents"), width=2)
