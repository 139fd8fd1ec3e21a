"""Remove passages that an earlier document has already, with sharded suffix arrays.

A byte goes when a string of ``length`` bytes around it also starts in a document
with a smaller doc_id. Strings are matched as bytes, within documents, on whole
texts, and always on the texts as they came in.

No text is compared with all others. Whole copies of an earlier text are found
by hash and leave at once. Of every ``length`` bytes, the 16 bytes with the
smallest hash are the anchor, so equal strings have equal anchors. Documents are
dealt into blocks; a block asks once for each distinct anchor whether another
block has it too. The pieces of text that share their anchor with others go to
one shard per anchor, each distinct piece once per block. Every shard sorts its
pieces into a suffix array, where equal strings are neighbours, and finds the
smallest doc_id of each string.

A null text is an empty one. Rows with equal doc_id don't remove each other's
text; rows without one come after all others. A text shorter than ``length`` is
kept whole.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fusionframe.llm.suffix_array import common_prefix_reaches, suffix_array
from fusionframe.llm.text import EXACT, Texts, groups_of, mixed, pieces, text_bytes
from fusionframe.session import ship_package, written
from fusionframe.sources.tables import read_table

LENGTH = 50
ANCHOR = 16
BLOCK_BYTES = 8_000_000
#: Shards for each block; sorting takes about 60 bytes of memory for each byte of a shard, and less time while they fit the processor's caches.
SHARDS = 6
#: Stands for a missing doc_id, after all others.
LAST = 2**63 - 1

ASKED_SCHEMA = "bucket int, block int, anchors binary"
PIECE_SCHEMA = "doc_id long, key long, shard int, start int, end int, piece binary"
SPAN_SCHEMA = "doc_id long, key long, start int, end int"
REMOVED = "array<struct<start:int,end:int>>"


def anchored(texts: Texts, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and anchor of pieces that together hold every string of ``length`` bytes of all texts.

    A piece is a run of strings with one anchor. In text that repeats itself
    runs can be long; they are cut so that a piece holds ``length`` strings at most.
    The smallest of many hashes lie close together, so anchors are mixed again:
    equal ones stay equal, and all spread evenly over buckets and shards.
    """
    n = len(texts.data)
    padded = np.append(texts.data, np.zeros(ANCHOR, np.uint8))
    words = np.empty(n + 8, np.uint64)
    for k in range(8):
        words[k::8] = padded[k : k + len(words[k::8]) * 8].view("<u8")
    least = mixed(words[:n] + mixed(words[8:]))
    have, width = 1, length - ANCHOR + 1
    while have < width:
        step = min(have, width - have)
        least[:-step] = np.minimum(least[:-step], least[step:])
        have += step
    at = np.flatnonzero(np.repeat(texts.ends, np.diff(texts.bounds)) - np.arange(n) >= length)
    new = np.ones(len(at), bool)
    new[1:] = (at[1:] != at[:-1] + 1) | (least[at[1:]] != least[at[:-1]])
    run = np.flatnonzero(new)
    new |= (np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % length == 0
    first = np.flatnonzero(new)
    return at[first], at[np.append(first[1:], len(at)) - 1] + length if len(at) else at, mixed(least[at[first]])


def _bucket(anchors: np.ndarray, buckets: int) -> np.ndarray:
    return (((anchors >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64)


def _rows(table: pa.Table) -> np.ndarray:
    """One value for each row of a text, from its doc_id and key."""
    return mixed(table.column("doc_id").to_numpy().view(np.uint64)) + table.column("key").to_numpy().view(np.uint64)


def _without(table: pa.Table, copies: pa.Table) -> pa.Table:
    """The rows of a block that aren't copies of an earlier text."""
    return table.filter(pa.array(~np.isin(_rows(table), _rows(copies))))


def _ask(buckets: int, length: int):
    """The distinct anchors of a block by bucket, as their last 32 bits; anchors that agree by chance only send a piece too many."""

    def run(table: pa.Table, copies: pa.Table) -> pa.Table:
        found = [np.unique(anchored(Texts(part.column("text")), length)[2]) for part in pieces(_without(table, copies))]
        found = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]))
        home = _bucket(found, buckets)
        first = groups_of(home)
        parts = [np.unique(x.astype(np.uint32)).tobytes() for x in np.split(found, first[1:])] if len(first) else []
        block = table.column("block")[0].as_py() if table.num_rows else 0
        return pa.table({"bucket": pa.array(home[first], pa.int32()), "block": pa.array([block] * len(parts), pa.int32()), "anchors": pa.array(parts, pa.binary())})

    return run


def _answer(table: pa.Table) -> pa.Table:
    """For each block of a bucket, its anchors that another block has too."""
    held = [np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("anchors")]
    every = np.sort(np.concatenate(held))
    shared = np.unique(every[1:][every[1:] == every[:-1]])
    found = [x[np.isin(x, shared, assume_unique=True)].tobytes() for x in held]
    return pa.table({"bucket": table.column("bucket"), "block": table.column("block"), "anchors": pa.array(found, pa.binary())})


def merged(owner: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Join spans of one owner that overlap or touch."""
    order = np.lexsort((starts, owner))
    owner, starts, ends = owner[order], starts[order], ends[order]
    far = int(ends.max(initial=0)) + 1
    reach = np.maximum.accumulate(ends + owner * far) - owner * far
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (starts[1:] > reach[:-1])
    first = np.flatnonzero(new)
    return owner[first], starts[first], reach[np.append(first[1:], len(owner)) - 1] if len(first) else ends


def earliest(content: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which of some pieces are in a document with the smallest doc_id among those with equal content."""
    order = np.lexsort((ids, content))
    first = groups_of(content[order])
    least = np.repeat(ids[order[first]], np.diff(np.append(first, len(order))))
    found = np.empty(len(order), bool)
    found[order] = ids[order] == least
    return found


def _sort_out(buckets: int, shards: int, length: int):
    """The pieces of a block around shared anchors, and as rows without a piece the spans that repeat another text of the block."""

    def run(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = _without(table, answers.filter(answers.column("anchors").is_null()))
        answers = answers.filter(answers.column("anchors").is_valid())
        shared = np.concatenate([np.zeros(0, np.uint64), *(
            np.frombuffer(x.as_buffer(), np.uint32).astype(np.uint64) | np.uint64(b << 32) for b, x in zip(answers.column("bucket").to_pylist(), answers.column("anchors")))])
        found, row = [(*[np.zeros(0, np.int64)] * 3, *[np.zeros(0, np.uint64)] * 2)], 0
        for part in pieces(table):
            texts = Texts(part.column("text"))
            starts, ends, hashes = anchored(texts, length)
            doc = np.searchsorted(texts.ends, starts, "right")
            found.append((doc + row, starts - texts.starts[doc], ends - texts.starts[doc], hashes, texts.hashes(starts, ends, EXACT)))
            row += part.num_rows
        doc, starts, ends, hashes, content = (np.concatenate(x) for x in zip(*found))
        ids, keys = (table.column(c).to_numpy() for c in ("doc_id", "key"))
        order = np.lexsort((ids[doc], hashes))
        same = hashes[order][1:] == hashes[order][:-1]
        within = np.zeros(len(doc), bool)
        within[order[1:][same]] = within[order[:-1][same]] = True
        kept = np.flatnonzero(within | np.isin((hashes & np.uint64(2**32 - 1)) | (_bucket(hashes, buckets).astype(np.uint64) << np.uint64(32)), shared))
        doc, starts, ends, hashes, content = (x[kept] for x in (doc, starts, ends, hashes, content))

        # Of equal pieces, only those of the smallest doc_id go on; the others are repeats of them.
        early = earliest(content, ids[doc])
        sent, repeat = np.flatnonzero(early), np.flatnonzero(~early)
        again = merged(doc[repeat], starts[repeat], ends[repeat])

        whole = Texts(table.column("text"))
        raw, at = whole.data.tobytes(), whole.starts[doc[sent]]
        held = [raw[a:b] for a, b in zip((at + starts[sent]).tolist(), (at + ends[sent]).tolist())]
        rows = np.concatenate([doc[sent], again[0]])
        return pa.table({
            "doc_id": ids[rows], "key": keys[rows],
            "shard": pa.array(np.concatenate([_bucket(hashes[sent], shards), keys[again[0]] % shards]), pa.int32()),
            "start": pa.array(np.concatenate([starts[sent], again[1]]), pa.int32()),
            "end": pa.array(np.concatenate([ends[sent], again[2]]), pa.int32()),
            "piece": pa.chunked_array([pa.array(held, pa.binary()), pa.nulls(len(again[0]), pa.binary())]),
        })

    return run


def _find_repeats(length: int):
    """Spans of a shard's pieces whose strings stand in a document with a smaller doc_id, and those that were known before."""

    def run(table: pa.Table) -> pa.Table:
        known = table.filter(table.column("piece").is_null()).select(["doc_id", "key", "start", "end"])
        table = table.filter(table.column("piece").is_valid())
        if not table.num_rows:
            return known
        content = np.fromiter(map(hash, table.column("piece").to_pylist()), np.int64, table.num_rows)
        early = earliest(content, table.column("doc_id").to_numpy())
        known = pa.concat_tables([known, table.filter(pa.array(~early)).select(known.column_names)])
        table = table.filter(pa.array(early))
        # No UTF-8 text holds the byte 255, so no string goes beyond its piece.
        data = np.frombuffer(b"\xff".join(table.column("piece").to_pylist()), np.uint8)
        ids, keys, begin, end = (table.column(c).to_numpy() for c in ("doc_id", "key", "start", "end"))
        sizes = (end - begin).astype(np.int64) + 1
        bounds = np.cumsum(sizes)
        order = suffix_array(data, length)
        repeats = common_prefix_reaches(data, order, length)
        owner = np.repeat(np.arange(len(sizes)), sizes)[order]
        whole = order + length < bounds[owner]
        order, repeats, owner = order[whole], repeats[whole], owner[whole]
        if len(order):
            repeats[0] = False
            first = np.flatnonzero(~repeats)
            least = np.repeat(np.minimum.reduceat(ids[owner], first), np.diff(np.append(first, len(order))))
            later = ids[owner] > least
            order, owner = order[later], owner[later]
        starts = order - (bounds - sizes)[owner] + begin[owner]
        owner, starts, ends = merged(owner, starts, starts + length)
        found = pa.table({"doc_id": ids[owner], "key": keys[owner], "start": pa.array(starts, pa.int32()), "end": pa.array(ends, pa.int32())})
        return pa.concat_tables([known.cast(found.schema), found])

    return run


def _cut(table: pa.Table, spans: pa.Table) -> pa.Table:
    """Join the spans of each text of a block and digest what lies outside them."""
    known, row = np.unique(_rows(table), return_inverse=True)
    owner, starts, ends = merged(np.searchsorted(known, _rows(spans)), *(spans.column(c).to_numpy().astype(np.int64) for c in ("start", "end")))
    first, last = np.searchsorted(owner, row), np.searchsorted(owner, row, "right")
    sizes, digests = [], []
    for text, a, b in zip(table.column("text"), first.tolist(), last.tolist()):
        held, kept, at = (text.as_py() or "").encode(), hashlib.sha256(), 0
        for start, end in zip(starts[a:b].tolist(), ends[a:b].tolist()):
            kept.update(held[at:start])
            at = end
        kept.update(held[at:])
        sizes.append(len(held))
        digests.append(kept.hexdigest())
    bounds = np.append(0, np.cumsum(last - first))
    at = np.arange(bounds[-1]) + np.repeat(first - bounds[:-1], last - first)
    removed = pa.StructArray.from_arrays([pa.array(starts[at], pa.int32()), pa.array(ends[at], pa.int32())], ["start", "end"])
    return pa.table({
        "doc_id": table.column("doc_id"), "n_bytes": pa.array(sizes, pa.int64()),
        "removed": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), removed), "kept_sha256": pa.array(digests, pa.string()),
    })


def repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_bytes, removed (spans of bytes, joined) and kept_sha256 (of the bytes outside them), one row per row of ``docs`` (doc_id, text).

    ``length`` is 24 bytes at least.
    """
    if length < ANCHOR + 8:
        raise ValueError(f"length must be {ANCHOR + 8} or more")
    ship_package(docs.sparkSession)
    blocks = text_bytes(docs) // BLOCK_BYTES + 1
    held = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_id"), F.coalesce(F.xxhash64("text"), F.lit(0)).alias("key"), "text")
    block = F.pmod(F.xxhash64("doc_id", "key"), F.lit(blocks)).cast("int").alias("block")
    held = held.select("*", block)

    same = ["key", "hash", "n_bytes"]
    sized = held.where(F.octet_length("text") >= length).select("block", "doc_id", "key", F.hash("text").alias("hash"), F.octet_length("text").cast("long").alias("n_bytes"))
    copies = written(sized.join(sized.groupBy(same).agg(F.min("doc_id").alias("first")), same).where("doc_id > first").select("block", "doc_id", "key", "n_bytes"), "whole-copies")

    # All uses of the dealt texts read the same shuffle.
    dealt = held.repartition(blocks, "block").groupBy("block")
    asked = dealt.cogroup(copies.groupBy("block")).applyInArrow(_ask(blocks, length), ASKED_SCHEMA)
    answers = asked.groupBy("bucket").applyInArrow(_answer, ASKED_SCHEMA).unionByName(copies.select("block", "doc_id", "key"), allowMissingColumns=True)
    parts = dealt.cogroup(answers.groupBy("block")).applyInArrow(_sort_out(blocks, SHARDS * blocks, length), PIECE_SCHEMA)
    spans = parts.groupBy("shard").applyInArrow(_find_repeats(length), SPAN_SCHEMA)
    spans = spans.unionByName(copies.select("doc_id", "key", F.lit(0).alias("start"), F.col("n_bytes").cast("int").alias("end")))
    cut = dealt.cogroup(spans.select("*", block).groupBy("block")).applyInArrow(_cut, f"doc_id long, n_bytes long, removed {REMOVED}, kept_sha256 string")
    return cut.withColumn("doc_id", F.nullif("doc_id", F.lit(LAST)))


def passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of earlier ones, and a digest of the rest."""
    found = repeated_passages(read_table(spark, data_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x.end - x.start)
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256")
