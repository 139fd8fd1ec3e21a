"""Benchmark decontamination with a distributed positional inverted index.

``build_index`` stores, for each shard of training documents, the sorted
positions of every term (one row per shard, no shuffle: a document's postings
stay together, so no term's list is ever gathered from the whole corpus).
``find_phrases`` intersects those lists for windows of test words, starting
with the shard's rarest term of each window and shifting every list by the
term's place in the window. It also returns the items of windows whose terms all
stand near the rarest one, in any order, as in passages that were reworded.
``find_near`` returns documents that hold all terms of a query within a number
of words of its rarest term.

Test words are searched a bounded number at a time, and the driver and the tasks
hold one such block. An indexed row is known by its shard and its place there, so
the result is one row per document row however many blocks there are.

Words are runs of digits, Latin letters and characters beyond ASCII, with A-Z
lower-cased. A null or empty text has no words; its document still gets a row.
Repeated documents and repeated items are each handled on their own, and
documents without an id are left out.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fusionframe.llm.text import ALPHANUMERIC, Texts, groups_of, pieces
from fusionframe.session import ship_package, written
from fusionframe.sources.tables import read_table

WINDOW = 10
#: Words between the rarest term of a window and any other one that still counts as near.
SLOP = 15
#: Test words that are searched at a time; the tests of one search are held by every task.
BLOCK_WORDS = 2_000_000
#: With more distinct test words than this, the index keeps every term instead of a broadcast list.
MAX_TERMS = 4_000_000

INDEX_SCHEMA = "shard string, ids binary, first_words binary, terms binary, term_starts binary, positions binary"
HIT_SCHEMA = "shard string, row int, doc_id long, n_words long, hits array<int>, items array<string>, near array<string>"


@dataclass
class Queries:
    """Windows of hashed words: row i of ``terms`` (-1 fills up short windows) belongs to item ``items[i]``."""

    vocabulary: np.ndarray
    terms: np.ndarray
    lengths: np.ndarray
    items: list[str | None]


def _hashed_words(column) -> tuple[np.ndarray, np.ndarray]:
    texts = Texts(column)
    starts, ends, bounds = texts.words(ALPHANUMERIC)
    return texts.hashes(starts, ends), bounds


def searched_terms(items: DataFrame, most: int = MAX_TERMS) -> np.ndarray | None:
    """The distinct word hashes of all test items, sorted; None if there are more than ``most``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(_hashed_words(part.column("text"))[0]).view(np.int64))], ["term"])

    found = items.select("text").mapInArrow(run, "term long").distinct().limit(most + 1).toArrow().column("term").to_numpy()
    return np.sort(found.view(np.uint64)) if len(found) <= most else None


def query_blocks(items: DataFrame, window: int, block_words: int) -> Iterator[Queries]:
    """Cut the test items into windows of ``window`` consecutive words, a bounded number of words at a time."""
    held: list[tuple[str | None, np.ndarray]] = []
    size = 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        hashes, _ = _hashed_words(pa.array([row[1]], pa.string()))
        if len(hashes):
            held.append((row[0], hashes))
            size += len(hashes)
        if size >= block_words:
            yield _queries(held, window)
            held, size = [], 0
    if held:
        yield _queries(held, window)


def _queries(held: list[tuple[str | None, np.ndarray]], window: int) -> Queries:
    vocabulary = np.unique(np.concatenate([h for _, h in held]))
    rows, names = [], []
    for name, hashes in held:
        terms = np.searchsorted(vocabulary, hashes)
        cut = np.full((max(1, len(terms) - window + 1), window), -1, np.int64)
        for k in range(min(window, len(terms))):
            cut[:, k] = terms[k : k + len(cut)]
        rows.append(cut)
        names += [name] * len(cut)
    terms = np.concatenate(rows)
    return Queries(vocabulary, terms, (terms >= 0).sum(axis=1), names)


def build_index(docs: DataFrame, terms: np.ndarray | None = None) -> DataFrame:
    """Postings of ``docs`` (doc_id, text), one row per shard of about two million bytes.

    ``terms`` (sorted word hashes) limits the index to words that will be
    searched; every word still counts for positions and document lengths.
    """
    ship_package(docs.sparkSession)
    kept = docs.sparkSession.sparkContext.broadcast(terms) if terms is not None else None

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                hashes, bounds = _hashed_words(part.column("text"))
                position = np.arange(len(hashes), dtype=np.int64)
                if kept is not None and len(kept.value):
                    at = np.minimum(np.searchsorted(kept.value, hashes), len(kept.value) - 1)
                    position = np.flatnonzero(kept.value[at] == hashes)
                    hashes = hashes[position]
                elif kept is not None:
                    position, hashes = position[:0], hashes[:0]
                order = np.argsort(hashes, kind="stable")
                hashes, position = hashes[order], position[order]
                first = groups_of(hashes)
                ids = part.column("doc_id").cast(pa.int64()).to_numpy(zero_copy_only=False)
                held = (ids.astype(np.int64), bounds.astype(np.int64), hashes[first], np.append(first, len(hashes)), position.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uuid.uuid4().hex]), *(pa.array([x.tobytes()], pa.binary()) for x in held)], ["shard", "ids", "first_words", "terms", "term_starts", "positions"])

    return docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(shards, INDEX_SCHEMA)


class Shard:
    """The postings of one index row."""

    def __init__(self, name: str, row: dict[str, bytes]):
        self.name = name
        self.ids, self.first_words = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["first_words"], np.int64)
        self.terms, self.term_starts = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["term_starts"], np.int64)
        self.positions = np.frombuffer(row["positions"], np.int32).astype(np.int64)
        counts = np.diff(self.term_starts)
        #: Term and position in one sorted number, so that one binary search intersects the lists of all windows.
        self.postings = (np.repeat(np.arange(len(counts), dtype=np.int64), counts) << 32) | self.positions

    def lookup(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place of each word among this shard's terms, and its number of postings."""
        if not len(self.terms):
            return np.zeros(len(vocabulary), np.int64), np.zeros(len(vocabulary), np.int64)
        at = np.minimum(np.searchsorted(self.terms, vocabulary), len(self.terms) - 1)
        return at, np.where(self.terms[at] == vocabulary, np.diff(self.term_starts)[at], 0)

    def candidates(self, queries: Queries) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Windows whose terms this shard all has: their query rows, their places from the rarest term on, their terms, and each posting of the rarest term (window, position)."""
        at, counts = self.lookup(queries.vocabulary)
        many = np.iinfo(np.int64).max
        counts = np.where(queries.terms >= 0, counts[queries.terms], many)
        rows = np.flatnonzero(counts.min(axis=1) > 0)
        order = np.argsort(counts[rows], axis=1, kind="stable")
        rarest = order[:, 0]
        terms = at[queries.terms[rows]]
        first, n = self.term_starts[terms[np.arange(len(rows)), rarest]], counts[rows, rarest]
        pair = np.repeat(np.arange(len(rows)), n)
        within = np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n)
        return rows, order, terms, pair, self.positions[np.repeat(first, n) + within]

    def _first_at(self, postings: np.ndarray) -> np.ndarray:
        return self.postings[np.minimum(np.searchsorted(self.postings, postings), len(self.postings) - 1)]

    def phrases(self, queries: Queries, found: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
        """All (query row, first word) at which a window occurs within one document; ``found`` are its ``candidates``."""
        rows, order, terms, pair, spot = found
        start = spot - order[pair, 0]
        ok = start >= 0
        pair, start = pair[ok], start[ok]
        for k in range(1, queries.terms.shape[1]):
            if not len(pair):
                break
            place = order[pair, k]
            sought = (terms[pair, place] << 32) | (start + place)
            ok = (self._first_at(sought) == sought) | (queries.terms[rows[pair], place] < 0)
            pair, start = pair[ok], start[ok]
        last = start + queries.lengths[rows[pair]] - 1
        whole = np.searchsorted(self.first_words, start, "right") == np.searchsorted(self.first_words, last, "right")
        return rows[pair[whole]], start[whole]

    def near_windows(self, queries: Queries, slop: int, found: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
        """All (query row, document) where every term of a window stands within ``slop`` words of its rarest one."""
        rows, order, terms, pair, spot = found
        doc = np.searchsorted(self.first_words, spot, "right") - 1
        low, high = np.maximum(spot - slop, self.first_words[doc]), np.minimum(spot + slop, self.first_words[doc + 1] - 1)
        for k in range(1, queries.terms.shape[1]):
            if not len(pair):
                break
            place = order[pair, k]
            term = terms[pair, place] << 32
            next_one = self._first_at(term | low)
            ok = ((next_one >= term | low) & (next_one <= term | high)) | (queries.terms[rows[pair], place] < 0)
            pair, doc, low, high = pair[ok], doc[ok], low[ok], high[ok]
        return rows[pair], doc

    def near(self, terms: np.ndarray, slop: int) -> np.ndarray:
        """First words of the spots where all ``terms`` stand within ``slop`` words of the rarest one, in its document."""
        at, counts = self.lookup(terms)
        if not len(terms) or not counts.min():
            return np.zeros(0, np.int64)
        order = np.argsort(counts, kind="stable")
        lists = [self.positions[self.term_starts[at[k]] : self.term_starts[at[k] + 1]] for k in order]
        spots = lists[0]
        doc = np.searchsorted(self.first_words, spots, "right")
        low, high = np.maximum(spots - slop, self.first_words[doc - 1]), np.minimum(spots + slop + 1, self.first_words[doc])
        found = np.ones(len(spots), bool)
        for held in lists[1:]:
            found &= np.searchsorted(held, low) < np.searchsorted(held, high)
        return spots[found]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield Shard(batch.column("shard")[k].as_py(), {name: batch.column(name)[k].as_buffer() for name in batch.schema.names if name != "shard"})


def _names(n_docs: int, docs: np.ndarray, rows: np.ndarray, queries: Queries) -> pa.Array:
    """The distinct items of found windows for each document."""
    items: dict[int, set[str]] = {}
    for doc, row in zip(docs.tolist(), rows.tolist()):
        items.setdefault(doc, set()).add(queries.items[row])
    return pa.array([[x for x in items.get(k, ()) if x is not None] for k in range(n_docs)], pa.list_(pa.string()))


def find_phrases(index: DataFrame, queries: Queries, slop: int = SLOP) -> DataFrame:
    """One row per indexed document: its length, the places of words inside any occurring window, the items those belong to, and the items with a window whose terms stand near each other."""
    sought = index.sparkSession.sparkContext.broadcast(queries)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            candidates = shard.candidates(sought.value)
            rows, starts = shard.phrases(sought.value, candidates)
            near, near_docs = shard.near_windows(sought.value, slop, candidates)
            lengths = sought.value.lengths[rows]
            ends = np.cumsum(lengths)
            words = np.unique(np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0))
            bounds = np.searchsorted(words, shard.first_words)
            places = words - np.repeat(shard.first_words[:-1], np.diff(bounds))
            n = len(shard.ids)
            yield pa.RecordBatch.from_arrays([
                pa.array([shard.name] * n, pa.string()),
                pa.array(np.arange(n, dtype=np.int32)),
                pa.array(shard.ids),
                pa.array(np.diff(shard.first_words)),
                pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(places.astype(np.int32))),
                _names(n, np.searchsorted(shard.first_words, starts, "right") - 1, rows, sought.value),
                _names(n, near_docs, near, sought.value),
            ], ["shard", "row", "doc_id", "n_words", "hits", "items", "near"])

    return index.mapInArrow(search, HIT_SCHEMA)


def find_near(index: DataFrame, words: str, slop: int) -> DataFrame:
    """Documents (doc_id, word: place of the rarest term) that hold all ``words`` within ``slop`` words of the rarest."""
    terms = np.unique(_hashed_words(pa.array([words]))[0])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches):
            spots = shard.near(terms, slop)
            doc = np.searchsorted(shard.first_words, spots, "right") - 1
            yield pa.RecordBatch.from_arrays([pa.array(shard.ids[doc]), pa.array(spots - shard.first_words[doc])], ["doc_id", "word"])

    return index.mapInArrow(search, "doc_id long, word long")


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, slop: int = SLOP, block_words: int = BLOCK_WORDS, max_terms: int = MAX_TERMS) -> DataFrame:
    """Words of each document that stand inside a window of a test item.

    Returns doc_id, n_words, n_hit, n_items, items_sha256 (of the item ids,
    sorted as text and comma-joined), contaminated, and near_items: the ids of
    items with a window whose words all stand within ``slop`` words of the rarest
    one, in any order. Items without an id mark words but aren't counted.
    Documents without an id are left out; repeated ones keep a row each.
    """
    ship_package(docs.sparkSession)
    index = written(build_index(docs, searched_terms(items, max_terms)), "postings")
    parts, last = [], None
    for block in query_blocks(items, window, block_words):
        if last is not None:
            parts.append(written(find_phrases(index, last, slop), "phrases"))
        last = block
    if last is None:
        last = Queries(np.zeros(0, np.uint64), np.zeros((0, window), np.int64), np.zeros(0, np.int64), [])
    found = find_phrases(index, last, slop)
    if parts:
        lists = (F.flatten(F.collect_list(name)).alias(name) for name in ("hits", "items", "near"))
        found = reduce(DataFrame.unionByName, parts, found).groupBy("shard", "row", "doc_id", "n_words").agg(*lists)
    names = F.array_sort(F.array_distinct("items"))
    return found.select(
        "doc_id", "n_words",
        F.size(F.array_distinct("hits")).cast("long").alias("n_hit"),
        F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
        F.array_sort(F.array_distinct("near")).alias("near_items"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark items, over whole texts."""
    return contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
