"""Token ids in flat binary files with 64-bit document offsets.

Documents are dealt by ranges of doc_id, so that reading the files in order
gives all documents in ascending order of doc_id. Each task writes

- ``part-N.ids``: the ids one after another, in the smallest unsigned type that
  holds the vocabulary, little-endian;
- ``part-N.docs``: doc_id and start within the file of each document, two
  signed 64-bit integers each.

A part's base, the number of ids in all parts before it, comes from a prefix
sum over the parts, kept in the table ``parts`` beside the files. Files appear
under their final name only when complete, so a task that is repeated after an
executor is lost replaces them by equal ones. Readers memory-map local files.

A null text is an empty one: it holds only the end id. Repeated ids of
documents keep all their rows, ordered by text. Rows without a doc_id come first.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fusionframe.llm.text import ALPHANUMERIC, EXACT, NOT_SPACE, Texts, members, pieces
from fusionframe.llm.word_bpe import tokenizer_path
from fusionframe.session import job_dir, ship_package, spread, written
from fusionframe.sources.tables import read_table

END_ID = 2
#: Words whose ids a worker keeps; when there are more, it starts afresh.
KEPT_WORDS = 1_000_000
#: What stands for a missing doc_id in the files.
NO_ID = -(1 << 63)
STOPS = members(",.")
PART_SCHEMA = "part int, n_docs long, n_ids long"
DOC_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or a URI."""
    return fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), os.path.abspath(folder))


class WordIds:
    """Ids of words by the words' 64-bit hashes, in arrays: a batch's words are looked up in a few operations."""

    def __init__(self, kind: np.dtype, slots: int = 4 * KEPT_WORDS):
        self.mask = np.uint64((1 << (slots - 1).bit_length()) - 1)
        self.hashes = np.zeros(int(self.mask) + 1, np.uint64)
        self.places = np.zeros(len(self.hashes), np.int32)
        self.ids, self.bounds = [np.zeros(0, kind)], [np.zeros(1, np.int64)]
        self.count = 0

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        """Where each hash is, or the free slot where it would be."""
        slots = hashes & self.mask
        rest = np.arange(len(hashes))
        while len(rest):
            there = self.hashes[slots[rest]]
            rest = rest[(there != hashes[rest]) & (there != 0)]
            slots[rest] = (slots[rest] + np.uint64(1)) & self.mask
        return slots

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each word, or -1."""
        slots = self._slots(hashes)
        return np.where(self.hashes[slots] == hashes, self.places[slots], -1)

    def add(self, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Add distinct new words; ``ids`` are those of all words, one after another."""
        places = np.arange(self.count, self.count + len(hashes), dtype=np.int32)
        self.count += len(hashes)
        while len(hashes):
            slots = self._slots(hashes)
            self.hashes[slots], self.places[slots] = hashes, places
            lost = self.hashes[slots] != hashes  # two words wanted one slot
            self.places[slots[~lost]] = places[~lost]
            hashes, places = hashes[lost], places[lost]
        self.ids = [np.concatenate([*self.ids, ids])]
        self.bounds = [np.concatenate([*self.bounds, self.bounds[-1][-1] + np.cumsum(sizes)])]

    def gather(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words at some places, one after another, and where each word's ids start (one more entry for the end)."""
        starts = self.bounds[0][places]
        ends = np.concatenate(([0], np.cumsum(self.bounds[0][places + 1] - starts)))
        return self.ids[0][np.arange(ends[-1]) + np.repeat(starts - ends[:-1], np.diff(ends))], ends


class LibraryEncoder:
    """Ids from the tokenizers library, which sees each word of a worker's texts once.

    For tokenizers that drop white space and cut between letters and other
    characters: there, the ids of a text are those of its parts, one after another.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.kind = np.dtype(np.min_scalar_type(size)).newbyteorder("<")
        self.words = WordIds(self.kind)
        whole, *parts = (x.ids for x in self.tokenizer.encode_batch(["one two,", "one", "two", ","], add_special_tokens=False))
        if whole != sum(parts, []):
            raise ValueError(f"{path} doesn't cut texts at white space and punctuation")

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Ids of new words, a thousand in one text: a call for each would take longer than encoding it."""
        cut = [words[at : at + 1000] for at in range(0, len(words), 1000)]
        ids, sizes = [np.zeros(0, self.kind)], []
        for some, found in zip(cut, self.tokenizer.encode_batch([" ".join(x) for x in cut], add_special_tokens=False)):
            ids.append(np.array(found.ids, self.kind))
            places = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
            sizes.append(np.diff(np.searchsorted(places, np.cumsum([0, *(len(w) + 1 for w in some)]))))
        self.words.add(hashes, np.concatenate(ids), np.concatenate(sizes))

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a column, one after another, and where each text's ids start (one more entry for the end)."""
        texts = Texts(column)
        starts, ends, bounds = texts.words(NOT_SPACE)
        # A comma or full stop after a plain word is a part of its own.
        split = (texts.count(~ALPHANUMERIC, starts, ends) == 1) & STOPS[texts.data[ends - 1]] & (ends - starts > 1)
        parts = np.concatenate(([0], np.cumsum(1 + split)))
        starts, ends = np.repeat(starts, 1 + split), np.repeat(ends, 1 + split)
        stops = parts[1:][split] - 1
        starts[stops] = ends[stops - 1] = ends[stops] - 1

        hashes = np.maximum(texts.hashes(starts, ends, EXACT), np.uint64(1))
        places = self.words.find(hashes)
        if (places < 0).any():
            if self.words.count > KEPT_WORDS:
                self.words, places = WordIds(self.kind), np.full(len(hashes), -1)
            unknown = np.flatnonzero(places < 0)
            new, first = np.unique(hashes[unknown], return_index=True)
            if self.words.count + len(new) > 2 * KEPT_WORDS:
                self.words = WordIds(self.kind, 4 * len(new))
                new, unknown = np.unique(hashes, return_index=True)
                first = np.arange(len(new))
            data = texts.data.tobytes()
            self._learn(new, [data[a:b].decode() for a, b in zip(starts[unknown[first]].tolist(), ends[unknown[first]].tolist())])
            places = self.words.find(hashes)
        ids, at = self.words.gather(places)
        return ids, at[parts[bounds]]


_loaded: dict[str, LibraryEncoder] = {}


def loaded(path: str) -> LibraryEncoder:
    """The encoder of a file, read once by each Python worker."""
    if path not in _loaded:
        _loaded[path] = LibraryEncoder(path)
    return _loaded[path]


def write_token_files(docs: DataFrame, folder: str, path: str, end_id: int = END_ID) -> DataFrame:
    """Encode whole texts, append ``end_id`` to each, and write them below ``folder``; returns the table of parts with their bases."""
    ship_package(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = loaded(path)
        task = TaskContext.get()
        part = task.partitionId()
        store, root = open_folder(folder)
        store.create_dir(root, recursive=True)
        names = [f"{root}/part-{part:06d}.{kind}" for kind in ("ids", "docs")]
        n_docs = n_ids = 0
        with store.open_output_stream(f"{names[0]}.{task.taskAttemptId()}") as ids, store.open_output_stream(f"{names[1]}.{task.taskAttemptId()}") as index:
            for batch in batches:
                for some in pieces(batch):
                    found, bounds = encoder.encode(some.column("text"))
                    keys = some.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
                    index.write(np.column_stack([keys, n_ids + bounds[:-1] + np.arange(len(keys))]).astype("<i8").tobytes())
                    ids.write(np.insert(found, bounds[1:], end_id).tobytes())
                    n_docs, n_ids = n_docs + len(keys), n_ids + len(found) + len(keys)
        for name in names:
            store.move(f"{name}.{task.taskAttemptId()}", name)
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([n_docs]), pa.array([n_ids])], ["part", "n_docs", "n_ids"])

    dealt = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    parts = written(dealt.mapInArrow(write, PART_SCHEMA), "token-parts")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("*", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))


def read_token_files(parts: DataFrame, folder: str, kind: str) -> DataFrame:
    """One row per document from the files: where its ids start among all, how many there are, and their CRC-32 as unsigned 32-bit integers."""
    ship_package(parts.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                if not row["n_docs"]:
                    continue
                names = [f"{root}/part-{row['part']:06d}.{x}" for x in ("ids", "docs")]
                if isinstance(store, fs.LocalFileSystem):
                    ids, index = (np.memmap(name, t, "r") for name, t in zip(names, (kind, "<i8")))
                else:
                    ids, index = (np.frombuffer(store.open_input_file(name).read(), t) for name, t in zip(names, (kind, "<i8")))
                index = index.reshape(-1, 2)
                starts = np.append(index[:, 1], row["n_ids"])
                for at in range(0, len(index), 10_000):
                    some = starts[at : at + 10_001]
                    sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(some, some[1:])]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(index[at : at + 10_000, 0], mask=index[at : at + 10_000, 0] == NO_ID), pa.array(row["base"] + some[:-1]), pa.array(np.diff(some)), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    return spread(parts).mapInArrow(read, DOC_SCHEMA)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's ids to token files and describe them as read back."""
    folder, path = job_dir(spark, "token-files", fresh=True), tokenizer_path()
    parts = write_token_files(read_table(spark, data_dir, "documents"), folder, path)
    return read_token_files(parts, folder, LibraryEncoder(path).kind.str)
