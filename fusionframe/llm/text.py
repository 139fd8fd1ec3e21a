"""Words of whole Arrow text columns as NumPy arrays.

A text column is one run of UTF-8 bytes, so words, their hashes and their
documents come from a few array operations over all texts of a batch instead of
a Python string per word. ``None`` counts as an empty text everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text that one array operation handles at a time; a longer text is handled whole.
PIECE_BYTES = 2_000_000

_RANDOM = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: One random 64-bit value for each byte, the same for A-Z as for a-z.
FOLDED = _RANDOM.copy()
FOLDED[65:91] = _RANDOM[97:123]
EXACT = _RANDOM

#: Bytes that belong to words: all but white space, and digits, Latin letters and everything beyond ASCII.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True

#: The first byte of every character that isn't white space.
LETTER_STARTS = NOT_SPACE.copy()
LETTER_STARTS[128:192] = False

_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def powers(kind: str, n: int) -> np.ndarray:
    """Powers of the hash base, or of its inverse modulo 2**64."""
    have = _powers.get(kind)
    if have is None or len(have) < n:
        base = _BASE if kind == "base" else pow(_BASE, -1, 2**64)
        steps = np.full(max(n, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        have = _powers[kind] = np.multiply.accumulate(steps)
    return have[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Texts:
    """The texts of one Arrow column: ``data`` holds their bytes, text i those from ``ends[i - 1]`` (0 at first) to ``ends[i]``."""

    def __init__(self, column: pa.Array | pa.ChunkedArray):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
            if isinstance(column, pa.ChunkedArray):
                column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
        column = column.cast(pa.large_string()).fill_null("")
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.data, self.bounds = data, bounds - bounds[0]
        self.starts, self.ends = self.bounds[:-1], self.bounds[1:]

    def __len__(self) -> int:
        return len(self.ends)

    def words(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every longest run of ``inside`` bytes within a text, and per text the number of runs before it (one more entry for the total).

        ``inside`` says of each byte whether it belongs to words, or, as a
        number, to which kind of run (0: none).
        """
        held = inside[self.data]
        first = np.concatenate(([True], held[1:] != held[:-1])) if len(held) else np.zeros(0, bool)
        last = np.concatenate((first[1:], [True])) if len(held) else first.copy()
        full = self.ends > self.starts
        first[self.starts[full]] = True
        last[self.ends[full] - 1] = True
        starts = np.flatnonzero(first & (held != 0))
        return starts, np.flatnonzero(last & (held != 0)) + 1, np.searchsorted(starts, self.bounds)

    def count(self, inside: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Bytes of a kind in each byte run."""
        total = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(inside[self.data], out=total[1:])
        return total[ends] - total[starts]

    def hashes(self, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = FOLDED) -> np.ndarray:
        """64-bit hashes of byte runs; equal runs have equal hashes wherever they stand."""
        n = len(self.data)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(values[self.data] * powers("base", n), out=total[1:])
        return mixed((total[ends] - total[starts]) * powers("inverse", n + 1)[starts])


def pieces(batch: pa.RecordBatch | pa.Table, column: str = "text", limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch | pa.Table]:
    """Cut a batch into runs of rows with about ``limit`` bytes of text each."""
    if not batch.num_rows:
        return
    held = Texts(batch.column(column)).ends
    at = 0
    while at < len(held):
        before = held[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(held, before + limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def groups_of(sorted_values: np.ndarray) -> np.ndarray:
    """Index of the first entry of each run of equal values."""
    if not len(sorted_values):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate(([True], sorted_values[1:] != sorted_values[:-1])))


def remainder(divisor: int, key: str = "doc_id") -> Column:
    """crc32 of a key written as text, modulo ``divisor``: a split that any engine can repeat."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def text_bytes(docs: DataFrame, column: str = "text") -> int:
    """Bytes of all texts, to choose how many blocks a job deals them into."""
    return docs.agg(F.sum(F.octet_length(column))).first()[0] or 0


def members(*characters: str) -> np.ndarray:
    """Which bytes are among some ASCII characters."""
    table = np.zeros(256, bool)
    table[list("".join(characters).encode())] = True
    return table


CAPITALS = members("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
