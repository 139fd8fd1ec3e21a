"""Line-first quality rules.

Every line is judged on its own: symbols in place of prose, navigation, shouting,
boilerplate phrases, short lines that end without punctuation, and repeats of an
earlier line. Failing lines are removed; a document is rejected when too large a
share of its text went with them, or when the whole text is too short or
repeats itself. All counts come from array operations over whole texts.

A null or empty text has no words: it fails the length rule. Every input row
gives one row, repeated ones included.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fusionframe.llm.text import CAPITALS, EXACT, LETTER_STARTS, NOT_SPACE, Texts, members, mixed, pieces
from fusionframe.session import ship_package
from fusionframe.sources.tables import read_table

SYMBOLS = members("#*$%&|<>")
SEPARATORS = members("|<>")
MARKS = members("!?#*$%&|<>=_~^@")
SMALL = members("abcdefghijklmnopqrstuvwxyz")
SENTENCE_ENDS = members(".!?\"'):;") | (np.arange(256) >= 128)
IN_LINE = np.ones(256, bool)
IN_LINE[10] = False

BOILERPLATE = (
    b"all rights reserved", b"cookie policy", b"privacy policy", b"terms of use", b"terms of service", b"enable javascript",
    b"accept cookies", b"uses cookies", b"lorem ipsum", b"click here", b"sign up for our newsletter", b"share on facebook",
)

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, "
    "n_lines long, n_failed_lines long, lost_share double, clean_text string"
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules; shares are of a line's characters outside white space."""

    symbol_share: float = 0.08
    separator_share: float = 0.15  # of the line's words
    mark_share: float = 0.12
    capital_share: float = 0.6  # of its Latin letters, in lines of over 20 letters
    short_line: int = 4  # words; shorter lines need an end of a sentence
    lost_share: float = 0.3  # a document that loses more of its text is rejected


def repeated(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: whether its owner has it again anywhere, and whether it had it before."""
    keys = mixed(values + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, before = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    before[order[1:][same]] = True
    again[order[1:][same]] = again[order[:-1][same]] = True
    return again, before


def judge(column: pa.Array, rules: LineRules, clean: bool) -> list[pa.Array]:
    """The columns of ``SCHEMA`` for a column of texts."""
    texts = Texts(column)
    n = len(texts)
    starts, ends, words = texts.words(NOT_SPACE)
    n_words = np.diff(words)
    owner = np.repeat(np.arange(n), n_words)

    hashes = texts.hashes(starts, ends, EXACT)
    third = np.flatnonzero(owner[2:] == owner[:-2]) if len(owner) > 2 else np.zeros(0, np.int64)
    windows = hashes[third] + mixed(hashes[third + 1] + mixed(hashes[third + 2])) if len(third) else np.zeros(0, np.uint64)
    again = third[repeated(owner[third], windows)[0]]
    covered = np.zeros(len(owner), bool)
    for k in range(3):
        covered[again + k] = True
    n_repeat = np.bincount(owner[covered], minlength=n)

    first, last, lines = texts.words(IN_LINE)
    line_words = np.searchsorted(starts, last) - np.searchsorted(starts, first)
    full = line_words > 0
    first, last, line_words = first[full], last[full], line_words[full]
    home = np.repeat(np.arange(n), np.diff(lines))[full]
    before = repeated(home, texts.hashes(first, last, EXACT))[1]
    n_dup = np.bincount(home[before], minlength=n)

    chars = texts.count(LETTER_STARTS, first, last)
    capitals, small = texts.count(CAPITALS, first, last), texts.count(SMALL, first, last)
    final = texts.data[ends[np.searchsorted(starts, last) - 1] - 1] if len(last) else np.zeros(0, np.uint8)
    failed = before | (texts.count(SYMBOLS, first, last) > rules.symbol_share * chars)
    failed |= texts.count(SEPARATORS, first, last) > rules.separator_share * line_words
    failed |= texts.count(MARKS, first, last) > rules.mark_share * chars
    failed |= (capitals > rules.capital_share * (capitals + small)) & (capitals > 20)
    failed |= (line_words < rules.short_line) & ~SENTENCE_ENDS[final]
    lower = texts.data.tobytes().lower()
    for phrase in BOILERPLATE:
        at = lower.find(phrase)
        while at >= 0:
            line = np.searchsorted(first, at, "right") - 1
            failed[line] |= at + len(phrase) <= last[line]
            at = lower.find(phrase, at + 1)

    total = texts.count(LETTER_STARTS, texts.starts, texts.ends)
    lost = np.bincount(home[failed], chars[failed], minlength=n)
    share = lost / np.maximum(total, 1)
    base_failed = (n_words < 50) | (100 * n_repeat > 50 * n_words)
    held = texts.data.tobytes()
    kept_lines: list[list[bytes]] = [[] for _ in range(n)]
    if clean:
        for k in np.flatnonzero(~failed):
            kept_lines[home[k]].append(held[first[k] : last[k]])
    return [
        pa.array(x) for x in (
            n_words, total, texts.count(SYMBOLS, texts.starts, texts.ends), n_dup, n_repeat, base_failed, ~base_failed & (share <= rules.lost_share),
            np.bincount(home, minlength=n), np.bincount(home[failed], minlength=n), share,
        )
    ] + [pa.array([b"\n".join(x).decode() if clean else None for x in kept_lines], pa.string())]


def line_quality(docs: DataFrame, rules: LineRules = LineRules(), clean: bool = True) -> DataFrame:
    """Judge ``docs`` (doc_id, text); with ``clean``, ``clean_text`` holds the lines that passed."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", *(x.split()[0] for x in SCHEMA.split(", "))]
        for batch in batches:
            for part in pieces(batch):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *judge(part.column("text"), rules, clean)], names)

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {SCHEMA}")


def line_first_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep after their failing lines are gone, with the counts behind the verdict and a digest of the lines that passed."""
    return line_quality(read_table(spark, data_dir, "documents")).withColumn("clean_text", F.sha2("clean_text", 256)).withColumnRenamed("clean_text", "clean_sha256")
