"""Find passages that repeat themselves, as generated or badly extracted text does.

A run is a stretch of words with a smallest period q that no neighbouring word
extends, and that holds its period ``repeats`` times. Runs come from the suffix
automaton of the words. The prefixes are taken one after another; each recolours
the path from its state to the root of the suffix-link tree with its end. A
segment of that path that was coloured last by the end d words back, and reaches
down to states of length L >= d, shows a square: the last L + d words have
period d, and no smaller one. The square starts where the run does, so the last
one of each start and period is the run. Recolouring works as access does in
link-cut trees: the segments of a heavy path lie on a stack, and a prefix
replaces those above its state, which makes O(n log n) steps in all.

A run's windows of ``WINDOW`` words each have a copy one period away. Stretches
of a text in which every window has a copy that near are found by array
operations over whole batches; all of these, and nothing else, need the automaton.

Each input row gives one row. A null or empty text has no words and no runs.
Memory grows with the longest text, not with the number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fusionframe.llm.text import EXACT, NOT_SPACE, Texts, groups_of, mixed, pieces
from fusionframe.session import ship_package

WINDOW = 8
RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def suffix_automaton(word_ids: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Suffix link and longest length of every state, and the state of each prefix."""
    link, longest, step, prefixes = [-1], [0], [{}], []
    last = 0
    for word in word_ids:
        new, at = len(link), last
        link.append(0)
        longest.append(longest[last] + 1)
        step.append({})
        while at >= 0 and word not in step[at]:
            step[at][word] = new
            at = link[at]
        if at >= 0:
            to = step[at][word]
            if longest[to] != longest[at] + 1:
                link.append(link[to])
                longest.append(longest[at] + 1)
                step.append(step[to].copy())
                link[to] = split = len(link) - 1
                while at >= 0 and step[at].get(word) == to:
                    step[at][word] = split
                    at = link[at]
                to = split
            link[new] = to
        last = new
        prefixes.append(new)
    return link, longest, prefixes


def heavy_paths(link: list[int], longest: list[int]) -> list[int]:
    """For each state the top of its heavy path in the tree of suffix links."""
    down = np.argsort(longest, kind="stable").tolist()
    below, heavy = [1] * len(link), [-1] * len(link)
    for state in reversed(down[1:]):
        up = link[state]
        below[up] += below[state]
        if heavy[up] < 0 or below[state] > below[heavy[up]]:
            heavy[up] = state
    top = list(range(len(link)))
    for state in down[1:]:
        if heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def runs_of(word_ids: list[int], least: int, repeats: int) -> list[tuple[int, int, int]]:
    """start, length and period of all runs of at least ``least`` words and ``repeats`` periods."""
    link, longest, prefixes = suffix_automaton(word_ids)
    top = heavy_paths(link, longest)
    segments: list[list[tuple[int, int]]] = [[] for _ in link]
    ends: dict[tuple[int, int], int] = {}
    for end, state in enumerate(prefixes, 1):
        while state > 0:
            depth, path = longest[state], segments[top[state]]
            seen = []
            while path and path[-1][0] <= depth:
                seen.append(path.pop())
            if path:
                seen.append((depth, path[-1][1]))
            path.append((depth, end))
            for common, before in seen:
                period = end - before
                if common >= (repeats - 1) * period and common + period >= least:
                    ends[end - common - period, period] = end
            state = link[top[state]]
    return sorted((start, end - start, period) for (start, period), end in ends.items())


def _stretches(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of each stretch of words below consecutive windows."""
    first = groups_of(windows - np.arange(len(windows)))
    return windows[first], windows[np.append(first[1:], len(windows)) - 1 if len(first) else first] + WINDOW


def repetitive_stretches(hashes: np.ndarray, owner: np.ndarray, least: int, repeats: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every stretch in which each window of words has a copy near enough for a run."""
    n = len(owner) - WINDOW + 1
    at = np.flatnonzero(owner[WINDOW - 1 :] == owner[:n]) if n > 0 else np.zeros(0, np.int64)
    keys = mixed(owner[at].astype(np.uint64))
    for k in range(WINDOW):
        keys = mixed(keys + hashes[at + k])
    order = np.argsort(keys, kind="stable")
    gap = np.where(keys[order][1:] == keys[order][:-1], np.diff(at[order]), len(owner))
    near = np.empty(len(at), np.int64)
    near[order] = np.minimum(np.append(gap, len(owner)), np.insert(gap, 0, len(owner)))[: len(at)]
    at, near = at[near < len(owner)], near[near < len(owner)]
    while True:
        first, end = _stretches(at)
        size = np.repeat(end - first, end - first - WINDOW + 1)
        fits = (near * repeats <= size) & (size >= least)
        if fits.all():
            return first, end
        at, near = at[fits], near[fits]


def periodic_runs(docs: DataFrame, least: int = 24, repeats: int = 3) -> DataFrame:
    """``runs`` of each of ``docs`` (doc_id, text), by start and period, and the text ``collapsed``: its words
    joined by one space, each run cut to its first period."""
    if least < 3 * WINDOW or repeats < 3:
        raise ValueError(f"runs need at least {3 * WINDOW} words and 3 periods")
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                texts = Texts(part.column("text"))
                starts, ends, words = texts.words(NOT_SPACE)
                hashes = texts.hashes(starts, ends, EXACT)
                owner = np.repeat(np.arange(len(texts)), np.diff(words))
                found: dict[int, list[tuple[int, int, int]]] = {}
                for a, b in zip(*repetitive_stretches(hashes, owner, least, repeats)):
                    ids = np.unique(hashes[a:b], return_inverse=True)[1].tolist()
                    home = int(owner[a])
                    shift = int(a - words[home])
                    found.setdefault(home, []).extend((shift + s, n, p) for s, n, p in runs_of(ids, least, repeats))
                data, bounds = texts.data.tobytes(), texts.bounds.tolist()
                collapsed = []
                for k in range(len(texts)):
                    held = data[bounds[k] : bounds[k + 1]].split()
                    if found.get(k):
                        keep = np.ones(len(held), bool)
                        for s, n, p in found[k]:
                            keep[s + p : s + n] = False
                        held = [held[i] for i in np.flatnonzero(keep)]
                    collapsed.append(b" ".join(held))
                runs = [[{"start": s, "length": n, "period": p} for s, n, p in sorted(found.get(k, []), key=lambda r: (r[0], r[2]))] for k in range(len(texts))]
                kind = pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "length", "period")]))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(runs, kind), pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs {RUNS}, collapsed string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one that holds its period most often, and digests of all runs and of the collapsed text."""
    # Quotients of the same value are equal as doubles, and others differ, up to 10 million words.
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = periodic_runs(docs).withColumn("best", best)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
