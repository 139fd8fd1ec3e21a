"""The mix against a plain sharing of words by weight, and the laws of its samples."""

import os
import re

import pytest

from fusionframe.llm.source_mix import mix_sources, weighted_mix


def plain_targets(sizes, weights, budget, copies):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    total, full = budget * sum(sizes.values()), set()
    while True:
        left = total - sum(copies * sizes[s] for s in full)
        share = {s: copies * sizes[s] if s in full else left * weight[s] / sum(weight[t] for t in names if t not in full) for s in names}
        over = {s for s in names if s not in full and share[s] > copies * sizes[s]}
        if not over:
            return share
        full |= over


def test_takes_what_each_source_should_give(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        texts = spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()
        rows = weighted_mix(spark, folder).collect()
        words = sorted((r.doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in texts)
        assert sorted((r.doc_id, r["size"]) for r in rows) == words
        sizes, taken, target = {}, {}, {}
        for r in rows:
            sizes[r.source] = sizes.get(r.source, 0) + r["size"]
            taken[r.source] = taken.get(r.source, 0) + r.taken
            target[r.source] = r.target
            assert r.taken == r.copies * r["size"] and 0 <= r.copies <= 2
        assert target == pytest.approx(plain_targets(sizes, (3, 1, 2), 1.5, 2))
        assert taken == pytest.approx(target, rel=0.02)
        assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, weighted_mix(spark, folder).collect()), key=str)


def test_chances_follow_length(spark):
    """Of many documents with 8 and with 1,000 words, the longer ones are taken 10 times for every 4."""
    docs = spark.range(24_000).selectExpr("id doc_id", "'a' source", "repeat('w ', if(id % 6 = 0, 1000, 8)) text")
    rows = mix_sources(docs, (1,), budget=0.5).groupBy("size").avg("copies").collect()
    share = {r["size"]: r["avg(copies)"] for r in rows}
    assert share[8] / share[1000] == pytest.approx(0.4, abs=0.02)


def test_odd_rows(spark):
    rows = [(1, "a", "x y z", 5), (1, "a", "x y z", 5), (None, None, "one two", 5), (2, "", None, 5), (3, "b", " \n", 5), (4, "b", "w " * 300_000, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, size int")
    got = {(r.doc_id, r.source): (r["size"], r.source_size, r.taken) for r in mix_sources(docs, budget=2.0).collect()}
    assert got == {(1, "a"): (3, 6, 6), (None, None): (2, 2, 4), (2, ""): (0, 0, 0), (3, "b"): (0, 300_000, 0), (4, "b"): (300_000, 300_000, 600_000)}
    assert mix_sources(docs.limit(0)).collect() == []
    assert [r.taken for r in mix_sources(docs.where("doc_id = 2")).collect()] == [0]
