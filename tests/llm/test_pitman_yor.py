"""Word statistics against plain Python; probabilities that sum to one and beat single words."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from fusionframe.llm.pitman_yor import Seating, _ask, chances, corpus_language_model, first_tables, pack, score_documents, seat_again, unpack


def words(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def plain(rows, learn):
    seen = Counter(w for k, t in rows if learn(k) for w in words(t))
    n, v = sum(seen.values()), len(seen)
    return sorted((k, learn(k), len(words(t)), sum(seen[w] > 0 for w in words(t)), n, round(sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in words(t)), 6)) for k, t in rows)


def test_documents(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect()]
    got = corpus_language_model(spark, small_dir).collect()
    want = plain(rows, lambda k: zlib.crc32(str(k).encode()) % 7 != 2)
    assert sorted((r.doc_id, not r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == want
    fresh = [r for r in got if r.held_out]
    assert sum(r.score for r in fresh) > sum(r.base_score for r in fresh)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "The the\tcat"), (3, "The the\tcat"), (3, "dog"), (4, "É" * 900_000), (5, "new words"), (None, "dog")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, score string")
    got = score_documents(docs, F.coalesce("doc_id", F.lit(0)) != 5).collect()
    assert sorted((r.doc_id or 0, r.training, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in got) == plain([(k or 0, t) for k, t in rows], lambda k: k != 5)
    assert all(r.score < 0 for r in got)
    assert score_documents(docs.limit(0), F.lit(True)).collect() == []
    assert all(r.score <= 0 and not r.n_known for r in score_documents(docs, F.lit(False)).collect())


def test_the_word_before_counts(spark):
    rows = [(k, t) for k, t in enumerate(["red fish", "mad dogs"] * 30 + ["red fish", "mad fish", "mad dogs", "red dogs"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_documents(docs, F.col("doc_id") < 60).collect()}
    assert score[60] > score[61] + 0.3 and score[62] > score[63] + 0.3


def test_blocks_change_little(spark, tiny_dir, monkeypatch):
    docs = spark.read.parquet(os.path.join(tiny_dir, "documents.parquet"))
    whole = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") % 5 != 0).collect()}
    monkeypatch.setattr("fusionframe.llm.pitman_yor.BLOCK_BYTES", 100_000)
    for r in score_documents(docs, F.col("doc_id") % 5 != 0).collect():
        assert r[:5] == whole[r.doc_id][:5] and math.isclose(r.score, whole[r.doc_id].score, rel_tol=0.02)


def test_probabilities_sum_to_one():
    rng, seating = np.random.default_rng(2), Seating()
    word, context = (x.ravel() for x in np.meshgrid(np.arange(400), np.arange(3), indexing="ij"))
    customers = rng.geometric(0.05, len(word)) * (rng.random(len(word)) < 0.7)
    customers[::3] += 1
    customers[-3:] = 0  # the last word is unknown
    dishes, distinct = len(np.unique(word[customers > 0])), np.bincount(context, customers > 0)
    held, served = first_tables(word, context, customers, distinct), distinct.sum()
    for sweep in range(seating.sweeps):
        more = np.bincount(held["context"], held["tables"] - 1)
        seat_again(held, more, distinct.sum() + more.sum(), dishes, sweep, seating, rng)
        assert ((held["tables"] >= 1) & (held["tables"] <= held["customers"])).all()
    tables = distinct + np.bincount(held["context"], held["mean"] - 1.0)
    chance = chances(word, context, customers, held["mean"], [np.bincount(context, customers), tables], tables.sum(), dishes, seating)
    assert dishes == 399 and np.allclose(np.bincount(context, chance), 1, atol=1e-5)


def test_pairs_travel_in_few_bytes():
    rng = np.random.default_rng(5)
    texts = [" ".join(map(str, rng.zipf(1.3, 3000) % 50_000)) for _ in range(40)]  # made-up words
    distinct = {pair for t in texts for pair in zip([None, *t.split()], words(t))}
    table = pa.table({"text": texts, "training": [True] * 40, "block": pa.array([0] * 40, pa.int32())})
    assert _ask(3)(table).nbytes < 12 * len(distinct)


def test_arrays_come_back():
    arrays = (np.array([3, 2**40]), np.zeros(0), np.array([-1, 5], np.int32), np.array([0.5], np.float32), np.array([2**64 - 1], np.uint64), np.zeros(0, np.int32))
    for x, y in zip(arrays, unpack(*pack(arrays)), strict=True):
        assert x.dtype == y.dtype and x.tolist() == y.tolist()


def test_only_the_last_step_stays_on_disk(spark, tiny_dir):
    folder = spark.conf.get("spark.checkpoint.dir")
    before = {os.path.join(at, f) for at, _, files in os.walk(folder) for f in files}
    assert corpus_language_model(spark, tiny_dir).count()
    left = {os.path.join(at, f) for at, _, files in os.walk(folder) for f in files} - before
    assert left and all("word-chances" in f for f in left)
