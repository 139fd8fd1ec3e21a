"""Components against comparing all pairs."""

import os
import random
import re
from collections import defaultdict

from fusionframe.llm.hyper_minhash import near_duplicate_documents, near_duplicates


def shingle_set(text, width):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()


def plain(texts, width):
    sets, lead = {k: shingle_set(t, width) for k, t in texts.items()}, {k: k for k in texts}

    def root(k):
        while lead[k] != k:
            k = lead[k]
        return k

    holders = defaultdict(list)
    for k in sorted(sets):
        both = defaultdict(int)
        for s in sets[k]:
            for other in holders[s]:
                both[other] += 1
            holders[s].append(k)
        for other, n in both.items():
            if 100 * n >= 80 * len(sets[k] | sets[other]):
                a, b = sorted((root(k), root(other)))
                lead[b] = a
    return {k: (len(sets[k]), root(k), root(k) == k) for k in texts}


def test_documents_equal_all_pairs(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
        assert {r[0]: tuple(r)[1:] for r in near_duplicate_documents(spark, folder).collect()} == plain(texts, 2)


def test_chains_and_odd_rows(spark):
    rng = random.Random(5)
    texts = {0: None, 1: "", 2: " \n", 3: "One", 4: "one", 5: "one two", 6: "one two three"}
    base = [f"w{k}" for k in range(120)]
    for k in range(7, 300):  # drifting copies: neighbours are close, distant ones aren't
        base = [f"n{k}-{j}" if rng.random() < 0.03 else w for j, w in enumerate(base)]
        texts[k * 7 % 1000 + 10] = " ".join(base)
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()] + [(3, "One", "x"), (None, "one", "x")], "doc_id long, text string, a string")
    got = near_duplicates(docs, 2)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == plain(texts, 2)
    assert near_duplicates(docs.limit(0)).collect() == []


def test_near_copies_in_a_large_family(spark):
    rng = random.Random(8)
    texts = {}
    for k in range(4000):  # one form with two wordings of each word, so that every phrase is common; every fifth text has a near copy
        own = [rng.random() < 0.2 for _ in range(150)]
        texts[k] = own
        if k % 5 == 0:
            at = rng.randrange(136)
            texts[k + 10_000] = [x != (at <= j < at + 14) for j, x in enumerate(own)]
    docs = spark.createDataFrame([(k, " ".join(f"w{j}-{x:d}" for j, x in enumerate(own))) for k, own in texts.items()], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs, 2).collect()}
    assert got == {k: k % 10_000 for k in texts}
