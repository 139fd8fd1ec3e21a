"""Runs against a search of every period at every place."""

import random

from fusionframe.llm.periodic_runs import periodic_runs, run_report


def plain_runs(words, least=24, repeats=3):
    found = []
    for p in range(1, len(words) // repeats + 1):
        same = [a == b for a, b in zip(words, words[p:])]
        k = 0
        while k < len(same):
            end = k
            while end < len(same) and same[end]:
                end += 1
            size = end - k + p
            stretch = words[k : k + size]
            if size >= max(least, repeats * p) and not any(stretch[q:] == stretch[:-q] for q in range(1, p)):
                found.append((k, size, p))
            k = end + 1
    return sorted(found)


def plain_collapsed(words, runs):
    dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
    return " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_equals_a_search_of_every_period(spark):
    chance = random.Random(5)
    texts = []
    for _ in range(600):
        words = [chance.choice("abcdefghijklmnop"[: chance.choice([1, 2, 3, 16])]) for _ in range(chance.randrange(200))]
        for _ in range(chance.randrange(4)):
            a, p = chance.randrange(len(words) + 1), chance.randrange(1, 20)
            for k in range(a + p, min(len(words), a + chance.randrange(90))):
                words[k] = words[k - p]
        texts.append(words)
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()}
    want = {k: (plain_runs(w), plain_collapsed(w, plain_runs(w))) for k, w in enumerate(texts)}
    assert got == want and sum(len(r) for r, _ in got.values()) > 200


def test_odd_texts(spark):
    loop = " ".join(f"w{k % 7}" for k in range(70))
    rows = [(1, None, 1), (2, "", 2), (3, " \t\n", 3), (None, loop, 4), (None, loop, 4), (5, "ha\x0b\n " * 200_000, 5), (6, "É é\x85 " * 12, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(docs).collect()), key=str)
    want = [(1, [], ""), (2, [], ""), (3, [], ""), (5, [(0, 200_000, 1)], "ha"), (6, [(0, 24, 2)], "É é\x85"), *[(None, [(0, 70, 7)], "w0 w1 w2 w3 w4 w5 w6")] * 2]
    assert got == sorted(want, key=str)
    assert periodic_runs(docs.limit(0)).collect() == []
    first = run_report(docs.where("text is null or doc_id = 6")).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in first] == [(0, None, None, None, None), (1, 0, 24, 2, 12_000)]
