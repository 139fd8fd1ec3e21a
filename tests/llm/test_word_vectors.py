"""Held-out accuracy of the quality scores, and odd rows."""

import os

from fusionframe.llm.word_vectors import document_quality, quality_scores


def test_held_out_labels_are_predicted(spark, small_dir):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(small_dir, "labels.parquet")).collect()}
    rows = [r for r in document_quality(spark, small_dir).collect() if r.held_out and r.doc_id in labels]
    good, bad = ([r.score for r in rows if labels[r.doc_id] == q] for q in (1, 0))
    assert len(rows) > 80
    assert sum(a > b for a in good for b in bad) / (len(good) * len(bad)) > 0.95
    assert sum(r.predicted == labels[r.doc_id] for r in rows) / len(rows) > 0.9


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "plain words here", 1), (3, "plain words here", 1), (4, "x" * 2_500_000, 1)], "doc_id long, text string, score int")
    labels = spark.createDataFrame([(3, 1), (2, 0), (1, None), (None, 1), (99, 0)], "doc_id long, quality int")
    got = sorted(tuple(r) for r in quality_scores(docs, labels).collect())
    assert [r[0] for r in got] == [1, 2, 3, 3, 4] and all(0 <= r[1] <= 1 for r in got)
    assert got[0][1] == got[1][1] and got[2] == got[3]
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}
    assert quality_scores(docs.limit(0), labels).collect() == []
