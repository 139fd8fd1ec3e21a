"""Each stage's decision on the documents of the one before."""

import os

import corpus_pipeline
from fusionframe.llm.positional_index import contamination
from fusionframe.session import written


def test_stages(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    kind, sizes = docs.schema, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, small_dir), "stage")
        assert docs.schema == kind, name
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] >= sizes[3] == sizes[4] > sizes[0] // 2
    items = spark.read.parquet(os.path.join(small_dir, "benchmark.parquet"))
    assert contamination(docs, items).where("contaminated").count() == 0
    assert docs.where("text rlike '[0-9a-f]{16}'").count() == 0
    ids = corpus_pipeline.to_token_ids(spark, docs, small_dir)
    assert ids.count() == sizes[4] and ids.where("length(ids) != 4 * n_tokens").count() == 0


def test_empty_and_null_documents(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    odd = spark.createDataFrame([(None, None, None, None, None), (1, "", None, None, 0)], docs.schema)
    for held, left in ((docs.limit(0), 0), (odd, 2)):
        for name, stage in corpus_pipeline.STAGES[1:]:
            held = written(stage(spark, held, small_dir), "stage")
            assert held.count() == left, name


def test_rows_without_an_id_of_their_own(spark, small_dir):
    prose = [" ".join(f"{w}{k}" for k in range(40)) for w in ("red", "green", "blue")]
    leak = spark.read.parquet(os.path.join(small_dir, "benchmark.parquet")).where("text is not null").first().text
    rows = [(7, prose[0]), (7, prose[0]), (3, prose[0] + " more"), (None, prose[1]), (None, prose[1]), (None, prose[2]), (9, prose[2]), (4, "one"), (4, "two"), (None, leak), (4, leak + " again")]
    kind = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).schema
    docs = spark.createDataFrame([(k, t, "en", "x", len(t)) if kind.names[1] == "text" else None for k, t in rows], kind)
    one = written(corpus_pipeline.keep_one_of_near_copies(spark, docs, small_dir), "stage")
    kept = [(r.doc_id, r.text) for r in one.collect()]
    assert {x for x in kept if x[1] not in (leak, leak + " again")} == {(3, prose[0] + " more"), (None, prose[1]), (9, prose[2]), (4, "one"), (4, "two")}
    clean = corpus_pipeline.drop_benchmark_passages(spark, docs, small_dir).collect()
    assert sorted(r.text for r in clean) == sorted(t for _, t in rows[:9])


def test_whole_run(spark, tiny_dir):
    docs = spark.read.parquet(os.path.join(tiny_dir, "documents.parquet"))
    ids = corpus_pipeline.run(spark, tiny_dir)
    assert docs.count() // 2 < ids.count() < docs.count()
    assert ids.join(docs, "doc_id", "left_anti").count() == 0 and ids.where("length(ids) != 4 * n_tokens").count() == 0
