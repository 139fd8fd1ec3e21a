"""Feature-store jobs and example assembly against their SQL statements."""

from __future__ import annotations

import datetime as dt
import io
import os
import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from fusionframe.functions.vectors import all_finite, zeros
from fusionframe.operators.assemble import assemble_examples
from fusionframe.operators.features import outdated_vectors
from fusionframe.operators.media import resolve
from fusionframe.plans import features
from fusionframe.plans.lines import clean_table

CASES = [
    (features.upsert_feature_store, features.CURRENT_STORE_SQL),
    (features.feature_store_as_of, features.STORE_AS_OF_SQL),
    (features.feature_quality_report, features.FEATURE_QUALITY_SQL),
    (features.standardize_audio_vectors, features.STANDARDIZED_AUDIO_SQL),
    (features.assemble_examples, features.ASSEMBLED_EXAMPLES_SQL),
    (features.modality_coverage, features.MODALITY_COVERAGE_SQL),
    (features.plan_reextraction, features.OUTDATED_VECTORS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_feature_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_nothing_is_outdated_after_extraction(spark, odd_dir):
    stored = spark.read.parquet(os.path.join(odd_dir, "feature_vectors.parquet"))
    todo = features.plan_reextraction(spark, odd_dir)
    width = F.when(F.col("modality") == "text", 768).when(F.col("modality") == "audio", 64).otherwise(512)
    made = todo.select("modality", "key", F.array_repeat(F.lit(0.5).cast("float"), width).alias("vector"), F.col("source_time").alias("extracted_at"))
    lines = clean_table(spark, odd_dir).select("key", "scene", "blank", "loaded_at")
    lines = resolve(lines, spark.read.parquet(os.path.join(odd_dir, "clips.parquet")), extra=("modified_at",))
    both = stored.select(*made.columns).unionByName(made)
    assert todo.count() > 0 and outdated_vectors(lines, both).count() == 0
    broken = made.withColumn("vector", zeros(3))
    assert outdated_vectors(lines, stored.select(*made.columns).unionByName(broken)).count() == todo.count()


class Harmful:
    """Made up for the test: loading this object would fail it."""

    def __reduce__(self):
        return pytest.fail, ("an object in a file was loaded",)


def npy(x, **kwargs):
    out = io.BytesIO()
    np.save(out, x, **kwargs)
    return out.getvalue()


def test_unusable_values_are_found_without_a_function_per_value(spark):
    nan, inf = float("nan"), float("inf")
    rows = spark.createDataFrame([(1, [0.0, 1.0]), (2, [nan, 1.0]), (3, [0.0, inf]), (4, [-inf, None]), (5, [0.0, None]), (6, []), (7, None)], "id int, vector array<float>")
    checked = rows.select("id", all_finite("vector").alias("finite"))
    assert dict(checked.collect()) == {1: True, 2: False, 3: False, 4: False, 5: None, 6: True, 7: None}
    assert "lambda" not in checked._jdf.queryExecution().toString()


def test_vectors_are_not_broadcast(spark, tiny_dir):
    plan = features.examples(spark, tiny_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("one_shuffle", [False, True])
@pytest.mark.parametrize("nested", [False, True])
def test_a_key_can_be_an_utterance_and_a_scene(spark, nested, one_shuffle):
    early, late = dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2)
    stored = spark.createDataFrame([
        ("text", "a_u", [1.0], 1, early), ("text", "a_u", [2.0], 2, late), ("text", "a", [3.0], 3, late), ("audio", "a", [4.0], 4, early),
        ("audio", "a", [5.0], 5, early), ("audio", "a_u_u", [6.0], 6, early), ("text", "_u", [7.0], 7, early), ("audio", "", [8.0], 8, early),
        ("text", None, [9.0], 9, early), ("text", "b", [10.0], 10, early), ("text", "a_c_00", [11.0], 11, late),
    ], "modality string, key string, vector array<float>, feature_id long, extracted_at timestamp")
    keys = ["a_u", "a_u", "_u", "c_u", *(["a_u_u", "_u_u"] if nested else [])]
    lines = spark.createDataFrame([(k, n) for n, k in enumerate(keys)], "key string, n int")
    want = {
        0: ("a", [2.0], "key", [5.0], "scene"), 1: ("a", [2.0], "key", [5.0], "scene"), 2: ("", [7.0], "key", [8.0], "scene"), 3: ("c", [0.0], "zero", [0.0], "zero"),
        4: ("a_u", [2.0], "scene", [6.0], "key"), 5: ("_u", [7.0], "scene", [0.0], "zero"),
    }
    found = assemble_examples(lines, stored, {"text": 1, "audio": 1}, one_shuffle=one_shuffle)
    assert {r.n: (r.scene, r.text, r.text_source, r.audio, r.audio_source) for r in found.collect()} == {n: want[n] for n in range(len(keys))}
    flags = assemble_examples(lines, stored, {"text": 1, "audio": 1}, with_vectors=False, one_shuffle=one_shuffle)
    assert {r.n: (r.text_source, r.audio_source) for r in flags.collect()} == {n: want[n][2::2] for n in range(len(keys))}
