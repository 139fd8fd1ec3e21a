"""Withdrawn scenes against SQL, and what is left of the tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck
from fusionframe.operators.withdrawal import scene_of_clip, scene_of_vector_file
from fusionframe.plans import withdrawal


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_counts_and_tables_left_behind(spark, request, tables):
    data_dir, out = request.getfixturevalue(tables), tempfile.mkdtemp(prefix="withdrawn-") + "/tables"
    removed = withdrawal.withdraw_scenes(spark, data_dir, out_dir=out)
    assert_same(removed, duck(data_dir), withdrawal.WITHDRAWN_SCENES_SQL)
    totals = removed.agg(*(F.sum(c).alias(c) for c in removed.columns[1:])).first()
    for name, (_, _, count) in withdrawal.SCENE_TABLES.items():
        before, after = (spark.read.parquet(os.path.join(d, f"{name}.parquet")) for d in (data_dir, out))
        assert after.columns == before.columns and after.count() == before.count() - (totals[count] or 0)
    again = withdrawal.withdraw_scenes(spark, out)
    assert again.count() == removed.count() and all(not any(r[1:]) for r in again.collect())


def test_scenes_of_paths(spark):
    clips = {"utterance_videos/1_a_u.mp4": "1_a", "context_videos/1_a_c.mp4": "1_a", "context_videos/1_a_u.mp4": None, "utterance_videos/ 1 _u.mp4": " 1 ",
             "utterance_videos/_u.mp4": "", " utterance_videos/1_u.mp4": None, "utterance_videos/1_U.mp4": None, None: None}
    files = {"out/audio/1_a_u.npy": "1_a", "/text/1_a_c_03.npy": "1_a", "x/visual/1.npy": "1", "x/video/1.npy": None, "text/1.npy": None, "x/text/1.npy\n": None, None: None}
    for wanted, scene in ((clips, scene_of_clip), (files, scene_of_vector_file)):
        rows = spark.createDataFrame([(p,) for p in wanted], "path string").select("path", scene("path").alias("scene")).collect()
        assert {r.path: r.scene for r in rows} == wanted
