"""Removing scenes whose use was withdrawn from a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fusionframe.functions import keys as K
from fusionframe.operators.withdrawal import scene_of_clip, scene_of_vector_file, withdraw
from fusionframe.plans.lines import SCENE_PRIMARY_SQL
from fusionframe.session import job_dir
from fusionframe.sources.tables import read_table

WITHDRAWN_SET = "excluded"

#: Tables that hold rows of scenes, the column that names the scene, and the name of their count.
SCENE_TABLES = {
    "dialogue_lines": (K.scene_primary, "key", "lines"),
    "feature_vectors": (K.scene_primary, "key", "vectors"),
    "forward_log": (K.scene_primary, "key", "log_rows"),
    "feature_files": (scene_of_vector_file, "path", "files"),
    "clips": (scene_of_clip, "path", "clips"),
    "media": (scene_of_clip, "path", "recordings"),
    "clip_requests": (scene_of_clip, "path", "requests"),
}


def withdraw_scenes(spark: SparkSession, data_dir: str, set_name: str = WITHDRAWN_SET, out_dir: str | None = None) -> DataFrame:
    """Write all tables without the scenes of a key set, and return per scene how many rows each one lost.

    A key withdraws its whole scene, context included. The tables go to a folder
    of their own, ``out_dir`` or a new one under the work folder, which holds no
    earlier version of them; put it in place of ``data_dir`` once it is checked.
    """
    out = out_dir or job_dir(spark, "withdraw_scenes", fresh=True)
    keys = read_table(spark, data_dir, "key_sets")
    keys.write.parquet(f"{out}/key_sets.parquet")
    scenes = keys.where(F.col("set_name") == set_name).select(K.scene_primary("key").alias("scene"))
    tables = {name: (read_table(spark, data_dir, name), scene(column)) for name, (scene, column, _) in SCENE_TABLES.items()}
    return withdraw(tables, scenes, out).withColumnsRenamed({name: count for name, (_, _, count) in SCENE_TABLES.items()})


# DuckDB SQL for the counts, over the raw tables.
WITHDRAWN_SCENES_SQL = f"""
WITH gone AS (SELECT DISTINCT {SCENE_PRIMARY_SQL} AS scene FROM key_sets WHERE set_name = '{WITHDRAWN_SET}' AND key IS NOT NULL),
files AS (SELECT regexp_extract(path, '/(text|audio|visual)/([^/]*)[.]npy$', 2) AS key FROM feature_files
          WHERE regexp_matches(path, '/(text|audio|visual)/[^/]*[.]npy$')),
held AS (
  SELECT 'lines' AS part, {SCENE_PRIMARY_SQL} AS scene FROM dialogue_lines
  UNION ALL SELECT 'vectors', {SCENE_PRIMARY_SQL} FROM feature_vectors
  UNION ALL SELECT 'log_rows', {SCENE_PRIMARY_SQL} FROM forward_log
  UNION ALL SELECT 'files', {SCENE_PRIMARY_SQL} FROM files
  UNION ALL SELECT 'clips', scene FROM clips SEMI JOIN gone USING (scene) WHERE path IN ('utterance_videos/' || scene || '_u.mp4', 'context_videos/' || scene || '_c.mp4')
  UNION ALL SELECT 'recordings', scene FROM media JOIN gone ON path IN ('utterance_videos/' || scene || '_u.mp4', 'context_videos/' || scene || '_c.mp4')
  UNION ALL SELECT 'requests', scene FROM clip_requests JOIN gone ON path IN ('utterance_videos/' || scene || '_u.mp4', 'context_videos/' || scene || '_c.mp4')
)
SELECT scene, {", ".join(f"count(*) FILTER (part = '{count}') AS {count}" for _, _, count in SCENE_TABLES.values())}
FROM gone LEFT JOIN held USING (scene) GROUP BY scene
"""
