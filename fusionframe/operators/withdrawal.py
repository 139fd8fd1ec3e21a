"""Taking scenes out of stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fusionframe import MODALITIES
from fusionframe.functions import keys as K

#: How clip paths are made from a scene.
CLIP_PATHS = (("utterance_videos/", "_u.mp4"), ("context_videos/", "_c.mp4"))

VECTOR_FILE = rf"(?s)/({'|'.join(MODALITIES)})/([^/]*)\.npy\z"


def scene_of_clip(path: Column | str) -> Column:
    """The scene of a clip path, null for any other path."""
    p = F.col(path) if isinstance(path, str) else path
    found = [F.when(p.startswith(a) & p.endswith(b), F.substring(p, F.lit(len(a) + 1), F.length(p) - len(a) - len(b))) for a, b in CLIP_PATHS]
    return F.coalesce(*found)


def scene_of_vector_file(path: Column | str) -> Column:
    """The scene of a vector file, ``.../<modality>/<key>.npy``, null for any other path."""
    return F.when(F.col(path).rlike(VECTOR_FILE), K.scene_primary(F.regexp_extract(path, VECTOR_FILE, 2)))


def withdraw(tables: dict[str, tuple[DataFrame, Column]], scenes: DataFrame, out_dir: str) -> DataFrame:
    """Write every table without the rows of some ``scenes`` and count per scene what was left out.

    ``tables`` maps a name to a table and the scene of its rows; rows without a
    scene stay. Each table goes to ``<out_dir>/<name>.parquet`` with its own
    columns. Returns one row per distinct scene with a count for each table.
    """
    gone = scenes.select("scene").where("scene is not null").distinct()
    counted = []
    for name, (table, scene) in tables.items():
        placed = table.withColumn("_scene", scene)
        placed.join(gone, F.col("_scene") == gone["scene"], "left_anti").drop("_scene").write.parquet(f"{out_dir}/{name}.parquet")
        counted.append(placed.select(F.col("_scene").alias("scene"), F.lit(name).alias("name")))
    rows = reduce(DataFrame.unionByName, counted).groupBy("scene").agg(*(F.count_if(F.col("name") == name).alias(name) for name in tables))
    return gone.join(rows, "scene", "left").select("scene", *(F.coalesce(name, F.lit(0)).alias(name) for name in tables))
