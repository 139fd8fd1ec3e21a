"""Model checkpoints stored as tensor tables.

One row per tensor: ``run_id, epoch, section, name, shape, values`` with
values row-major in shape (out, in). ``section`` is 'model' for weights and
'optimizer' for optimizer state; a weights-only export has a null epoch.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENCODERS = ("text_enc", "audio_enc", "visual_enc")
MODEL_TENSORS = (
    "text_enc.fc.0.weight", "text_enc.fc.0.bias",
    "audio_enc.fc.0.weight", "audio_enc.fc.0.bias",
    "visual_enc.fc.0.weight", "visual_enc.fc.0.bias",
    "fusion.0.weight", "fusion.0.bias",
    "fusion.3.weight", "fusion.3.bias",
)
"""Tensor names of the fusion model: one dense layer per modality encoder,
then the two dense layers of the fusion head."""

MAX_MODEL_VALUES = 64_000_000
"""Largest model the scoring and training jobs hold in memory (256 MB float32)."""

CHECKPOINT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("epoch", T.IntegerType()),
    T.StructField("section", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.FloatType())),
])


def shape_product(shape="shape") -> F.Column:
    return F.aggregate(F.col(shape), F.lit(1).cast("bigint"), lambda a, x: a * x)


def select_checkpoint(weights: DataFrame, run_id: str, epoch: int | None, section: str = "model") -> DataFrame:
    """Rows of one checkpoint; a null ``epoch`` matches a weights-only export."""
    return weights.filter(
        (F.col("run_id") == run_id) & F.col("epoch").eqNullSafe(F.lit(epoch).cast("int")) & (F.col("section") == section)
    )


def checked_tensors(weights: DataFrame, run_id: str, epoch: int | None) -> DataFrame:
    """The model tensors of one checkpoint, one row per name.

    Raises when the run or epoch has no model rows; the job fails at run time
    when a tensor's values do not hold exactly the product of its shape.
    """
    rows = select_checkpoint(weights, run_id, epoch)
    if rows.limit(1).count() == 0:
        raise ValueError(f"no model tensors stored for run {run_id!r} epoch {epoch!r}")
    bad = F.size("values") != shape_product()
    msg = F.concat(F.lit("tensor "), F.col("name"), F.lit(" holds a number of values that does not match its shape"))
    # As a filter, the check runs whichever columns are read, and for counts too.
    checked = rows.filter(F.when(bad, F.raise_error(msg).cast("boolean")).otherwise(F.lit(True)))
    two_d = F.size("shape") == 2
    return checked.select(
        "name",
        F.get(F.col("shape"), 0).alias("out_dim"),
        F.when(two_d, F.get(F.col("shape"), 1)).alias("in_dim"),
        F.size("values").cast("bigint").alias("params"),
        "values",
        "shape",
    )


def load_model(weights: DataFrame, run_id: str, epoch: int | None) -> dict[str, np.ndarray]:
    """Collect one checkpoint's model tensors as NumPy arrays, shaped.

    The model is bounded by its layer widths, not by the data; its total size
    is checked before the rows are collected.
    """
    t = checked_tensors(weights, run_id, epoch)
    total = t.agg(F.sum("params")).first()[0] or 0
    if total > MAX_MODEL_VALUES:
        raise ValueError(f"checkpoint holds {total} values, more than {MAX_MODEL_VALUES}")
    out = {}
    for r in t.select("name", "shape", "values").collect():
        out[r["name"]] = np.asarray(r["values"], dtype=np.float32).reshape(tuple(r["shape"]))
    missing = [n for n in MODEL_TENSORS if n not in out]
    if missing:
        raise ValueError(f"checkpoint {run_id!r} epoch {epoch!r} lacks tensors {missing}")
    return out


@dataclass
class TrainingState:
    """A checkpoint from which training can go on; ``step`` is None where it wasn't stored."""

    epoch: int
    params: dict[str, np.ndarray]
    exp_avg: dict[str, np.ndarray]
    exp_avg_sq: dict[str, np.ndarray]
    step: int | None


def load_training_state(weights: DataFrame, run_id: str) -> TrainingState:
    """Weights and Adam's moments of a run's latest full checkpoint.

    An epoch that lacks a tensor or a moment isn't full; a run without any full
    one raises. Repeated rows count once.
    """
    moments = [f"{n}.{part}" for n in MODEL_TENSORS for part in ("exp_avg", "exp_avg_sq")]
    wanted = ((F.col("section") == "model") & F.col("name").isin(*MODEL_TENSORS)) | ((F.col("section") == "optimizer") & F.col("name").isin(*moments))
    run = weights.where((F.col("run_id") == run_id) & F.col("epoch").isNotNull())
    full = run.where(wanted & (F.size("values") == shape_product())).groupBy("epoch").agg(F.count_distinct("section", "name").alias("n"))
    epoch = full.where(F.col("n") == len(MODEL_TENSORS) + len(moments)).agg(F.max("epoch")).first()[0]
    if epoch is None:
        raise ValueError(f"run {run_id!r} has no checkpoint with weights and optimizer state")
    params = load_model(weights, run_id, epoch)
    held = {r["name"]: r for r in run.where((F.col("epoch") == epoch) & (F.col("section") == "optimizer") & F.col("name").isin(*moments, "step")).collect()}
    avg, avg_sq = ({n: np.asarray(held[f"{n}.{part}"]["values"], np.float32).reshape(params[n].shape) for n in MODEL_TENSORS} for part in ("exp_avg", "exp_avg_sq"))
    return TrainingState(epoch, params, avg, avg_sq, round(held["step"]["values"][0]) if "step" in held else None)


def _dim(name: str, i: int) -> F.Column:
    """Size ``i`` of the shape of tensor ``name`` within a group."""
    return F.max(F.when(F.col("name") == name, F.get(F.col("shape"), i)))


def validate(weights: DataFrame) -> DataFrame:
    """Per (run_id, epoch, section): tensor count, values, mismatched tensors,
    and for model sections whether the ten fusion tensors are present once
    each with chaining shapes, and the hidden width."""
    w = weights.withColumn("_mismatch", F.size("values") != shape_product())
    g = w.groupBy("run_id", "epoch", "section").agg(
        F.count("*").alias("tensors"),
        F.sum(F.size("values")).cast("bigint").alias("params"),
        F.sum(F.when(F.col("_mismatch"), 1).otherwise(0)).cast("bigint").alias("mismatched"),
        *[F.sum(F.when(F.col("name") == n, 1).otherwise(0)).alias(f"_n{i}") for i, n in enumerate(MODEL_TENSORS)],
        _dim("text_enc.fc.0.weight", 0).alias("_ht"),
        _dim("audio_enc.fc.0.weight", 0).alias("_ha"),
        _dim("visual_enc.fc.0.weight", 0).alias("_hv"),
        _dim("fusion.0.weight", 1).alias("_fin"),
        _dim("fusion.3.weight", 0).alias("_fout"),
    )
    once = None
    for i in range(len(MODEL_TENSORS)):
        c = F.col(f"_n{i}") == 1
        once = c if once is None else (once & c)
    chain = (
        (F.col("_ht") == F.col("_ha")) & (F.col("_ha") == F.col("_hv"))
        & (F.col("_fin") == 3 * F.col("_ht")) & (F.col("_fout") == 2)
    )
    is_model = F.col("section") == "model"
    return g.select(
        "run_id", "epoch", "section", "tensors", "params", "mismatched",
        F.when(is_model, F.coalesce(once & chain, F.lit(False))).alias("complete"),
        F.when(is_model, F.col("_ht")).cast("int").alias("hidden"),
    )


AVERAGE_BLOCK = 16_384


def average(weights: DataFrame, checkpoints: Sequence[tuple[str, int | None]]) -> DataFrame:
    """Element-wise mean of the model tensors of several checkpoints.

    Every name must be present in all of them with one shape; otherwise the job
    fails. Tensors are added up in blocks, so a task holds one block per chosen
    checkpoint.
    """
    spark = weights.sparkSession
    chosen = spark.createDataFrame([(r, e) for r, e in checkpoints], "c_run string, c_epoch int")
    k = len(checkpoints)
    rows = weights.filter(F.col("section") == "model").join(
        chosen, (F.col("run_id") == F.col("c_run")) & F.col("epoch").eqNullSafe(F.col("c_epoch")), "left_semi"
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("values") - 1, F.lit(0)), F.lit(AVERAGE_BLOCK))
    blocks = rows.select("name", "shape", "values", F.explode(starts).alias("_start"))
    blocks = blocks.withColumn("values", F.slice("values", F.col("_start") + 1, F.lit(AVERAGE_BLOCK)))
    g = blocks.groupBy("name", "_start").agg(
        F.count("*").alias("_k"),
        F.count_distinct(F.col("shape")).alias("_shapes"),
        F.first("shape").alias("shape"),
        F.collect_list("values").alias("_vals"),
    )
    msg = F.concat(F.lit("tensor "), F.col("name"), F.lit(" is missing or differs in shape among the checkpoints"))
    ok = (F.col("_k") == k) & (F.col("_shapes") == 1)
    first = F.get(F.col("_vals"), 0)
    total = F.aggregate(
        F.slice(F.col("_vals"), 2, k), first, lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b)
    ) if k > 1 else first
    mean = F.transform(total, lambda x: (x / F.lit(float(k)).cast("float")).cast("float"))
    means = g.select("name", "shape", "_start", F.when(ok, mean).otherwise(F.raise_error(msg)).alias("values"))
    whole = means.groupBy("name").agg(F.first("shape").alias("shape"), F.array_sort(F.collect_list(F.struct("_start", "values"))).alias("_blocks"))
    return whole.select("name", "shape", F.flatten(F.col("_blocks")["values"]).alias("values"))


def weight_change(weights: DataFrame) -> DataFrame:
    """For each run, tensor and epoch e with a stored epoch e-1 of the same
    name and shape: L2 distance, largest absolute change and relative change."""
    m = weights.filter((F.col("section") == "model") & F.col("epoch").isNotNull()).select(
        "run_id", "name", "epoch", "shape", "values"
    )
    prev = m.select("run_id", "name", (F.col("epoch") + 1).alias("epoch"), F.col("shape").alias("_pshape"),
                    F.col("values").alias("_pvals"))
    j = m.join(prev, ["run_id", "name", "epoch"]).filter(F.col("shape") == F.col("_pshape"))
    diff = F.zip_with("values", "_pvals", lambda a, b: (a.cast("double") - b.cast("double")))
    j = j.withColumn("_d", diff)
    l2 = F.sqrt(F.aggregate("_d", F.lit(0.0), lambda a, x: a + x * x))
    max_abs = F.aggregate("_d", F.lit(0.0), lambda a, x: F.greatest(a, F.abs(x)))
    norm = F.sqrt(F.aggregate("_pvals", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    return j.select(
        "run_id", "name", "epoch", l2.alias("l2"), max_abs.alias("max_abs"),
        F.when(norm != 0, l2 / norm).alias("rel"),
    )


def model_rows(params: dict[str, np.ndarray], run_id: str, epoch: int | None, section: str = "model") -> list[tuple]:
    return [
        (run_id, epoch, section, name, [int(s) for s in arr.shape], arr.astype(np.float32).ravel().tolist())
        for name, arr in params.items()
    ]


def save(spark: SparkSession, path: str, rows: list[tuple]) -> None:
    """Write checkpoint rows (model and optimizer state) to a table partitioned
    by epoch; overwriting only the epochs written."""
    df = spark.createDataFrame(rows, CHECKPOINT_SCHEMA)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("epoch").parquet(path))


def checkpoint_path(root: str, name: str) -> str:
    return os.path.join(root, name)
