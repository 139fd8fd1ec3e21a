"""Scoring with the fusion classifier.

The model is a dense ReLU encoder per modality, a concatenation and a
two-layer head (dropout off when scoring). Weights travel to executors once as
a broadcast variable; each Arrow batch is scored with three NumPy matrix
products, so no row ever passes through Python on its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fusionframe import DIMS, MODALITIES
from fusionframe.session import ship_package


def relu(x: np.ndarray) -> np.ndarray:
    return np.maximum(x, 0.0)


def encode(params: dict[str, np.ndarray], modality: str, x: np.ndarray) -> np.ndarray:
    """A modality's hidden values."""
    return relu(x @ params[f"{modality}_enc.fc.0.weight"].T + params[f"{modality}_enc.fc.0.bias"])


def decide(params: dict[str, np.ndarray], hidden: list[np.ndarray]) -> np.ndarray:
    """Logits (n, 2) from the hidden values of all modalities."""
    h = relu(np.concatenate(hidden, axis=1) @ params["fusion.0.weight"].T + params["fusion.0.bias"])
    return h @ params["fusion.3.weight"].T + params["fusion.3.bias"]


def forward(params: dict[str, np.ndarray], text: np.ndarray, audio: np.ndarray, visual: np.ndarray) -> np.ndarray:
    """Logits (n, 2) for stacked inputs, in float32 like the stored weights."""
    return decide(params, [encode(params, m, x) for m, x in zip(MODALITIES, (text, audio, visual))])


def arrow_matrix(column: pa.Array, width: int) -> np.ndarray:
    """A list<float> Arrow column of fixed width as an (n, width) float32 array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float32, copy=False)
    n = len(column)
    if flat.size != n * width:
        raise ValueError(f"vectors are not all {width} wide")
    return flat.reshape(n, width)


def check_model(params: dict[str, np.ndarray], dims: dict[str, int] = DIMS) -> None:
    for m in MODALITIES:
        w = params[f"{m}_enc.fc.0.weight"]
        if w.ndim != 2 or w.shape[1] != dims[m]:
            raise ValueError(f"{m} encoder expects {w.shape[-1]} inputs, the examples have {dims[m]}")


SCORE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("logit0", T.DoubleType()),
    T.StructField("logit1", T.DoubleType()),
])


def score_fusion(examples: DataFrame, params: dict[str, np.ndarray], dims: dict[str, int] = DIMS,
                 extra: tuple[str, ...] = ()) -> DataFrame:
    """Two logits per example row: key, logit0, logit1 (plus ``extra``
    columns carried through, such as the label)."""
    check_model(params, dims)
    spark = examples.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(params)
    fields = list(SCORE_SCHEMA.fields) + [examples.schema[c] for c in extra]
    schema = T.StructType(fields)
    arrow_schema = pa.schema([(f.name, pa.string() if isinstance(f.dataType, T.StringType) else
                               pa.float64() if isinstance(f.dataType, T.DoubleType) else
                               pa.int32() if isinstance(f.dataType, T.IntegerType) else pa.int64())
                              for f in fields])
    width = dict(dims)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = bc.value
        for b in batches:
            if b.num_rows == 0:
                continue
            x = {m: arrow_matrix(b.column(m), width[m]) for m in MODALITIES}
            logits = forward(p, x["text"], x["audio"], x["visual"]).astype(np.float64)
            cols = {"key": b.column("key"), "logit0": pa.array(logits[:, 0]), "logit1": pa.array(logits[:, 1])}
            for c in extra:
                cols[c] = b.column(c)
            yield pa.RecordBatch.from_pydict(cols, schema=arrow_schema)

    return examples.select("key", *MODALITIES, *extra).mapInArrow(run, schema)


def score_variants(examples: DataFrame, score: Callable[[dict[str, np.ndarray]], list[np.ndarray]], dims: dict[str, int] = DIMS) -> DataFrame:
    """key, label and ``variants``, the two logits of each of several models, in one pass over the examples.

    ``score`` gets the vectors of a batch by modality and returns the logits (n, 2) of each model.
    """
    ship_package(examples.sparkSession)
    width = dict(dims)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                logits = np.stack(score({m: arrow_matrix(b.column(m), width[m]) for m in MODALITIES}), axis=1).astype(np.float64)
                pairs = pa.FixedSizeListArray.from_arrays(pa.array(logits.ravel()), 2).cast(pa.list_(pa.float64()))
                ends = pa.array(np.arange(b.num_rows + 1, dtype=np.int32) * logits.shape[1])
                yield pa.RecordBatch.from_arrays([b.column("key"), b.column("label"), pa.ListArray.from_arrays(ends, pairs)], ["key", "label", "variants"])

    return examples.select("key", "label", *MODALITIES).mapInArrow(run, "key string, label int, variants array<array<double>>")


def score_models(examples: DataFrame, models: list[dict[str, np.ndarray]], dims: dict[str, int] = DIMS) -> DataFrame:
    """The logits of several models for each example."""
    for params in models:
        check_model(params, dims)
    held = examples.sparkSession.sparkContext.broadcast(models)
    return score_variants(examples, lambda x: [forward(params, *(x[m] for m in MODALITIES)) for params in held.value], dims)


def score_without(examples: DataFrame, params: dict[str, np.ndarray], kept: list[tuple[str, ...]], dims: dict[str, int] = DIMS) -> DataFrame:
    """The logits of one model for each set of ``kept`` modalities; the others are zero vectors.

    Each modality is encoded once for all sets.
    """
    check_model(params, dims)
    held = examples.sparkSession.sparkContext.broadcast(params)

    def score(x: dict[str, np.ndarray]) -> list[np.ndarray]:
        full = {m: encode(held.value, m, x[m]) for m in MODALITIES}
        none = {m: np.broadcast_to(encode(held.value, m, np.zeros((1, dims[m]), np.float32)), full[m].shape) for m in MODALITIES}
        return [decide(held.value, [full[m] if m in some else none[m] for m in MODALITIES]) for some in kept]

    return score_variants(examples, score, dims)
