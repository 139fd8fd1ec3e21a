"""Key rules of the dialogue data.

A scene has one utterance line keyed ``<scene>_u`` and context lines keyed
``<scene>_c_NN``. Keys are compared exactly: no trimming, case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTTERANCE_SUFFIX = "_u"
CONTEXT_MARK = "_c_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_utterance(key: Column | str) -> Column:
    """True when the key ends with ``_u`` (null for a null key)."""
    return _col(key).endswith(UTTERANCE_SUFFIX)


def drop_utterance_suffix(key: Column | str) -> Column:
    k = _col(key)
    return F.left(k, F.length(k) - F.lit(len(UTTERANCE_SUFFIX)))


def scene_primary(key: Column | str) -> Column:
    """Scene by the extraction rule: drop a final ``_u``; else the text before
    the first ``_c_``; else the whole key."""
    k = _col(key)
    return (
        F.when(k.endswith(UTTERANCE_SUFFIX), drop_utterance_suffix(k))
        .when(k.contains(CONTEXT_MARK), F.substring_index(k, CONTEXT_MARK, 1))
        .otherwise(k)
    )


def scene_helper(key: Column | str) -> Column:
    """Scene by the helper rule: the text before the first ``_c_``; else the key
    without a final ``_u``; else the first two ``_`` parts; else the key."""
    k = _col(key)
    return (
        F.when(k.contains(CONTEXT_MARK), F.substring_index(k, CONTEXT_MARK, 1))
        .when(k.endswith(UTTERANCE_SUFFIX), drop_utterance_suffix(k))
        .when(k.contains("_"), F.substring_index(k, "_", 2))
        .otherwise(k)
    )


def with_scene(df, key: str = "key", rule: str = "pipeline", out: str = "scene"):
    """Add the scene column by the chosen rule (``pipeline`` or ``helper``)."""
    fn = {"pipeline": scene_primary, "helper": scene_helper}[rule]
    return df.withColumn(out, fn(key))
