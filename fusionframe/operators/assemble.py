"""Training examples: key selection and assembly of the three vectors per
utterance, with the scene and zero fallbacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fusionframe import DIMS, MODALITIES
from fusionframe.functions import keys as K
from fusionframe.functions import vectors as V
from fusionframe.operators.features import STORE_ORDER
from fusionframe.session import unbroadcast


def select_keys(df: DataFrame, keys: DataFrame | None, key: str = "key") -> DataFrame:
    """Rows whose key is (exactly) in ``keys``; ``None`` keeps every row, an
    empty set keeps none. A semi join: repeated set rows never repeat output."""
    if keys is None:
        return df
    ks = keys.select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull())
    return df.join(ks, df[key] == ks["_k"], "left_semi")


def pivot_store(store: DataFrame, modalities=MODALITIES, with_vectors: bool = True) -> DataFrame:
    """One row per stored key with one column per modality.

    ``store`` holds valid stored rows: the current store, or every valid row
    of the feature table. Per key and modality the filtered ``max_by`` keeps
    the vector with the latest (extracted_at, feature_id), which is the
    current store's choice, and combines map-side, so a key stored on a third
    of all rows still sends one row per map task. With ``with_vectors`` off
    the columns are presence flags only, and no vector is shuffled.
    """
    aggs = []
    for m in modalities:
        hit = F.col("modality") == m
        if with_vectors:
            aggs.append(F.max_by(F.when(hit, F.col("vector")), F.when(hit, F.struct(*STORE_ORDER))).alias(m))
        else:
            aggs.append(F.max(hit).alias(m))
    return store.groupBy("key").agg(*aggs)


def by_utterance(store: DataFrame, utterances: DataFrame) -> DataFrame:
    """Stored rows under the key of the utterance that can use them, with the
    modality ``_k_<m>`` if they were stored under that key and ``_s_<m>`` if
    they were stored under its scene.

    A key that ends with ``_u`` is an utterance's own, any other one is a scene,
    whose utterance is ``<key>_u``. Only if there are utterances like ``a_u_u``
    can ``a_u`` be both, and rows under such keys then come twice.
    """
    nested = utterances.where(K.is_utterance(K.drop_utterance_suffix("key"))).select(F.count("*") > 0).scalar()
    own = F.struct(F.col("key"), F.concat(F.lit("_k_"), "modality").alias("modality"))
    scene = F.struct(F.concat("key", F.lit(K.UTTERANCE_SUFFIX)).alias("key"), F.concat(F.lit("_s_"), "modality").alias("modality"))
    uses = F.when(~K.is_utterance("key"), F.array(scene)).when(nested, F.array(own, scene)).otherwise(F.array(own))
    return store.select("vector", *STORE_ORDER, F.inline(uses))


def assemble_examples(
    utterances: DataFrame,
    store: DataFrame,
    dims: dict[str, int] = DIMS,
    with_vectors: bool = True,
    one_shuffle: bool = False,
) -> DataFrame:
    """Per utterance and modality: the vector under the key, else under the
    scene (key minus ``_u``), else zeros; ``<m>_source`` is 'key', 'scene' or
    'zero'. Keeps one output row per input row.

    Vectors are never broadcast, so a task holds a part of them only. A lookup
    by key and one by scene shuffle them three times. With ``one_shuffle`` they
    are shuffled once, by the utterance that can use them; every key in
    ``utterances`` must then end with ``_u``. Tasks get the same examples in
    other batches, which can change the last digits of logits computed from them.
    """
    mods = [m for m in dims]
    apart = unbroadcast if with_vectors else (lambda flags: flags)
    u = utterances.withColumn("scene", K.drop_utterance_suffix("key"))
    if one_shuffle:
        pivot = pivot_store(by_utterance(store, utterances), [f"_{side}_{m}" for side in "ks" for m in mods], with_vectors)
        out = u.join(apart(pivot.withColumnRenamed("key", "_kk")), F.col("key") == F.col("_kk"), "left")
    else:
        pivot = pivot_store(store, mods, with_vectors)
        by_key = apart(pivot.select(F.col("key").alias("_kk"), *[F.col(m).alias(f"_k_{m}") for m in mods]))
        by_scene = apart(pivot.select(F.col("key").alias("_sk"), *[F.col(m).alias(f"_s_{m}") for m in mods]))
        out = u.join(by_key, u["key"] == by_key["_kk"], "left").join(by_scene, u["scene"] == by_scene["_sk"], "left")
    for m in mods:
        k, s = F.col(f"_k_{m}"), F.col(f"_s_{m}")
        found_k = k.isNotNull() if with_vectors else F.coalesce(k, F.lit(False))
        found_s = s.isNotNull() if with_vectors else F.coalesce(s, F.lit(False))
        out = out.withColumn(
            f"{m}_source",
            F.when(found_k, F.lit("key")).when(found_s, F.lit("scene")).otherwise(F.lit("zero")),
        )
        if with_vectors:
            out = out.withColumn(m, F.coalesce(k, s, V.zeros(dims[m])))
    drop = ["_kk", "_sk", *[f"_k_{m}" for m in mods], *[f"_s_{m}" for m in mods]]
    return out.drop(*drop)


def modality_coverage(examples: DataFrame, modalities=MODALITIES) -> DataFrame:
    """Per (show, modality): utterances found by key, by scene, or zero-filled,
    and how many utterances miss all modalities."""
    all_missing = None
    for m in modalities:
        z = F.col(f"{m}_source") == "zero"
        all_missing = z if all_missing is None else (all_missing & z)
    stacked = examples.withColumn("_all_missing", all_missing).select(
        "show", "_all_missing",
        F.explode(F.array(*[F.struct(F.lit(m).alias("modality"), F.col(f"{m}_source").alias("source"))
                            for m in modalities])).alias("_m"),
    )
    cnt = lambda src: F.sum(F.when(F.col("_m.source") == src, 1).otherwise(0)).cast("bigint")
    return stacked.groupBy("show", F.col("_m.modality").alias("modality")).agg(
        F.count("*").alias("utterances"),
        cnt("key").alias("by_key"),
        cnt("scene").alias("by_scene"),
        cnt("zero").alias("zero"),
        F.sum(F.when(F.col("_all_missing"), 1).otherwise(0)).cast("bigint").alias("all_missing"),
    )
