"""Jobs over stored checkpoints: inspection, averaging, scoring and evaluation."""

from __future__ import annotations

import os
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fusionframe import MODALITIES
from fusionframe.functions import logits as LG
from fusionframe.operators import metrics as MT
from fusionframe.operators.assemble import select_keys
from fusionframe.operators.scoring import score_fusion as score
from fusionframe.operators.scoring import score_models, score_without
from fusionframe.plans.features import examples
from fusionframe.plans.lines import CLEAN_LINES_SQL, clean_table
from fusionframe.session import job_dir, source_dir
from fusionframe.sources import checkpoints as CK
from fusionframe.sources.predictions import read_predictions, write_predictions
from fusionframe.sources.tables import read_table

DEFAULT_RUN = "run_w14_a"
DEFAULT_EPOCH = 3
BEST_RUN = "run_w14_a_best"
HOLDOUT_SET = "holdout_2026q1"


def _weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fusion_weights")


def load_checkpoint(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN,
                    epoch: int | None = DEFAULT_EPOCH) -> DataFrame:
    return CK.checked_tensors(_weights(spark, data_dir), run_id, epoch).drop("shape")


def validate_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return CK.validate(_weights(spark, data_dir))


def default_average_set(weights: DataFrame, epoch: int = 3) -> list[tuple[str, int]]:
    """All stored model checkpoints of the given epoch (a list of run ids)."""
    runs = weights.filter((F.col("section") == "model") & (F.col("epoch") == epoch)).select("run_id").distinct()
    return [(r["run_id"], epoch) for r in runs.orderBy("run_id").collect()]


def average_checkpoints(spark: SparkSession, data_dir: str, checkpoints=None) -> DataFrame:
    w = _weights(spark, data_dir)
    chosen = checkpoints if checkpoints is not None else default_average_set(w)
    return CK.average(w, chosen)


def weight_change_per_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    return CK.weight_change(_weights(spark, data_dir))


def scored_examples(spark: SparkSession, data_dir: str, run_id: str, epoch: int | None,
                    keys: DataFrame | None = None, one_shuffle: bool = False) -> DataFrame:
    """Assembled utterance examples scored by one stored checkpoint: all of
    them, or only those in a key set (``one_shuffle``: see ``assemble_examples``)."""
    params = CK.load_model(_weights(spark, data_dir), run_id, epoch)
    wanted = examples(spark, data_dir, one_shuffle=one_shuffle)
    return score(wanted if keys is None else select_keys(wanted, keys), params, extra=("label",))


def score_fusion(spark: SparkSession, data_dir: str, run_id: str = DEFAULT_RUN,
                 epoch: int | None = DEFAULT_EPOCH) -> DataFrame:
    return scored_examples(spark, data_dir, run_id, epoch).select("key", "logit0", "logit1")


def with_decisions(scored: DataFrame) -> DataFrame:
    return scored.withColumn("pred", LG.argmax_pred("logit0", "logit1")).withColumn(
        "p1", LG.prob_class1("logit0", "logit1")
    )


def evaluate(scored: DataFrame, out_dir: str) -> DataFrame:
    """Write the predictions file and the metric reports of scored examples;
    return the predictions (key, pred, label, logits, p1) as written."""
    preds = with_decisions(scored).select("key", "pred", "label", "logit0", "logit1", "p1")
    table = os.path.join(out_dir, "predictions_table")
    preds.write.mode("overwrite").parquet(table)
    preds = scored.sparkSession.read.parquet(table)
    write_predictions(preds, os.path.join(out_dir, "predictions_csv"))
    MT.classification_report(preds).write.mode("overwrite").parquet(os.path.join(out_dir, "report"))
    return preds


def evaluate_model(spark: SparkSession, data_dir: str, run_id: str = BEST_RUN, epoch: int | None = None) -> DataFrame:
    scored = scored_examples(spark, data_dir, run_id, epoch)
    return evaluate(scored, source_dir(spark, "evaluate_model", data_dir))


def evaluate_holdout(spark: SparkSession, data_dir: str, set_name: str = HOLDOUT_SET,
                     run_id: str = BEST_RUN, epoch: int | None = None) -> DataFrame:
    """One summary row for the examples named in a key set."""
    keys = read_table(spark, data_dir, "key_sets").filter(F.col("set_name") == set_name)
    scored = with_decisions(scored_examples(spark, data_dir, run_id, epoch, keys))
    s = MT.summary(MT.confusion(scored))
    spark_rows = s.select(F.lit(set_name).alias("set_name"), F.col("rows"), "accuracy", F.col("f1").alias("weighted_f1"))
    empty = spark.createDataFrame([(set_name, 0, None, None)], "set_name string, rows bigint, accuracy double, weighted_f1 double")
    return spark_rows.unionByName(empty).groupBy("set_name").agg(
        F.max("rows").alias("rows"), F.max("accuracy").alias("accuracy"), F.max("weighted_f1").alias("weighted_f1")
    )


def show_evaluation(spark: SparkSession, data_dir: str, run_id: str = BEST_RUN, epoch: int | None = None) -> DataFrame:
    """Accuracy and weighted F1 of a stored model per show (null show is its
    own group), over every clean utterance, to find series where it is weak."""
    shows = clean_table(spark, data_dir).select("key", "show")
    scored = with_decisions(scored_examples(spark, data_dir, run_id, epoch)).join(shows, "key")
    s = MT.summary(MT.confusion(scored, ["show"]), ["show"])
    return s.select("show", "rows", "accuracy", F.col("f1").alias("weighted_f1"))


def modality_ablation(spark: SparkSession, data_dir: str, run_id: str = BEST_RUN, epoch: int | None = None) -> DataFrame:
    """Accuracy and weighted F1 of a stored model for every combination of modalities, the others taken as missing."""
    params = CK.load_model(_weights(spark, data_dir), run_id, epoch)
    kept = [some for n in range(1, len(MODALITIES) + 1) for some in combinations(MODALITIES, n)]
    scored = score_without(examples(spark, data_dir), params, kept)
    names = F.array(*(F.lit("+".join(some)) for some in kept))
    each = scored.select("label", F.inline(F.arrays_zip(names.alias("modalities"), F.col("variants").alias("logits"))))
    decided = each.select("modalities", "label", LG.argmax_pred(F.col("logits")[0], F.col("logits")[1]).alias("pred"))
    return MT.summary(MT.confusion(decided, ["modalities"]), ["modalities"]).select("modalities", "rows", "accuracy", F.col("f1").alias("weighted_f1"))


def compare_models(spark: SparkSession, data_dir: str, old: tuple[str, int | None] = (DEFAULT_RUN, DEFAULT_EPOCH),
                   new: tuple[str, int | None] = ("run_w15_b", 3)) -> DataFrame:
    """Utterances on which two stored models decide differently, and whether the new one mends or breaks them.

    Accuracy and weighted F1 of both are written to the table ``report`` of the
    run's folder. A model that isn't stored is an error.
    """
    out = job_dir(spark, "compare_models", fresh=True)
    models = [CK.load_model(_weights(spark, data_dir), *which) for which in (old, new)]
    scored = score_models(examples(spark, data_dir, one_shuffle=True), models)
    logits = {name: F.col("variants")[k] for k, name in enumerate(("old", "new"))}
    decided = scored.select(
        "key", "label", *(LG.argmax_pred(x[0], x[1]).alias(f"{name}_pred") for name, x in logits.items()),
        *(LG.prob_class1(x[0], x[1]).alias(f"{name}_p1") for name, x in logits.items()))
    decided.write.parquet(os.path.join(out, "decisions"))
    decided = spark.read.parquet(os.path.join(out, "decisions"))
    both = decided.select("label", F.inline(F.array(*(F.struct(F.lit(name).alias("model"), F.col(f"{name}_pred").alias("pred")) for name in logits))))
    MT.summary(MT.confusion(both, ["model"]), ["model"]).write.parquet(os.path.join(out, "report"))
    outcome = F.when(F.col("new_pred") == F.col("label"), "fixed").when(F.col("old_pred") == F.col("label"), "broken").otherwise("neither")
    return decided.where("old_pred <> new_pred").withColumn("outcome", outcome)


def write_predictions_csv(spark: SparkSession, data_dir: str, run_id: str = BEST_RUN, epoch: int | None = None) -> DataFrame:
    """Score every utterance, write the predictions CSV, return it read back."""
    scored = with_decisions(scored_examples(spark, data_dir, run_id, epoch, one_shuffle=True))
    path = os.path.join(source_dir(spark, "write_predictions_csv", data_dir), "predictions_csv")
    write_predictions(scored, path)
    return read_predictions(spark, path)


def stratified_split(spark: SparkSession, data_dir: str, val_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    from fusionframe.operators.sampling import stratified_split as split

    ex = examples(spark, data_dir, with_vectors=False).select("key", "label")
    return split(ex, val_fraction, seed).select("key", "label", "split")


def assign_batches(spark: SparkSession, data_dir: str, epoch: int = 1, batch_size: int = 8,
                   shuffle: bool = False, seed: int = 42) -> DataFrame:
    from fusionframe.operators.sampling import assign_batches as batches

    ex = examples(spark, data_dir, with_vectors=False).select("key")
    return batches(ex, epoch, batch_size, shuffle, seed)


# DuckDB SQL for the unshuffled batches of the clean utterances: key order,
# eight rows per batch.
UNSHUFFLED_BATCHES_SQL = f"""
SELECT key, 1 AS epoch, CAST((rn - 1) // 8 AS INTEGER) AS batch_id, CAST((rn - 1) % 8 AS INTEGER) AS pos
FROM (SELECT key, row_number() OVER (ORDER BY key) AS rn FROM ({CLEAN_LINES_SQL}) WHERE is_utterance)
"""
