"""Jobs over logits logged during training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fusionframe.functions import logits as LG
from fusionframe.operators import metrics as MT
from fusionframe.operators.ranking import rank_within
from fusionframe.plans.lines import CLEAN_LINES_SQL, clean_table
from fusionframe.sources.tables import read_table

G = list(MT.LOG_GROUP)


def forward_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The logged rows, exact repeats once, with l0, l1 and pred."""
    return MT.prepared_log(read_table(spark, data_dir, "forward_log"))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.accuracy(forward_log(spark, data_dir), G)


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.weighted_f1(forward_log(spark, data_dir), G)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.classification_report(forward_log(spark, data_dir), G)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.confusion(forward_log(spark, data_dir), G)


def epoch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.epoch_loss(forward_log(spark, data_dir), G)


def batch_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.batch_losses(forward_log(spark, data_dir), G)


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.history(forward_log(spark, data_dir), G)


def best_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    return MT.best_epoch(forward_log(spark, data_dir))


def metrics_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether label corrections since a run was logged change which of its epochs is best."""
    val = forward_log(spark, data_dir).filter(F.col("split") == "val")
    return MT.f1_after_corrections(val, clean_table(spark, data_dir).select("key", "label"))


def predict_argmax(spark: SparkSession, data_dir: str) -> DataFrame:
    df = forward_log(spark, data_dir)
    return df.select(*G, "key", "pred", LG.confidence("l0", "l1").alias("confidence"),
                     LG.class_name("pred").alias("name"))


def predict_threshold(spark: SparkSession, data_dir: str, threshold: float = LG.DEFAULT_THRESHOLD) -> DataFrame:
    df = forward_log(spark, data_dir).withColumn("p1", LG.prob_class1("l0", "l1"))
    return df.select(*G, "key", "p1", F.when(F.col("p1") >= threshold, 1).otherwise(0).alias("pred"))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    val = forward_log(spark, data_dir).filter(F.col("split") == "val")
    return MT.threshold_sweep(val, ["run_id", "epoch"])


def calibration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reliability of the logged validation probabilities per run and epoch,
    in ten bins of P(class 1), with the expected calibration error."""
    val = forward_log(spark, data_dir).filter(F.col("split") == "val")
    return MT.calibration(val.withColumn("p1", LG.prob_class1("l0", "l1")), ["run_id", "epoch"])


def misclassified_utterances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows the best epoch of each run gets wrong, ranked by margin."""
    log = forward_log(spark, data_dir)
    best = MT.best_epoch(log).select("run_id", "epoch")
    wrong = (
        log.filter((F.col("split") == "val") & (F.col("pred") != F.col("label")))
        .join(best, ["run_id", "epoch"], "left_semi")
        .select("run_id", "epoch", "key", "label", "pred", F.abs(F.col("l1") - F.col("l0")).alias("margin"))
    )
    return rank_within(wrong, ["run_id"], [F.col("margin").desc(), F.col("key").asc()], "rank")


# DuckDB SQL that states what the logged-logit jobs return, over the raw
# ``forward_log`` table registered as a view. Tests compare the jobs with it.

PREDICTIONS_SQL = """
SELECT run_id, epoch, split, batch_id, key, label,
       CAST(logits[1] AS DOUBLE) AS l0, CAST(logits[2] AS DOUBLE) AS l1,
       CASE WHEN logits[2] > logits[1] THEN 1 ELSE 0 END AS pred
FROM (SELECT DISTINCT * FROM forward_log)
"""

# Row loss: log(exp(l0) + exp(l1)) - l_label, in a form that cannot overflow.
ROW_LOSS_SQL = "greatest(l0, l1) + ln(1 + exp(-abs(l0 - l1))) - CASE WHEN label = 1 THEN l1 ELSE l0 END"

PER_CLASS_SQL = f"""
WITH p AS ({PREDICTIONS_SQL}),
cls AS (
  SELECT DISTINCT run_id, epoch, split, label AS c FROM p
  UNION SELECT DISTINCT run_id, epoch, split, pred AS c FROM p
),
s AS (
  SELECT cls.run_id, cls.epoch, cls.split, cls.c,
         count(*) FILTER (WHERE p.label = cls.c AND p.pred = cls.c) AS tp,
         count(*) FILTER (WHERE p.pred = cls.c) AS predicted,
         count(*) FILTER (WHERE p.label = cls.c) AS support,
         count(*) AS total
  FROM cls JOIN p ON p.run_id = cls.run_id AND p.epoch = cls.epoch AND p.split = cls.split
  GROUP BY ALL
),
r AS (
  SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
            CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
  FROM s
)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""

ACCURACY_SQL = f"""
SELECT run_id, epoch, split, count(*) AS rows, avg(CASE WHEN pred = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM ({PREDICTIONS_SQL}) GROUP BY ALL
"""

WEIGHTED_F1_SQL = f"""
SELECT run_id, epoch, split, sum(f1 * support) / max(total) AS f1
FROM ({PER_CLASS_SQL}) GROUP BY ALL
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH k AS ({PER_CLASS_SQL}),
a AS ({ACCURACY_SQL})
SELECT run_id, epoch, split, CAST(c AS VARCHAR) AS "row", precision, recall, f1, support FROM k
UNION ALL
SELECT run_id, epoch, split, 'accuracy', accuracy, accuracy, accuracy, rows FROM a
UNION ALL
SELECT run_id, epoch, split, 'macro avg', avg(precision), avg(recall), avg(f1), max(total) FROM k GROUP BY ALL
UNION ALL
SELECT run_id, epoch, split, 'weighted avg', sum(precision * support) / max(total),
       sum(recall * support) / max(total), sum(f1 * support) / max(total), max(total)
FROM k GROUP BY ALL
"""

CONFUSION_MATRIX_SQL = f"""
SELECT run_id, epoch, split, label, pred, count(*) AS n FROM ({PREDICTIONS_SQL}) GROUP BY ALL
"""

BATCH_LOSSES_SQL = f"""
SELECT run_id, epoch, split, batch_id, count(*) AS rows, avg({ROW_LOSS_SQL}) AS loss,
       count(*) FILTER (WHERE pred = label) AS correct
FROM ({PREDICTIONS_SQL}) GROUP BY ALL
"""

EPOCH_LOSS_SQL = f"""
WITH b AS ({BATCH_LOSSES_SQL}),
r AS (SELECT run_id, epoch, split, avg({ROW_LOSS_SQL}) AS loss_rows FROM ({PREDICTIONS_SQL}) GROUP BY ALL)
SELECT b.run_id, b.epoch, b.split, count(*) AS batches, avg(b.loss) AS loss_batches, max(r.loss_rows) AS loss_rows
FROM b JOIN r USING (run_id, epoch, split) GROUP BY ALL
"""

TRAINING_HISTORY_SQL = f"""
WITH a AS ({ACCURACY_SQL}),
f AS ({WEIGHTED_F1_SQL}),
l AS ({EPOCH_LOSS_SQL}),
h AS (
  SELECT a.run_id, a.epoch, a.split, a.rows, l.loss_batches AS loss, f.f1, a.accuracy
  FROM a JOIN f USING (run_id, epoch, split) JOIN l USING (run_id, epoch, split)
)
SELECT *, CASE WHEN split = 'val' THEN coalesce(f1 > max(f1) OVER (
    PARTITION BY run_id, split ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) END AS improved
FROM h
"""

BEST_EPOCH_SQL = f"""
SELECT run_id, epoch, f1 AS val_f1 FROM (
  SELECT run_id, epoch, f1, row_number() OVER (PARTITION BY run_id ORDER BY f1 DESC, epoch) AS rn
  FROM ({WEIGHTED_F1_SQL}) WHERE split = 'val'
) WHERE rn = 1
"""

ARGMAX_PREDICTIONS_SQL = f"""
SELECT run_id, epoch, split, key, pred,
       exp(CASE WHEN pred = 1 THEN l1 ELSE l0 END - greatest(l0, l1))
         / (exp(l0 - greatest(l0, l1)) + exp(l1 - greatest(l0, l1))) AS confidence,
       CASE WHEN pred = 1 THEN 'Sarcastic' ELSE 'Not Sarcastic' END AS name
FROM ({PREDICTIONS_SQL})
"""

# P(class 1) = 1 / (1 + exp(l0 - l1)), written so that exp never overflows.
P1_SQL = "CASE WHEN l1 >= l0 THEN 1 / (1 + exp(l0 - l1)) ELSE exp(l1 - l0) / (1 + exp(l1 - l0)) END"

THRESHOLD_PREDICTIONS_SQL = f"""
SELECT run_id, epoch, split, key, {P1_SQL} AS p1, CASE WHEN {P1_SQL} >= 0.65 THEN 1 ELSE 0 END AS pred
FROM ({PREDICTIONS_SQL})
"""

THRESHOLD_SWEEP_SQL = f"""
WITH p AS (SELECT run_id, epoch, label, {P1_SQL} AS p1 FROM ({PREDICTIONS_SQL}) WHERE split = 'val'),
t AS (SELECT CAST(round(i * 0.05, 2) AS DOUBLE) AS threshold FROM range(0, 21) r(i)),
c AS (
  SELECT run_id, epoch, threshold,
         count(*) FILTER (WHERE p1 >= threshold AND label = 1) AS tp,
         count(*) FILTER (WHERE p1 >= threshold AND label <> 1) AS fp,
         count(*) FILTER (WHERE p1 < threshold AND label = 1) AS fn
  FROM p CROSS JOIN t GROUP BY ALL
),
r AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
  FROM c
)
SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""

MISCLASSIFIED_SQL = f"""
WITH b AS ({BEST_EPOCH_SQL}),
w AS (
  SELECT p.run_id, p.epoch, p.key, p.label, p.pred, abs(p.l1 - p.l0) AS margin
  FROM ({PREDICTIONS_SQL}) p JOIN b ON p.run_id = b.run_id AND p.epoch = b.epoch
  WHERE p.split = 'val' AND p.pred <> p.label
)
SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY margin DESC, key) AS INTEGER) AS rank FROM w
"""

CALIBRATION_SQL = f"""
WITH p AS (
  SELECT run_id, epoch, label, {P1_SQL} AS p1 FROM ({PREDICTIONS_SQL}) WHERE split = 'val'
), b AS (
  SELECT run_id, epoch, CAST(least(floor(p1 * 10), 9) AS INTEGER) AS bin, count(*) AS rows, avg(p1) AS mean_p1,
         avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS positive_rate
  FROM p GROUP BY ALL
)
SELECT run_id, epoch, bin, bin / 10 AS lower, (bin + 1) / 10 AS upper, rows, mean_p1, positive_rate,
       sum(abs(mean_p1 - positive_rate) * rows) OVER (PARTITION BY run_id, epoch)
         / sum(rows) OVER (PARTITION BY run_id, epoch) AS ece
FROM b
"""

CORRECTED_F1_SQL = f"""
WITH v AS (
  SELECT p.run_id, p.epoch, p.pred, p.label, c.label AS today
  FROM ({PREDICTIONS_SQL}) p LEFT JOIN ({CLEAN_LINES_SQL}) c USING (key) WHERE p.split = 'val'
), w AS (
  SELECT run_id, epoch, pred, label AS y, 'logged' AS kind FROM v WHERE today IS NOT NULL
  UNION ALL SELECT run_id, epoch, pred, today, 'current' FROM v WHERE today IS NOT NULL
), k AS (
  SELECT run_id, epoch, kind, c, count(*) FILTER (WHERE y = c) AS support, count(*) FILTER (WHERE pred = c) AS found,
         count(*) FILTER (WHERE y = c AND pred = c) AS hits
  FROM w, (SELECT unnest([0, 1]) AS c) GROUP BY ALL
), f AS (
  SELECT run_id, epoch, kind, sum(CASE WHEN support > 0 THEN support * 2.0 * hits / (support + found) ELSE 0 END) / sum(support) AS f1
  FROM k GROUP BY ALL
), r AS (
  SELECT run_id, epoch, count(*) AS rows, count(*) FILTER (WHERE today IS NULL) AS unmatched, count(*) FILTER (WHERE today <> label) AS relabelled
  FROM v GROUP BY ALL
)
SELECT r.*, a.f1 AS logged_f1, b.f1 AS current_f1,
  a.f1 IS NOT NULL AND row_number() OVER (PARTITION BY r.run_id ORDER BY round(a.f1, 12) DESC NULLS LAST, r.epoch) = 1 AS was_best,
  b.f1 IS NOT NULL AND row_number() OVER (PARTITION BY r.run_id ORDER BY round(b.f1, 12) DESC NULLS LAST, r.epoch) = 1 AS is_best
FROM r LEFT JOIN f a ON a.run_id = r.run_id AND a.epoch = r.epoch AND a.kind = 'logged'
LEFT JOIN f b ON b.run_id = r.run_id AND b.epoch = r.epoch AND b.kind = 'current'
"""
