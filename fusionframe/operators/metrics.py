"""Classification metrics and losses over scored rows.

Every metric starts from one partial-aggregated count table of
(group, label, pred) pairs, so a group holding most rows still costs one
map-side combined aggregate; the per-class arithmetic runs on that tiny table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fusionframe.functions import logits as LG

LOG_GROUP = ("run_id", "epoch", "split")


def with_logit_columns(df: DataFrame, logits: str = "logits") -> DataFrame:
    """Add l0, l1 and the argmax pred (1 when l1 > l0)."""
    return (
        df.withColumn("l0", LG.logit(logits, 0))
        .withColumn("l1", LG.logit(logits, 1))
        .withColumn("pred", LG.argmax_pred("l0", "l1"))
    )


def dedupe_log(log: DataFrame) -> DataFrame:
    """Exact repeats of a logged row share (run_id, epoch, split, key)."""
    return log.dropDuplicates(["run_id", "epoch", "split", "key"])


def prepared_log(log: DataFrame) -> DataFrame:
    return with_logit_columns(dedupe_log(log))


def confusion(df: DataFrame, by: Sequence[str] = (), label: str = "label", pred: str = "pred") -> DataFrame:
    """Counts of each (label, pred) pair per group: columns by..., label, pred, n."""
    return df.groupBy(*by, F.col(label).alias("label"), F.col(pred).alias("pred")).agg(F.count("*").alias("n"))


def class_stats(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group and class seen in label or pred: tp, fp, fn, support,
    precision, recall and F1 (each 0 when 0/0)."""
    n = F.col("n")
    hit = F.col("label") == F.col("pred")
    sides = F.array(
        F.struct(F.col("label").alias("cls"), F.when(hit, n).otherwise(0).alias("tp"), F.lit(0).cast("bigint").alias("fp"),
                 F.when(hit, 0).otherwise(n).alias("fn"), n.alias("support")),
        F.struct(F.col("pred").alias("cls"), F.lit(0).cast("bigint").alias("tp"), F.when(hit, 0).otherwise(n).alias("fp"),
                 F.lit(0).cast("bigint").alias("fn"), F.lit(0).cast("bigint").alias("support")),
    )
    per = counts.select(*by, F.explode(sides).alias("s")).groupBy(*by, F.col("s.cls").alias("cls")).agg(
        F.sum("s.tp").alias("tp"), F.sum("s.fp").alias("fp"), F.sum("s.fn").alias("fn"),
        F.sum("s.support").alias("support"),
    )
    zero = F.lit(0.0)
    p = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")), zero)
    r = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")), zero)
    per = per.withColumn("precision", p).withColumn("recall", r)
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), zero)
    return per.withColumn("f1", f1)


def summary(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group: rows, accuracy and support-weighted F1."""
    if not by:
        return summary(counts.withColumn("_all", F.lit(0)), ["_all"]).drop("_all")
    stats = class_stats(counts, by)
    weighted = stats.groupBy(*by).agg(
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("f1"),
    )
    acc = counts.groupBy(*by).agg(
        F.sum("n").alias("rows"),
        (F.sum(F.when(F.col("label") == F.col("pred"), F.col("n")).otherwise(0)) / F.sum("n")).alias("accuracy"),
    )
    return acc.join(weighted, list(by))


def accuracy(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return summary(confusion(df, by), by).select(*by, "rows", "accuracy")


def weighted_f1(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return summary(confusion(df, by), by).select(*by, "f1")


def classification_report(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group: one row per class, then 'accuracy', 'macro avg' and
    'weighted avg' rows, with precision, recall, f1 and support."""
    counts = confusion(df, by)
    stats = class_stats(counts, by)
    per_class = stats.select(*by, F.col("cls").cast("string").alias("row"), "precision", "recall", "f1",
                             F.col("support").cast("bigint").alias("support"))
    totals = summary(counts, by).select(*by, "rows", "accuracy")
    acc_row = totals.select(*by, F.lit("accuracy").alias("row"), F.col("accuracy").alias("precision"),
                            F.col("accuracy").alias("recall"), F.col("accuracy").alias("f1"),
                            F.col("rows").alias("support"))
    avgs = stats.groupBy(*by).agg(
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
        F.sum("support").cast("bigint").alias("support"),
    )
    macro = avgs.select(*by, F.lit("macro avg").alias("row"), F.col("mp").alias("precision"),
                        F.col("mr").alias("recall"), F.col("mf").alias("f1"), "support")
    weighted = avgs.select(*by, F.lit("weighted avg").alias("row"), F.col("wp").alias("precision"),
                           F.col("wr").alias("recall"), F.col("wf").alias("f1"), "support")
    return per_class.unionByName(acc_row).unionByName(macro).unionByName(weighted)


def with_row_loss(df: DataFrame, l0: str = "l0", l1: str = "l1", label: str = "label") -> DataFrame:
    return df.withColumn("loss", LG.cross_entropy(l0, l1, label))


def batch_losses(df: DataFrame, by: Sequence[str] = (), batch: str = "batch_id") -> DataFrame:
    """Per group and batch: rows, mean loss and correct predictions."""
    rows = with_row_loss(df)
    return rows.groupBy(*by, batch).agg(
        F.count("*").alias("rows"),
        F.avg("loss").alias("loss"),
        F.sum(F.when(F.col("pred") == F.col("label"), 1).otherwise(0)).cast("bigint").alias("correct"),
    )


def epoch_loss(df: DataFrame, by: Sequence[str] = (), batch: str = "batch_id") -> DataFrame:
    """Per group: batches, the mean of batch means, and the plain row mean."""
    rows = with_row_loss(df)
    per_batch = rows.groupBy(*by, batch).agg(F.count("*").alias("_n"), F.sum("loss").alias("_s"))
    return per_batch.groupBy(*by).agg(
        F.count("*").alias("batches"),
        F.avg(F.col("_s") / F.col("_n")).alias("loss_batches"),
        (F.sum("_s") / F.sum("_n")).alias("loss_rows"),
    )


def history(df: DataFrame, by: Sequence[str] = LOG_GROUP) -> DataFrame:
    """Per (run, epoch, split): rows, loss (mean of batch means), weighted F1,
    accuracy, and for validation rows whether F1 beat every earlier epoch."""
    by = list(by)
    s = summary(confusion(df, by), by)
    loss = epoch_loss(df, by).select(*by, F.col("loss_batches").alias("loss"))
    out = s.join(loss, by)
    run_cols = [c for c in by if c not in ("epoch", "split")]
    w = Window.partitionBy(*run_cols, "split").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    best_before = F.max("f1").over(w)
    improved = F.when(F.col("split") == "val", best_before.isNull() | (F.col("f1") > best_before))
    return out.withColumn("improved", improved).select(*by, "rows", "loss", "f1", "accuracy", "improved")


def best_epoch(df: DataFrame, run: Sequence[str] = ("run_id",)) -> DataFrame:
    """Per run: the epoch with the highest validation weighted F1; earliest on ties."""
    by = [*run, "epoch"]
    val = df.filter(F.col("split") == "val")
    f1 = weighted_f1(val, by)
    return f1.groupBy(*run).agg(
        F.max_by(F.struct("epoch", "f1"), F.struct(F.col("f1"), -F.col("epoch"))).alias("_b")
    ).select(*run, F.col("_b.epoch").alias("epoch"), F.col("_b.f1").alias("val_f1"))


def f1_after_corrections(val: DataFrame, labels: DataFrame) -> DataFrame:
    """Weighted F1 of each run and epoch with the logged labels and with today's, and which epoch is best by either.

    ``val`` holds run_id, epoch, key, label and pred; ``labels`` has key and
    label, each key once. Rows without one of today's labels are counted as
    ``unmatched`` and take no part in either F1, which is null if none is left.
    """
    by = ["run_id", "epoch"]
    rows = val.select(*by, "key", "label", "pred").join(labels.select("key", F.col("label").alias("today")), "key", "left")
    counts = rows.groupBy(*by).agg(
        F.count("*").alias("rows"), F.count_if(F.col("today").isNull()).alias("unmatched"), F.count_if(F.col("today") != F.col("label")).alias("relabelled"))
    kinds = F.array(F.struct(F.lit("logged_f1").alias("kind"), F.col("label")), F.struct(F.lit("current_f1").alias("kind"), F.col("today").alias("label")))
    judged = rows.where("today is not null").select(*by, "pred", F.inline(kinds))
    f1 = weighted_f1(judged, [*by, "kind"]).groupBy(*by).pivot("kind", ["logged_f1", "current_f1"]).agg(F.first("f1"))
    out = counts.join(f1, by, "left")
    for kind, best in (("logged_f1", "was_best"), ("current_f1", "is_best")):
        top = F.max(F.when(F.col(kind).isNotNull(), F.struct(kind, -F.col("epoch")))).over(Window.partitionBy("run_id"))
        out = out.withColumn(best, F.coalesce(-top["col2"] == F.col("epoch"), F.lit(False)))
    return out


THRESHOLDS = [round(i * 0.05, 2) for i in range(21)]
"""Decision thresholds of the sweep: 0.00, 0.05, ..., 1.00."""


def threshold_sweep(df: DataFrame, by: Sequence[str] = (), thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """Positive-class precision, recall and F1 at each threshold.

    Each row is reduced to how many thresholds it clears (one codegen pass, no
    row explosion); counts per (group, label, level) are then cumulated over
    the fixed, small threshold list.
    """
    ts = sorted(thresholds)
    p1 = LG.prob_class1("l0", "l1")
    level = F.size(F.filter(F.array(*[F.lit(t) for t in ts]), lambda t: p1 >= t))
    counts = df.withColumn("_level", level).groupBy(*by, "label", "_level").agg(F.count("*").alias("n"))
    # Threshold i predicts positive for every row whose level exceeds i.
    grid = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(t)).alias("threshold")) for i, t in enumerate(ts)])
    crossed = counts.select("*", F.explode(grid).alias("_t")).select("*", "_t.i", "_t.threshold")
    pos = F.col("_level") > F.col("i")
    agg = crossed.groupBy(*by, "threshold").agg(
        F.sum(F.when(pos & (F.col("label") == 1), F.col("n")).otherwise(0)).cast("bigint").alias("tp"),
        F.sum(F.when(pos & (F.col("label") != 1), F.col("n")).otherwise(0)).cast("bigint").alias("fp"),
        F.sum(F.when(~pos & (F.col("label") == 1), F.col("n")).otherwise(0)).cast("bigint").alias("fn"),
    )
    zero = F.lit(0.0)
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fp")), zero)
    rec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn")), zero)
    out = agg.withColumn("precision", prec).withColumn("recall", rec)
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), zero)
    return out.withColumn("f1", f1)


CALIBRATION_BINS = 10


def calibration(df: DataFrame, by: Sequence[str] = (), p1: str = "p1", label: str = "label",
                bins: int = CALIBRATION_BINS) -> DataFrame:
    """Reliability of predicted probabilities: rows fall into ``bins``
    equal-width bins of P(class 1) (1.0 goes to the last bin). Per group and
    bin: rows, mean predicted probability, share of positives and the bin's
    bounds; ``ece`` is the group's expected calibration error (row-weighted
    mean gap between the two), repeated on each of its bins."""
    if not by:
        return calibration(df.withColumn("_all", F.lit(0)), ["_all"], p1, label, bins).drop("_all")
    b = F.least(F.floor(F.col(p1) * bins), F.lit(bins - 1)).cast("int")
    per_bin = df.groupBy(*by, b.alias("bin")).agg(
        F.count("*").alias("rows"),
        F.avg(p1).alias("mean_p1"),
        F.avg(F.when(F.col(label) == 1, 1.0).otherwise(0.0)).alias("positive_rate"),
    )
    gap = F.abs(F.col("mean_p1") - F.col("positive_rate")) * F.col("rows")
    whole = per_bin.groupBy(*by).agg((F.sum(gap) / F.sum("rows")).alias("ece"))
    return per_bin.join(whole, list(by)).select(
        *by, "bin", (F.col("bin") / bins).alias("lower"), ((F.col("bin") + 1) / bins).alias("upper"),
        "rows", "mean_p1", "positive_rate", "ece",
    )
