"""Arithmetic on two-class logits, stable for any finite values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 0.65


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def logit(logits: Column | str, i: int) -> Column:
    """Element ``i`` of a logits array as a double (null when absent)."""
    return F.get(_col(logits), i).cast("double")


def argmax_pred(l0: Column | str, l1: Column | str) -> Column:
    """Class 1 when l1 > l0, else 0: a tie goes to class 0."""
    return F.when(_col(l1) > _col(l0), F.lit(1)).otherwise(F.lit(0))


def prob_class1(l0: Column | str, l1: Column | str) -> Column:
    """P(class 1) = 1 / (1 + exp(l0 - l1)), without overflow."""
    d = _col(l1) - _col(l0)
    return F.when(d >= 0, 1.0 / (1.0 + F.exp(-d))).otherwise(F.exp(d) / (1.0 + F.exp(d)))


def confidence(l0: Column | str, l1: Column | str) -> Column:
    """Softmax probability of the argmax class."""
    a, b = _col(l0), _col(l1)
    m = F.greatest(a, b)
    e0, e1 = F.exp(a - m), F.exp(b - m)
    return F.when(b > a, e1).otherwise(e0) / (e0 + e1)


def cross_entropy(l0: Column | str, l1: Column | str, label: Column | str) -> Column:
    """log(exp(l0) + exp(l1)) - l_label, computed as a stable log-sum-exp."""
    a, b, y = _col(l0), _col(l1), _col(label)
    lse = F.greatest(a, b) + F.log1p(F.exp(-F.abs(a - b)))
    return lse - F.when(y == 1, b).otherwise(a)


def class_name(pred: Column | str) -> Column:
    return F.when(_col(pred) == 1, F.lit("Sarcastic")).otherwise(F.lit("Not Sarcastic"))
