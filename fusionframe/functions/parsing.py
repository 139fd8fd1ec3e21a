"""Cleaning of raw text fields: labels, clip times and sentences."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, as a whole string.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Whole-string Unicode white space (spaces, tabs, line breaks, no-break spaces).
BLANK_PATTERN = r"(?U)\A\s*\z"

# Cell values that the metadata CSV reader treats as missing, matched exactly.
MISSING_WORDS = ["NA", "N/A", "NULL", "null", "None", "NaN", "nan", "n/a", "<NA>"]

MAX_TIME_PARTS = 3


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove surrounding Unicode white space."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def as_decimal(c: Column | str) -> Column:
    """Read a string as a double when it is a decimal number, else null."""
    s = _col(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def stated_label(raw: Column | str) -> Column:
    """The label as written: trimmed text read as a number and truncated toward
    zero; null for null, empty or unreadable text and NaN."""
    number = as_decimal(strip_space(raw))
    return F.when(number >= 0, F.floor(number)).otherwise(F.ceil(number)).try_cast("int")


def clean_label(raw: Column | str) -> Column:
    """The 0/1 label: as written, and 0 where there is none."""
    return F.coalesce(stated_label(raw), F.lit(0))


def end_seconds(raw: Column | str) -> Column:
    """Seconds from ``S``, ``M:S`` or ``H:M:S`` text; each part a decimal number,
    combined as ((h*60)+m)*60+s with no range checks. Other shapes give null."""
    parts = F.split(strip_space(raw), ":", -1)
    numbers = F.transform(parts, lambda p: as_decimal(p))
    valid = (F.size(parts) >= 1) & (F.size(parts) <= MAX_TIME_PARTS) & F.forall(
        numbers, lambda x: x.isNotNull()
    )
    total = F.aggregate(numbers, F.lit(0.0).cast("double"), lambda acc, x: acc * 60 + x)
    return F.when(_col(raw).isNotNull() & valid, total)


def time_part_count(raw: Column | str) -> Column:
    return F.size(F.split(strip_space(raw), ":", -1))


def last_time_part(raw: Column | str) -> Column:
    return as_decimal(F.element_at(F.split(strip_space(raw), ":", -1), -1))


def clean_sentence(raw: Column | str) -> Column:
    """The transcript: '' when null or one of the missing words, else unchanged."""
    s = _col(raw)
    return F.when(s.isNull() | s.isin(*MISSING_WORDS), F.lit("")).otherwise(s)


def is_blank(sentence: Column | str) -> Column:
    """True when a (cleaned) sentence is empty or only Unicode white space."""
    return F.coalesce(_col(sentence), F.lit("")).rlike(BLANK_PATTERN)


def is_blank_key(key: Column | str) -> Column:
    """Null keys and keys of only white space cannot be cleaned."""
    k = _col(key)
    return k.isNull() | k.rlike(BLANK_PATTERN)
