"""Cleaning expressions: number parsing, constant fill, threshold and keyword flags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"


def parse_plain_decimal(text: Column) -> Column:
    """The number in text with outer spaces trimmed, if it is a plain decimal, else NULL.

    Currency signs, thousands separators, units and words make it NULL.
    """
    t = F.trim(text)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def flag_above(value: Column, threshold: float) -> Column:
    """1 if value is strictly greater than threshold, 0 if not, NULL for NULL."""
    return F.when(value.isNull(), F.lit(None)).otherwise((value > F.lit(threshold)).cast("int"))


def flag_keywords(text: Column, words: Sequence[str]) -> Column:
    """1 if text contains any of ``words`` as a case-sensitive substring, else 0; NULL for NULL."""
    hit = None
    for w in words:
        term = text.contains(w)
        hit = term if hit is None else (hit | term)
    return F.when(text.isNull(), F.lit(None)).otherwise(hit.cast("int"))


def recode(value: Column, classes: Mapping[object, object], default: object) -> Column:
    """The class of each value in ``classes``; all others, NULL included, get ``default``."""
    found = F.lit(default)
    for old, new in classes.items():
        found = F.when(value == F.lit(old), F.lit(new)).otherwise(found)
    return found


def is_blank(text: Column) -> Column:
    return text.isNull() | text.rlike(r"^\s*$")
