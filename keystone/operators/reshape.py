"""Long <-> wide reshaping of yearly series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def long_to_wide(
    df: DataFrame,
    ids: Sequence[str],
    key: str,
    value: str,
    keys: Sequence,
    column_name=lambda k: f"y{k}",
    total: str | None = "total",
) -> DataFrame:
    """One row per id with a column per listed key and an optional row total.

    The keys are given, so this is a single group-by with one conditional sum
    per key (what ``pivot`` plans to, without the extra pass that discovers the
    keys).  A key with no non-NULL value is NULL; the total covers every key,
    listed or not, and is 0 when the row has no values.
    """
    cols = [F.sum(F.when(F.col(key) == F.lit(k), F.col(value))).alias(column_name(k)) for k in keys]
    if total:
        cols.append(F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(total))
    return df.groupBy(*ids).agg(*cols)


def wide_to_long(df: DataFrame, ids: Sequence[str], values: Sequence[str], key: str, value: str, key_of=None) -> DataFrame:
    """Melt ``values`` columns into ``(key, value)`` rows, dropping NULL cells."""
    long = df.unpivot(list(ids), list(values), key, value).where(F.col(value).isNotNull())
    if key_of is not None:
        long = long.withColumn(key, key_of(F.col(key)))
    return long
