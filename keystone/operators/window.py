"""Cumulative and ranked window computations over pre-aggregated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, period: str, value: str, out: str = "running_total", by: Sequence[str] = ()) -> DataFrame:
    """Inclusive cumulative sum of ``value`` over ``period`` (within ``by``).

    Apply it to one row per period (already aggregated), never to raw rows: the
    window then sorts only the distinct periods of each group.
    """
    w = Window.partitionBy(*by).orderBy(period).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(value).over(w))
