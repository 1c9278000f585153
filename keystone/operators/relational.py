"""Relational building blocks: counting, ranked top-k, dense row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based ``rank`` column first.

    ``order`` must end in a unique key so ranks are deterministic.  The sort and
    limit plan as ``TakeOrderedAndProject`` (a per-partition heap of k rows), so
    only k rows per partition ever move; the rank window then runs over those
    k rows alone.
    """
    limited = df.orderBy(*order).limit(k)
    ranked = limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    return ranked.select(rank_col, *[c for c in df.columns])


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add a 1-based position within each ``by`` group under ``order``."""
    return df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group; groups smaller than n pass whole.

    The ``rank <= n`` filter over ``row_number`` lets Spark insert a
    ``WindowGroupLimit`` before the shuffle, so at most n rows per group and
    partition are exchanged.
    """
    return rank_within(df, by, order, rank_col).where(F.col(rank_col) <= n)


def lookup_enrich(rows: DataFrame, lookup: DataFrame, key: str, order: str) -> DataFrame:
    """Every row of ``rows``, once, with the other columns of ``lookup`` for its ``key``, NULL if there are none.

    Where the lookup repeats a key, the row with the greatest ``order`` counts, so
    the result has as many rows as ``rows``.
    """
    added = [c for c in lookup.columns if c != key]
    one_each = lookup.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.max(F.struct(order, *[c for c in added if c != order])).alias("_found")
    )
    return rows.join(one_each, key, "left").select(*[rows[c] for c in rows.columns], *[F.col(f"_found.{c}").alias(c) for c in added])


def dense_index(df: DataFrame, order: Sequence[str], index_col: str = "idx", by: Sequence[str] = ()) -> DataFrame:
    """Number rows 0..n-1 in ``order`` (within each ``by`` group) without a single-task window.

    The rows are range-partitioned and sorted; ``monotonically_increasing_id``
    is consecutive inside a partition, which gives each row its position there.
    Per-partition (and per-group) counts then give the offsets; that table has
    at most one row per partition and group.  The tagged rows are checkpointed
    so the numbering is computed exactly once, even if executors are lost.
    """
    from keystone.session import cut_lineage

    keys = list(by) + list(order)
    sorted_df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = sorted_df.withColumn("_mid", F.monotonically_increasing_id()).withColumn("_pid", F.spark_partition_id())
    tagged = cut_lineage(tagged.withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)))
    stats = tagged.groupBy("_pid", *by).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    out = tagged.join(offsets, ["_pid", *by]).withColumn(
        index_col, (F.col("_off") + F.col("_pos") - F.col("_first")).cast("long")
    )
    return out.drop("_mid", "_pid", "_pos", "_off", "_first")
