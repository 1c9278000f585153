"""Category-tree queries over an adjacency list ``(id, name, parent_id)``.

Items (sets) are counted per category id before any join, so the large item
table is reduced by a partially aggregated group-by and only the small count
table meets the tree.  Counts are of items attached directly to a category,
except in ``subtree_counts``, which adds up all descendants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keystone.operators.relational import rank_within, top_k
from keystone.session import write_through


def roots(tree: DataFrame, id_col: str = "id", name_col: str = "name", parent_col: str = "parent_id") -> DataFrame:
    """Rows with no parent: ``(id, name)`` as stored."""
    return tree.where(F.col(parent_col).isNull()).select(id_col, name_col)


def direct_counts(items: DataFrame, category_col: str, count_col: str = "num_sets") -> DataFrame:
    """Items per category id, repeats counted each time; NULL categories are dropped."""
    return (
        items.where(F.col(category_col).isNotNull())
        .groupBy(F.col(category_col).alias("_cat"))
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def top_roots(items: DataFrame, tree: DataFrame, category_col: str = "theme_id", k: int = 10) -> DataFrame:
    """The k roots with the most directly attached items; roots without items count 0."""
    counts = direct_counts(items, category_col)
    joined = roots(tree).join(counts, F.col("id") == F.col("_cat"), "left").select(
        "id", "name", F.coalesce(F.col("num_sets"), F.lit(0)).cast("long").alias("num_sets")
    )
    return top_k(joined, [F.desc("num_sets"), F.asc("id")], k)


def root_share(items: DataFrame, tree: DataFrame, category_col: str = "theme_id", min_pct: float = 5.0) -> DataFrame:
    """Share in percent of each root among items attached directly to any root.

    ``pct`` is ``100 * n / total`` rounded half away from zero to two decimals,
    computed in integer arithmetic (hundredths of a percent) so no binary
    rounding error can move a value across a rounding or cut boundary.
    """
    counts = roots(tree).join(direct_counts(items, category_col), F.col("id") == F.col("_cat"), "inner").drop("_cat")
    # one row per root here, so the grand total is a window over a small table
    with_total = counts.withColumn("_total", F.sum("num_sets").over(Window.partitionBy()))
    # round(10000 * n / total) half up, for non-negative integers
    hundredths = F.expr("(20000 * num_sets + _total) div (2 * _total)")
    cut = int(round(min_pct * 100))
    return (
        with_total
        .withColumn("_h", hundredths)
        .where(F.col("_h") >= cut)
        .select("id", "name", "num_sets", (F.col("_h") / F.lit(100.0)).alias("pct"))
    )


def child_counts(items: DataFrame, tree: DataFrame, parent_id: int, category_col: str = "theme_id") -> DataFrame:
    """Items per direct child of ``parent_id``; children without items are absent."""
    children = tree.where(F.col("parent_id") == F.lit(parent_id)).select("id", "name")
    joined = children.join(direct_counts(items, category_col), F.col("id") == F.col("_cat"), "inner").drop("_cat")
    ranked = rank_within(joined, [], [F.desc("num_sets"), F.asc("name"), F.asc("id")])
    return ranked.select(F.col("rank").cast("int"), "id", "name", "num_sets")


def count_by_nonnull(df: DataFrame, key: str, counted: Column, out: str) -> DataFrame:
    """One row per distinct key (NULL included) with ``count(counted)``."""
    return df.groupBy(key).agg(F.count(counted).alias(out))


def ancestors(tree: DataFrame) -> DataFrame:
    """Every ``(ancestor, id)`` pair of a tree, each once; every id is its own ancestor.

    Links are followed by doubling: after round k all ancestors closer than 2^k
    links are known, and ``jump`` leads exactly 2^k links up, so a chain of a
    million links takes twenty rounds.  On a cycle the jumps never run out; the
    rounds end when one adds no pair.  A parent that isn't in the table ends the
    chain.
    """
    links = tree.where("parent_id is not null").select("id", F.col("parent_id").alias("up")).distinct()
    ids = tree.select(F.col("id").alias("up")).distinct()
    jump = write_through(links.join(ids, "up", "left_semi").select("id", "up"))
    known = write_through(ids.select(F.col("up").alias("ancestor"), F.col("up").alias("id")))
    size = known.count()
    while not jump.isEmpty():
        step = jump.select(F.col("id").alias("ancestor"), "up")
        further = known.join(step, "ancestor").select(F.col("up").alias("ancestor"), "id")
        known = write_through(known.union(further).distinct())
        before, size = size, known.count()
        if size == before:
            break
        jump = write_through(jump.join(jump.select(F.col("id").alias("up"), F.col("up").alias("top")), "up").select("id", F.col("top").alias("up")).distinct())
    return known


def subtree_counts(items: DataFrame, tree: DataFrame, category_col: str = "theme_id") -> DataFrame:
    """Per category: the categories below it at all levels, and the items of its whole subtree."""
    counts = direct_counts(items, category_col)
    below = ancestors(tree).join(counts, F.col("id") == F.col("_cat"), "left").groupBy("ancestor").agg(
        (F.count(F.lit(1)) - 1).alias("num_subthemes"), F.coalesce(F.sum("num_sets"), F.lit(0)).alias("num_sets")
    )
    return tree.join(below, F.col("id") == F.col("ancestor")).select("id", "name", "num_subthemes", "num_sets")
