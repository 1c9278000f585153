"""Reports over whole inventory pages: what changed between fetches, who uses a part, what a set lacks.

A page is all distinct rows of one fetch of a set.  Elements are summed per set
and coloured part before sets meet, so a part that half of all sets use is
pre-added in every task and needs none of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.operators.relational import lookup_enrich, top_n_per_group
from keystone.sources.pages import INVENTORY_PAGE_SCHEMA, coloured_parts, latest_fetch
from keystone.sources.tables import read_table


def page_changes(pages: DataFrame) -> DataFrame:
    """Coloured parts whose quantity differs between a set's two latest fetches; a missing part counts 0."""
    fetches = pages.where("set_num is not null").select("set_num", "fetched_at").distinct()
    last_two = top_n_per_group(fetches, ["set_num"], [F.desc("fetched_at")], 2).groupBy("set_num").agg(
        F.max("fetched_at").alias("later"), F.min("fetched_at").alias("earlier")
    )
    # Most sets were fetched once; their pages end here, before their elements are read.
    compared = pages.join(last_two.where("later > earlier"), "set_num").where("fetched_at in (later, earlier)").distinct()
    parts = coloured_parts(compared, "set_num", "fetched_at", "later")
    quantity = F.coalesce("quantity", F.lit(0))
    at = lambda is_later: F.sum(F.when((F.col("fetched_at") == F.col("later")) == is_later, quantity).otherwise(0))
    sums = parts.groupBy("set_num", "part_num", "rgb", "later").agg(at(False).alias("old_quantity"), at(True).alias("new_quantity"))
    changed = sums.where("old_quantity != new_quantity")
    return changed.select("set_num", "part_num", "rgb", F.col("later").alias("fetched_at"), "old_quantity", "new_quantity")


def coloured_part_usage(pages: DataFrame, sets: DataFrame) -> DataFrame:
    """Per coloured part of all current pages: the sets that use it, its quantity, and their first and last year."""
    years = sets.groupBy("set_num").agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    # Years are joined to pages, not to their many elements.
    parts = coloured_parts(latest_fetch(pages).join(years, "set_num", "left"), "set_num", "first_year", "last_year")
    per_set = parts.groupBy("part_num", "rgb", "set_num", "first_year", "last_year").agg(F.sum("quantity").alias("quantity"))
    return per_set.groupBy("part_num", "rgb").agg(
        F.count(F.lit(1)).alias("num_sets"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("total_quantity"),
        F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"),
    )


def page_reconciliation(sets: DataFrame, themes: DataFrame, pages: DataFrame) -> DataFrame:
    """Every catalogue row with its theme's name and the pieces that its current page lists."""
    listed = F.aggregate("results", F.lit(0).cast("long"), lambda total, e: total + F.coalesce(e["quantity"], F.lit(0)))
    per_set = latest_fetch(pages).groupBy("set_num").agg(
        F.max("fetched_at").alias("fetched_at"), F.sum(F.coalesce(listed, F.lit(0))).alias("listed_quantity")
    )
    named = lookup_enrich(sets, themes.select(F.col("id").alias("theme_id"), F.col("name").alias("theme_name")), "theme_id", "theme_name")
    return lookup_enrich(named, per_set, "set_num", "fetched_at").select(
        "set_num", "name", "theme_name", "num_parts", "fetched_at", "listed_quantity",
        (F.col("listed_quantity") - F.col("num_parts")).alias("difference"),
    )


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "set_inventories", INVENTORY_PAGE_SCHEMA)


def run_coloured_part_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coloured_part_usage(_pages(spark, data_dir), read_table(spark, data_dir, "sets"))


def run_set_page_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_reconciliation(read_table(spark, data_dir, "sets"), read_table(spark, data_dir, "themes"), _pages(spark, data_dir))


# Reference SQL (DuckDB) over views named sets, themes and set_inventories.

LATEST_FETCH_SQL = """(
  SELECT DISTINCT set_num, fetched_at, results FROM set_inventories
  JOIN (SELECT set_num, max(fetched_at) AS fetched_at FROM set_inventories GROUP BY set_num) USING (set_num, fetched_at)
)"""

COLOURED_PART_USAGE_SQL = f"""
WITH e AS (
  SELECT set_num, e.part.part_num AS part_num, upper(e.color.rgb) AS rgb, e.quantity AS quantity
  FROM (SELECT set_num, unnest(results) AS e FROM {LATEST_FETCH_SQL})
), y AS (
  SELECT part_num, rgb, min(year) AS first_year, max(year) AS last_year FROM e JOIN sets USING (set_num) GROUP BY part_num, rgb
), u AS (
  SELECT part_num, rgb, count(DISTINCT set_num) AS num_sets, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity
  FROM e WHERE part_num IS NOT NULL AND rgb IS NOT NULL GROUP BY part_num, rgb
)
SELECT part_num, rgb, num_sets, total_quantity, first_year, last_year FROM u LEFT JOIN y USING (part_num, rgb)
"""

SET_PAGE_RECONCILIATION_SQL = f"""
WITH p AS (
  SELECT set_num, max(fetched_at) AS fetched_at,
         CAST(sum(coalesce(list_sum([coalesce(e.quantity, 0) FOR e IN results]), 0)) AS BIGINT) AS listed_quantity
  FROM {LATEST_FETCH_SQL} GROUP BY set_num
)
SELECT s.set_num, s.name, t.name AS theme_name, s.num_parts, p.fetched_at, p.listed_quantity,
       p.listed_quantity - s.num_parts AS difference
FROM sets s LEFT JOIN themes t ON t.id = s.theme_id LEFT JOIN p ON p.set_num = s.set_num
"""
