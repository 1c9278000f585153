"""Toy-catalogue jobs: themes (a category tree), sets and pieces.

Sets are the large table; themes is a small fixed tree.  Every job first
reduces sets with a partially aggregated count per theme or year, then joins
the small result, so the shuffle carries counts rather than set rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.operators import hierarchy
from keystone.operators.window import running_total
from keystone.sources.catalog import publish_tables
from keystone.sources.tables import read_table


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def sets_per_year(sets: DataFrame) -> DataFrame:
    """Per distinct year (NULL included): count of non-NULL year values, so NULL shows 0."""
    return sets.groupBy("year").agg(F.count("year").alias("num_sets"))


def mean_sets_per_year(sets: DataFrame) -> DataFrame:
    per_year = sets.where(F.col("year").isNotNull()).groupBy("year").agg(F.count(F.lit(1)).alias("n"))
    return per_year.agg(F.avg("n").alias("avg_sets_per_year"))


def sets_running_total(sets: DataFrame) -> DataFrame:
    per_year = sets.where(F.col("year").isNotNull()).groupBy("year").agg(F.count(F.lit(1)).alias("num_sets"))
    return running_total(per_year, "year", "num_sets").select(
        "year", "num_sets", F.col("running_total").cast("long")
    )


def sets_with_theme(sets: DataFrame, themes: DataFrame) -> DataFrame:
    """Inner join of sets to their theme; unknown or NULL themes drop out, repeats stay.

    The theme table is small and fixed in size, so the planner's size-checked
    broadcast keeps the set rows where they are.
    """
    t = themes.select(F.col("id").alias("_tid"), F.col("name").alias("theme_name"))
    return sets.join(t, sets["theme_id"] == F.col("_tid"), "inner").select(
        "set_num", "name", "year", "num_parts", "theme_id", "theme_name"
    )


def catalogue_load(spark: SparkSession, themes: DataFrame, sets: DataFrame, pieces: DataFrame, database: str = "catalogue") -> DataFrame:
    views = {
        "root_themes": f"SELECT id, name FROM {database}.themes WHERE parent_id IS NULL",
        "sets_per_year": f"SELECT year, count(year) AS num_sets FROM {database}.sets GROUP BY year",
    }
    return publish_tables(spark, {"themes": themes, "sets": sets, "pieces": pieces}, views, database)


# Entry points: (spark, data_dir) -> DataFrame


def run_catalogue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue_load(spark, _read(spark, data_dir, "themes"), _read(spark, data_dir, "sets"), _read(spark, data_dir, "pieces"))


def run_root_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.roots(_read(spark, data_dir, "themes"))


def run_top_root_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.top_roots(_read(spark, data_dir, "sets"), _read(spark, data_dir, "themes"))


def run_root_theme_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.root_share(_read(spark, data_dir, "sets"), _read(spark, data_dir, "themes"))


def run_theme_subtree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every theme, its sub-themes at all levels and the sets in its whole subtree."""
    return hierarchy.subtree_counts(_read(spark, data_dir, "sets"), _read(spark, data_dir, "themes"))


def run_child_theme_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hierarchy.child_counts(_read(spark, data_dir, "sets"), _read(spark, data_dir, "themes"), 186)


def run_sets_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return sets_per_year(_read(spark, data_dir, "sets"))


def run_mean_sets_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_sets_per_year(_read(spark, data_dir, "sets"))


def run_sets_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return sets_running_total(_read(spark, data_dir, "sets"))


def run_sets_with_theme(spark: SparkSession, data_dir: str) -> DataFrame:
    return sets_with_theme(_read(spark, data_dir, "sets"), _read(spark, data_dir, "themes"))


# Reference SQL (DuckDB) over views named themes and sets.

ROOT_THEMES_SQL = "SELECT id, name FROM themes WHERE parent_id IS NULL"

TOP_ROOT_THEMES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY num_sets DESC, id) AS INTEGER) AS rank, id, name, num_sets
FROM (
  SELECT r.id, r.name, CAST(count(s.theme_id) AS BIGINT) AS num_sets
  FROM themes r LEFT JOIN sets s ON s.theme_id = r.id
  WHERE r.parent_id IS NULL GROUP BY r.id, r.name
) ORDER BY rank LIMIT 10
"""

ROOT_THEME_SHARE_SQL = """
WITH c AS (
  SELECT r.id, r.name, count(*) AS num_sets
  FROM themes r JOIN sets s ON s.theme_id = r.id WHERE r.parent_id IS NULL GROUP BY r.id, r.name
), t AS (SELECT sum(num_sets) AS total FROM c)
SELECT id, name, num_sets,
       CAST(round(CAST(num_sets AS DECIMAL(38, 10)) * 100 / total, 2) AS DOUBLE) AS pct
FROM c, t
WHERE round(CAST(num_sets AS DECIMAL(38, 10)) * 100 / total, 2) >= 5
"""

CHILD_THEME_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY num_sets DESC, name, id) AS INTEGER) AS rank, id, name, num_sets
FROM (
  SELECT c.id, c.name, count(*) AS num_sets FROM themes c JOIN sets s ON s.theme_id = c.id
  WHERE c.parent_id = 186 GROUP BY c.id, c.name
)
"""

SETS_PER_YEAR_SQL = "SELECT year, count(year) AS num_sets FROM sets GROUP BY year"

MEAN_SETS_PER_YEAR_SQL = """
SELECT avg(n) AS avg_sets_per_year FROM (SELECT year, count(*) AS n FROM sets WHERE year IS NOT NULL GROUP BY year)
"""

SETS_RUNNING_TOTAL_SQL = """
SELECT year, num_sets, CAST(sum(num_sets) OVER (ORDER BY year) AS BIGINT) AS running_total
FROM (SELECT year, count(*) AS num_sets FROM sets WHERE year IS NOT NULL GROUP BY year)
"""

SETS_WITH_THEME_SQL = """
SELECT s.set_num, s.name, s.year, s.num_parts, s.theme_id, t.name AS theme_name
FROM sets s JOIN themes t ON s.theme_id = t.id
"""

THEME_SUBTREE_COUNTS_SQL = """
WITH RECURSIVE below(ancestor, id) AS (
  SELECT id, id FROM themes
  UNION
  SELECT b.ancestor, t.id FROM below b JOIN themes t ON t.parent_id = b.id
)
SELECT t.id, t.name, count(*) - 1 AS num_subthemes, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS num_sets
FROM themes t JOIN below b ON b.ancestor = t.id
LEFT JOIN (SELECT theme_id, count(*) AS n FROM sets GROUP BY theme_id) s ON s.theme_id = b.id
GROUP BY t.id, t.name
"""
