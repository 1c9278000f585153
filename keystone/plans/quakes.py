"""Chart data for yearly earthquake counts per state: pivots, bands, bins and scales.

Every job starts from the cells: exact repeated rows count once, and per
(state, region, year) the cell value is the sum of the non-NULL counts; a cell
whose counts are all NULL is absent.  Slice statistics (least and greatest
value per band) are small aggregates joined back to the cells.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.functions.calendar import year_start
from keystone.functions.scales import band_label, equal_width_bin, legend_tick, log_position, rescale, threshold_class
from keystone.operators.relational import lookup_enrich, rank_within
from keystone.operators.reshape import long_to_wide, wide_to_long
from keystone.sources.tables import read_table

YEARS = [2010, 2011, 2012, 2013, 2014, 2015]
# Heat-map bands of a state's total: below 10, below 100, below 500, and the rest.
BAND_CUTS = [10, 100, 500]
BAND_LABELS = ["0 to 9", "10 to 99", "100 to 499", "500 or above"]
# Choropleth class cuts on a state's total.
CLASS_CUTS = [1, 5, 10, 100, 500, 1000, 2000, 5000]
# Ends of the line chart's axes.
CHART_YEARS = (date(2000, 1, 1), date(2015, 1, 1))
CHART_TOP = 2400


def distinct_rows(counts: DataFrame) -> DataFrame:
    return counts.select("state", "region", "year", "count").distinct()


def cells(counts: DataFrame) -> DataFrame:
    """One row per (state, region, year) with at least one non-NULL count: its summed value."""
    return (
        distinct_rows(counts)
        .where(F.col("count").isNotNull())
        .groupBy("state", "region", "year")
        .agg(F.sum("count").cast("long").alias("value"))
    )


def long_to_wide_counts(counts: DataFrame) -> DataFrame:
    """One row per (state, region) seen in the input, a column per year 2010-2015 and a total."""
    wide = long_to_wide(distinct_rows(counts), ["state", "region"], "year", "count", YEARS)
    return wide.select(
        "state", "region", *[F.col(f"y{y}").cast("long").alias(f"y{y}") for y in YEARS], "total"
    )


def wide_to_long_counts(wide: DataFrame) -> DataFrame:
    return wide_to_long(
        wide, ["state", "region"], [f"y{y}" for y in YEARS], "year", "count", key_of=lambda c: F.substring(c, 2, 4).cast("int")
    ).select("state", "region", "year", F.col("count").cast("long"))


def state_totals(counts: DataFrame) -> DataFrame:
    """Per (state, region) seen in the input: total of its cell values (0 if none)."""
    return distinct_rows(counts).groupBy("state", "region").agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total"))


def band_labels(counts: DataFrame) -> DataFrame:
    return state_totals(counts).withColumn("category", band_label(F.col("total"), BAND_CUTS, BAND_LABELS))


def _banded_cells(counts: DataFrame) -> DataFrame:
    """Cells with the band of their state's total over all its regions, and the band's extent."""
    totals = state_totals(counts).groupBy("state").agg(F.sum("total").alias("total"))
    bands = totals.select("state", band_label(F.col("total"), BAND_CUTS, BAND_LABELS).alias("category"))
    banded = cells(counts).join(bands, "state")
    extent = banded.groupBy("category").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    return banded.join(extent, "category")


def heatmap_cells(counts: DataFrame) -> DataFrame:
    banded = _banded_cells(counts)
    return banded.select(
        "state", "year", "category", "value", equal_width_bin(F.col("value"), F.col("lo"), F.col("hi"), 9).alias("bin")
    )


def legend_breaks(counts: DataFrame) -> DataFrame:
    extent = _banded_cells(counts).select("category", "lo", "hi").distinct()
    ticks = extent.select("category", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(8))).alias("i"))
    return ticks.select("category", F.col("i").cast("int"), legend_tick(F.col("lo"), F.col("hi"), F.col("i")).alias("tick"))


def threshold_classes(counts: DataFrame) -> DataFrame:
    rows = distinct_rows(counts)
    per_state = rows.groupBy("state").agg(
        F.max("region").alias("region"), F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total")
    )
    return per_state.withColumn("class", threshold_class(F.col("total"), CLASS_CUTS))


def region_year_totals(counts: DataFrame) -> DataFrame:
    return (
        cells(counts)
        .groupBy("region", "year")
        .agg(F.sum("value").cast("long").alias("total"), F.count(F.lit(1)).alias("num_states"))
    )


def peak_region_year_total(counts: DataFrame) -> DataFrame:
    totals = region_year_totals(counts)
    return totals.agg(F.greatest(F.coalesce(F.max("total"), F.lit(0)), F.lit(0)).cast("long").alias("peak"))


def state_drilldown(counts: DataFrame) -> DataFrame:
    ranked = rank_within(cells(counts), ["region", "year"], [F.asc("value"), F.asc("state")])
    return ranked.select("region", "year", "state", "value", F.col("rank").cast("int"))


def region_line_chart(counts: DataFrame) -> DataFrame:
    """Points of a line per region in pixels: years across, counts on three kinds of vertical axis.

    The axes are fixed (``CHART_YEARS`` and counts up to ``CHART_TOP``); points may lie outside them.
    """
    points = cells(counts).groupBy("region", "year").agg(F.sum("value").alias("value"))
    # One row a region, so numbering them needs no more than one task.
    series = rank_within(points.select("region").distinct(), [], [F.asc("region")]).select("region", (F.col("rank") - 1).alias("series"))
    start, value = year_start(F.col("year")), F.col("value")
    return lookup_enrich(points, series, "region", "series").select(
        "region", "year", "series", start.alias("year_start"), "value",
        rescale(start, "time", CHART_YEARS, (50, 1050)).alias("x"),
        *[rescale(value, kind, (low, CHART_TOP), (600, 40)).alias(f"y_{kind}") for kind, low in (("linear", 0), ("sqrt", 0), ("log", 1))],
    )


def region_year_groups(counts: DataFrame) -> DataFrame:
    """Each region with its years, each year with its states, sums at both levels; nulls are kept and add nothing.

    A region becomes one row, as a chart loads it; it holds one element for each
    distinct row of its states.
    """
    total = F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("total")
    # ``missing`` puts null counts last.
    member = F.struct(F.col("count").isNull().alias("missing"), "count", "state")
    years = distinct_rows(counts).groupBy("region", "year").agg(total, F.array_sort(F.collect_list(member)).alias("states"))
    states = F.transform("states", lambda s: F.struct(s["state"].alias("state"), s["count"].alias("count"))).alias("states")
    return years.groupBy("region").agg(
        F.sum("total").alias("total"), F.array_sort(F.collect_list(F.struct("year", "total", states))).alias("years")
    )


def log_positions(counts: DataFrame) -> DataFrame:
    c = cells(counts).withColumn("_x", F.when(F.col("value") == 0, F.lit(1)).otherwise(F.col("value")))
    # the axis domain: aggregates over the cell table, attached as scalar subqueries
    c = c.withColumn("_a", c.agg(F.min("_x")).scalar()).withColumn("_b", c.agg(F.max("_x")).scalar())
    return c.select("state", "year", "value", log_position(F.col("_x").cast("double"), F.col("_a").cast("double"), F.col("_b").cast("double")).alias("pos"))


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quake_counts")


def run_long_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return long_to_wide_counts(_counts(spark, data_dir))


def run_wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return wide_to_long_counts(long_to_wide_counts(_counts(spark, data_dir)))


def run_band_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return band_labels(_counts(spark, data_dir))


def run_heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return heatmap_cells(_counts(spark, data_dir))


def run_legend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return legend_breaks(_counts(spark, data_dir))


def run_threshold_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return threshold_classes(_counts(spark, data_dir))


def run_region_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_year_totals(_counts(spark, data_dir))


def run_peak_region_year_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_region_year_total(_counts(spark, data_dir))


def run_state_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_drilldown(_counts(spark, data_dir))


def run_log_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return log_positions(_counts(spark, data_dir))


def run_region_line_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_line_chart(_counts(spark, data_dir))


def run_region_year_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return region_year_groups(_counts(spark, data_dir))


# Reference SQL (DuckDB) over a view named quake_counts.

CELLS_SQL = """(
  SELECT state, region, year, CAST(sum(count) AS BIGINT) AS value
  FROM (SELECT DISTINCT state, region, year, count FROM quake_counts) WHERE count IS NOT NULL
  GROUP BY state, region, year)"""

TOTALS_SQL = """(
  SELECT state, region, CAST(coalesce(sum(count), 0) AS BIGINT) AS total
  FROM (SELECT DISTINCT state, region, year, count FROM quake_counts) GROUP BY state, region)"""

BAND_SQL = """CASE WHEN total < 10 THEN '0 to 9' WHEN total < 100 THEN '10 to 99'
  WHEN total < 500 THEN '100 to 499' ELSE '500 or above' END"""

LONG_TO_WIDE_SQL = f"""
SELECT state, region,
  {", ".join(f"CAST(sum(CASE WHEN year = {y} THEN count END) AS BIGINT) AS y{y}" for y in YEARS)},
  CAST(coalesce(sum(count), 0) AS BIGINT) AS total
FROM (SELECT DISTINCT state, region, year, count FROM quake_counts) GROUP BY state, region
"""

WIDE_TO_LONG_SQL = f"SELECT state, region, year, value AS count FROM {CELLS_SQL} WHERE year BETWEEN 2010 AND 2015"

BAND_LABELS_SQL = f"SELECT state, region, total, {BAND_SQL} AS category FROM {TOTALS_SQL}"

STATE_TOTALS_SQL = f"(SELECT state, sum(total) AS total FROM {TOTALS_SQL} GROUP BY state)"

HEATMAP_CELLS_SQL = f"""
WITH b AS (SELECT c.state, c.year, {BAND_SQL} AS category, c.value
           FROM {CELLS_SQL} c JOIN {STATE_TOTALS_SQL} t USING (state)),
     e AS (SELECT category, min(value) AS lo, max(value) AS hi FROM b GROUP BY category)
SELECT state, year, category, value,
  CAST(CASE WHEN hi = lo THEN 8 ELSE least(floor(9 * (value - lo) / (hi - lo)), 8) END AS INTEGER) AS bin
FROM b JOIN e USING (category)
"""

LEGEND_BREAKS_SQL = f"""
WITH b AS (SELECT {BAND_SQL} AS category, c.value FROM {CELLS_SQL} c JOIN {STATE_TOTALS_SQL} t USING (state)),
     e AS (SELECT category, min(value) AS lo, max(value) AS hi FROM b GROUP BY category)
SELECT category, CAST(i AS INTEGER) AS i, CAST(floor(lo + i * (hi - lo) / 8 + 0.5) AS BIGINT) AS tick
FROM e, range(0, 9) r(i)
"""

THRESHOLD_CLASSES_SQL = """
SELECT state, max(region) AS region, CAST(coalesce(sum(count), 0) AS BIGINT) AS total,
  CAST((coalesce(sum(count), 0) >= 1)::INT + (coalesce(sum(count), 0) >= 5)::INT + (coalesce(sum(count), 0) >= 10)::INT
   + (coalesce(sum(count), 0) >= 100)::INT + (coalesce(sum(count), 0) >= 500)::INT + (coalesce(sum(count), 0) >= 1000)::INT
   + (coalesce(sum(count), 0) >= 2000)::INT + (coalesce(sum(count), 0) >= 5000)::INT AS INTEGER) AS class
FROM (SELECT DISTINCT state, region, year, count FROM quake_counts) GROUP BY state
"""

REGION_YEAR_TOTALS_SQL = f"""
SELECT region, year, CAST(sum(value) AS BIGINT) AS total, count(DISTINCT state) AS num_states
FROM {CELLS_SQL} GROUP BY region, year
"""

PEAK_REGION_YEAR_TOTAL_SQL = f"""
SELECT CAST(greatest(coalesce(max(total), 0), 0) AS BIGINT) AS peak
FROM (SELECT region, year, sum(value) AS total FROM {CELLS_SQL} GROUP BY region, year)
"""

STATE_DRILLDOWN_SQL = f"""
SELECT region, year, state, value,
  CAST(row_number() OVER (PARTITION BY region, year ORDER BY value, state) AS INTEGER) AS rank
FROM {CELLS_SQL}
"""

LOG_POSITIONS_SQL = f"""
WITH c AS (SELECT state, year, value, CASE WHEN value = 0 THEN 1 ELSE value END AS x FROM {CELLS_SQL}),
     d AS (SELECT min(x) AS a, max(x) AS b FROM c)
SELECT state, year, value,
  CASE WHEN a > 0 AND b > a AND x >= 1 THEN (ln(x) - ln(a)) / (ln(b) - ln(a)) END AS pos
FROM c, d
"""

REGION_LINE_CHART_SQL = f"""
WITH p AS (SELECT region, year, CAST(sum(value) AS BIGINT) AS value FROM {CELLS_SQL} GROUP BY region, year)
SELECT region, year, CAST(dense_rank() OVER (ORDER BY region) - 1 AS INTEGER) AS series, make_date(year, 1, 1) AS year_start, value,
  50 + 1000 * date_diff('day', DATE '2000-01-01', make_date(year, 1, 1)) / 5479.0 AS x,
  600 - 560 * value / 2400.0 AS y_linear,
  600 - 560 * sign(value) * sqrt(abs(value)) / sqrt(2400) AS y_sqrt,
  CASE WHEN value >= 0 THEN 600 - 560 * ln(greatest(value, 1)) / ln(2400) END AS y_log
FROM p
"""

REGION_YEAR_GROUPS_SQL = """
WITH m AS (SELECT DISTINCT region, year, state, count FROM quake_counts), y AS (
  SELECT region, year, CAST(coalesce(sum(count), 0) AS BIGINT) AS total,
         list({'state': state, 'count': count} ORDER BY count NULLS LAST, state) AS states
  FROM m GROUP BY region, year
)
SELECT region, CAST(sum(total) AS BIGINT) AS total, list({'year': year, 'total': total, 'states': states} ORDER BY year) AS years
FROM y GROUP BY region
"""
