"""Q&A activity jobs: who answers whose questions, and when.

An interaction row says ``answerer`` answered a question of ``questioner`` at
``ts`` (epoch seconds).  Every job starts from the clean rows: both ids present
and different (self-answers dropped); exact repeats count each time.

All counts are single aggregations with map-side partial aggregation, so a hot
user holding a large share of the rows is pre-counted in every task before the
shuffle; top-k results plan as ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keystone.functions.calendar import epoch_of, utc_date, with_calendar
from keystone.operators.relational import top_k
from keystone.sources.delimited import read_csv
from keystone.sources.tables import read_table

INTERACTION_SCHEMA = StructType(
    [
        StructField("answerer", LongType()),
        StructField("questioner", LongType()),
        StructField("ts", LongType()),
    ]
)


def load_interactions(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read interactions with the declared three-column schema.

    ``fmt='csv'`` reads header-less comma-separated files in which the literal
    token ``null`` stands for a missing value.
    """
    if fmt == "csv":
        return read_csv(spark, path, INTERACTION_SCHEMA, header=False, null_value="null")
    return spark.read.schema(INTERACTION_SCHEMA).parquet(path)


def clean_interactions(df: DataFrame) -> DataFrame:
    """Rows with both ids present and different; repeats are kept."""
    return df.where(F.col("answerer").isNotNull() & F.col("questioner").isNotNull() & (F.col("answerer") != F.col("questioner")))


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_interactions(read_table(spark, data_dir, "interactions", INTERACTION_SCHEMA))


def interactions_clean(df: DataFrame) -> DataFrame:
    return with_calendar(clean_interactions(df), "ts").select(
        "answerer", "questioner", "ts", "event_time", "event_date", "year", "month"
    )


def top_answerers(clean: DataFrame, k: int = 3) -> DataFrame:
    counts = clean.groupBy("answerer").agg(F.count(F.lit(1)).alias("questions_answered"))
    return top_k(counts, [F.desc("questions_answered"), F.asc("answerer")], k)


def top_questioners(clean: DataFrame, k: int = 3) -> DataFrame:
    counts = clean.groupBy("questioner").agg(F.count(F.lit(1)).alias("questions_asked"))
    return top_k(counts, [F.desc("questions_asked"), F.asc("questioner")], k)


def top_pairs(clean: DataFrame, k: int = 5) -> DataFrame:
    counts = clean.groupBy("answerer", "questioner").agg(F.count(F.lit(1)).alias("num_interactions"))
    return top_k(counts, [F.desc("num_interactions"), F.asc("answerer"), F.asc("questioner")], k)


def monthly_counts(clean: DataFrame, year: int = 2010, first: int = 9, last: int = 12) -> DataFrame:
    """Interactions per month of one year, months ``first``..``last`` inclusive.

    The range is a half-open predicate on the raw epoch column, so Parquet
    row-group statistics can skip data outside it.
    """
    lo = epoch_of(year, first)
    hi = epoch_of(year + 1, 1) if last == 12 else epoch_of(year, last + 1)
    in_range = clean.where((F.col("ts") >= lo) & (F.col("ts") < hi))
    return (
        in_range.groupBy(F.month(utc_date(F.col("ts"))).alias("month"))
        .agg(F.count(F.lit(1)).alias("total_interactions"))
    )


def user_activity(clean: DataFrame) -> DataFrame:
    """Per user: clean rows as answerer plus clean rows as questioner, from one scan."""
    users = clean.select(F.explode(F.array("answerer", "questioner")).alias("user_id"))
    return users.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_activity"))


def top_activity(clean: DataFrame, k: int = 3) -> DataFrame:
    return top_k(user_activity(clean), [F.desc("total_activity"), F.asc("user_id")], k)


def distinct_users_monthly_approx(clean: DataFrame, rsd: float = 0.01, exact_below: int = 2000) -> DataFrame:
    """Approximate distinct active users per (year, month), exact for small months.

    A HyperLogLog++ sketch per month (``approx_count_distinct``) keeps the state
    per month fixed in size however many rows a month holds.  Months whose
    estimate is under ``exact_below`` are recounted exactly, which is cheap for
    them and makes every month with fewer than 1,000 users exact.
    """
    dated = clean.where(F.col("ts").isNotNull()).select(
        F.year(utc_date(F.col("ts"))).alias("year"),
        F.month(utc_date(F.col("ts"))).alias("month"),
        F.explode(F.array("answerer", "questioner")).alias("user_id"),
    )
    approx = dated.groupBy("year", "month").agg(F.approx_count_distinct("user_id", rsd).alias("estimate"))
    small = approx.where(F.col("estimate") < exact_below).select("year", "month")
    exact = (
        dated.join(small, ["year", "month"], "left_semi")
        .groupBy("year", "month")
        .agg(F.count_distinct("user_id").alias("exact"))
    )
    return (
        approx.join(exact, ["year", "month"], "left")
        .select("year", "month", F.coalesce(F.col("exact"), F.col("estimate")).cast("long").alias("approx_users"))
    )


def activity_report(clean: DataFrame) -> DataFrame:
    """The whole notebook job as one long table: section, rank, ids and value.

    Each section is its own aggregate over the shared clean scan; the union is
    a handful of rows.
    """
    def shape(df: DataFrame, section: str, a: str, b: str | None, value: str, rank: str | None = "rank") -> DataFrame:
        return df.select(
            F.lit(section).alias("section"),
            (F.col(rank) if rank else F.lit(None)).cast("int").alias("rank"),
            F.col(a).cast("long").alias("key"),
            (F.col(b) if b else F.lit(None)).cast("long").alias("other_key"),
            F.col(value).cast("long").alias("value"),
        )

    return (
        shape(top_answerers(clean), "top_answerers", "answerer", None, "questions_answered")
        .unionByName(shape(top_questioners(clean), "top_questioners", "questioner", None, "questions_asked"))
        .unionByName(shape(top_pairs(clean), "top_pairs", "answerer", "questioner", "num_interactions"))
        .unionByName(shape(monthly_counts(clean), "monthly_counts_2010", "month", None, "total_interactions", None))
        .unionByName(shape(top_activity(clean), "top_activity", "user_id", None, "total_activity"))
    )


# Entry points: (spark, data_dir) -> DataFrame


def monthly_retention(clean: DataFrame) -> DataFrame:
    """Users by their first active month, and how many of them are active in each later month.

    A user's rows shrink to one a month before users are regrouped, so the most
    active user weighs as little as any other.
    """
    month = F.trunc(utc_date(F.col("ts")), "month").alias("month")
    active = clean.where("ts is not null").select(F.explode(F.array("answerer", "questioner")).alias("user"), month).distinct()
    cohort = F.min("month").over(Window.partitionBy("user")).alias("cohort_month")
    counts = active.select(cohort, "month").groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_users"))
    later = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    size = F.first("active_users").over(Window.partitionBy("cohort_month").orderBy("month"))
    return counts.select("cohort_month", later.alias("months_later"), size.alias("cohort_size"), "active_users").withColumn(
        "retention", F.col("active_users") / F.col("cohort_size")
    )


def run_monthly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_retention(_clean(spark, data_dir))


def run_interactions_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return interactions_clean(read_table(spark, data_dir, "interactions", INTERACTION_SCHEMA))


def run_top_answerers(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_answerers(_clean(spark, data_dir))


def run_top_questioners(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_questioners(_clean(spark, data_dir))


def run_top_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_pairs(_clean(spark, data_dir))


def run_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_counts(_clean(spark, data_dir))


def run_top_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_activity(_clean(spark, data_dir))


def run_distinct_users_monthly_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_users_monthly_approx(_clean(spark, data_dir))


def run_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_report(_clean(spark, data_dir))


# Reference SQL (DuckDB) over a view named ``interactions``.

CLEAN_INTERACTIONS_SQL = (
    "(SELECT * FROM interactions WHERE answerer IS NOT NULL AND questioner IS NOT NULL AND answerer <> questioner)"
)

INTERACTIONS_CLEAN_SQL = f"""
SELECT answerer, questioner, ts, to_timestamp(ts) AS event_time,
       CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS event_date,
       CAST(year(to_timestamp(ts) AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(to_timestamp(ts) AT TIME ZONE 'UTC') AS INTEGER) AS month
FROM {CLEAN_INTERACTIONS_SQL}
"""

TOP_ANSWERERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, answerer) AS INTEGER) AS rank, answerer, n AS questions_answered
FROM (SELECT answerer, count(*) AS n FROM {CLEAN_INTERACTIONS_SQL} GROUP BY answerer)
ORDER BY rank LIMIT 3
"""

TOP_QUESTIONERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, questioner) AS INTEGER) AS rank, questioner, n AS questions_asked
FROM (SELECT questioner, count(*) AS n FROM {CLEAN_INTERACTIONS_SQL} GROUP BY questioner)
ORDER BY rank LIMIT 3
"""

TOP_PAIRS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, answerer, questioner) AS INTEGER) AS rank,
       answerer, questioner, n AS num_interactions
FROM (SELECT answerer, questioner, count(*) AS n FROM {CLEAN_INTERACTIONS_SQL} GROUP BY answerer, questioner)
ORDER BY rank LIMIT 5
"""

MONTHLY_COUNTS_SQL = f"""
SELECT CAST(month(to_timestamp(ts) AT TIME ZONE 'UTC') AS INTEGER) AS month, count(*) AS total_interactions
FROM {CLEAN_INTERACTIONS_SQL}
WHERE ts >= 1283299200 AND ts < 1293840000
GROUP BY 1
"""

TOP_ACTIVITY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_id) AS INTEGER) AS rank, user_id, n AS total_activity
FROM (
  SELECT user_id, count(*) AS n FROM (
    SELECT answerer AS user_id FROM {CLEAN_INTERACTIONS_SQL}
    UNION ALL SELECT questioner FROM {CLEAN_INTERACTIONS_SQL}
  ) GROUP BY user_id
)
ORDER BY rank LIMIT 3
"""

MONTHLY_COUNTS_ALL_MONTHS_SQL = f"""
SELECT CAST(year(to_timestamp(ts) AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(to_timestamp(ts) AT TIME ZONE 'UTC') AS INTEGER) AS month,
       count(*) AS total_interactions
FROM {CLEAN_INTERACTIONS_SQL} WHERE ts IS NOT NULL GROUP BY 1, 2
"""

USER_ACTIVITY_SQL = f"""
SELECT user_id, count(*) AS total_activity FROM (
  SELECT answerer AS user_id FROM {CLEAN_INTERACTIONS_SQL}
  UNION ALL SELECT questioner FROM {CLEAN_INTERACTIONS_SQL}
) GROUP BY user_id
"""

MONTHLY_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT u AS user, CAST(date_trunc('month', make_timestamp(ts * 1000000)) AS DATE) AS month
  FROM (SELECT unnest([answerer, questioner]) AS u, ts FROM interactions WHERE answerer <> questioner AND ts IS NOT NULL)
), c AS (SELECT user, month, min(month) OVER (PARTITION BY user) AS cohort_month FROM a),
n AS (SELECT cohort_month, count(DISTINCT user) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later, cohort_size,
       count(*) AS active_users, count(*) / cohort_size AS retention
FROM c JOIN n USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""
