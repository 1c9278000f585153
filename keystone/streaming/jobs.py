"""Streaming jobs: running Q&A counts, review ratings and the current inventory page per set.

Each job reads its table's files as a stream, keeps its running aggregate in
Spark's state store (no watermark: a late row still counts in its own month),
and merges every micro-batch into a keyed table.  The entry points
return the table after the whole input has been consumed; running them again
resumes from the saved progress and returns the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.functions.calendar import utc_date
from keystone.plans.qa import INTERACTION_SCHEMA, clean_interactions
from keystone.plans.reviews import REVIEW_SCHEMA, passing_reviews
from keystone.session import state_path
from keystone.sources.pages import INVENTORY_PAGE_SCHEMA, page_summary
from keystone.sources.tables import table_path
from keystone.streaming.sink import file_stream, merge_stream


def monthly_counts_stream(spark: SparkSession, source: str) -> DataFrame:
    """Running clean interactions per (year, month) of ts in UTC; NULL ts is left out."""
    state = state_path(spark, "qa_monthly_counts_stream", source)
    rows = clean_interactions(file_stream(spark, source, INTERACTION_SCHEMA)).where(F.col("ts").isNotNull())
    date = utc_date(F.col("ts"))
    counts = rows.groupBy(F.year(date).alias("year"), F.month(date).alias("month")).agg(
        F.count(F.lit(1)).alias("total_interactions")
    )
    return merge_stream(counts, state, ["year", "month"]).select("year", "month", "total_interactions")


def user_activity_stream(spark: SparkSession, source: str) -> DataFrame:
    """Running activity per user: clean rows as answerer plus clean rows as questioner."""
    state = state_path(spark, "qa_user_activity_stream", source)
    rows = clean_interactions(file_stream(spark, source, INTERACTION_SCHEMA))
    users = rows.select(F.explode(F.array("answerer", "questioner")).alias("user_id"))
    totals = users.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_activity"))
    return merge_stream(totals, state, ["user_id"]).select("user_id", "total_activity")


def review_ratings_stream(spark: SparkSession, source: str) -> DataFrame:
    """Running count and mean of star ratings of passing reviews per category."""
    state = state_path(spark, "review_category_ratings_stream", source)
    rows = passing_reviews(file_stream(spark, source, REVIEW_SCHEMA)).where(F.col("star_rating").isNotNull())
    agg = rows.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("num_ratings"), F.sum("star_rating").cast("long").alias("rating_sum")
    )
    sums = merge_stream(agg, state, ["product_category"])
    return sums.select("product_category", "num_ratings", (F.col("rating_sum") / F.col("num_ratings")).alias("avg_rating"))


def inventory_pages_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Keep each set's newest landed page; an older page arriving later never replaces it."""
    state = state_path(spark, "inventory_pages_upsert", source)
    pages = file_stream(spark, source, INVENTORY_PAGE_SCHEMA)
    return page_summary(merge_stream(pages, state, ["set_num"], order=["fetched_at"], output_mode="append"))


def run_monthly_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_counts_stream(spark, table_path(data_dir, "interactions"))


def run_user_activity_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_activity_stream(spark, table_path(data_dir, "interactions"))


def run_review_ratings_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_ratings_stream(spark, table_path(data_dir, "reviews"))


def run_inventory_pages_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory_pages_upsert(spark, table_path(data_dir, "set_inventories"))
