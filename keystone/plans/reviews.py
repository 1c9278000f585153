"""Product-review jobs: filtered category ratings, unfiltered category means, keyed merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, NumericType, StringType, StructField, StructType

from keystone.operators.relational import dense_index, top_k
from keystone.operators.trees import text_split_gains
from keystone.session import cut_lineage, state_path
from keystone.sources.delimited import read_tsv, write_delimited
from keystone.sources.keyed_table import merge_changes, read_keyed_table
from keystone.sources.tables import read_table, table_path

_S, _I = StringType(), IntegerType()
REVIEW_SCHEMA = StructType(
    [
        StructField(name, typ)
        for name, typ in [
            ("marketplace", _S), ("customer_id", _S), ("review_id", _S), ("product_id", _S),
            ("product_parent", _S), ("product_title", _S), ("product_category", _S),
            ("star_rating", _I), ("helpful_votes", _I), ("total_votes", _I), ("vine", _S),
            ("verified_purchase", _S), ("review_headline", _S), ("review_body", _S), ("review_date", _S),
        ]
    ]
)

FACETS = [
    "marketplace", "customer_id", "product_id", "product_category", "star_rating", "vine", "verified_purchase", "review_date",
]
MIN_BODY_CHARS = 100
MIN_TOTAL_VOTES = 30


def passing_reviews(reviews: DataFrame, min_chars: int = MIN_BODY_CHARS, min_votes: int = MIN_TOTAL_VOTES) -> DataFrame:
    """Long (code points), well-voted, verified (exactly 'Y') reviews; NULLs fail."""
    return reviews.where(
        (F.char_length("review_body") >= min_chars)
        & (F.col("total_votes") >= min_votes)
        & (F.col("verified_purchase") == F.lit("Y"))
    )


def category_ratings(reviews: DataFrame) -> DataFrame:
    """Per category as stored: ratings counted and averaged over non-NULL star ratings."""
    return (
        reviews.groupBy("product_category")
        .agg(F.count("star_rating").alias("num_ratings"), F.avg("star_rating").alias("avg_rating"))
        .where(F.col("num_ratings") > 0)
    )


def top_rated_categories(reviews: DataFrame, k: int = 15) -> DataFrame:
    ratings = category_ratings(passing_reviews(reviews)).select("product_category", "avg_rating")
    return top_k(ratings, [F.desc("avg_rating"), F.asc("product_category")], k)


def facets(reviews: DataFrame, columns: Sequence[str] = FACETS) -> DataFrame:
    """Distinct values of each column with their rows, in menu order: numbers by value, text by code point, NULL last.

    Values are counted before they are put in order, and the order is a range
    sort over all tasks, so ids with very many values are fine.
    """
    values = reviews.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot([], list(columns), "facet", "value")
    counts = values.groupBy("facet", "value").agg(F.count(F.lit(1)).alias("num_rows"))
    numeric = [c for c in columns if isinstance(reviews.schema[c].dataType, NumericType)]
    number = F.when(F.col("facet").isin(numeric), F.col("value").try_cast("double"))
    ordered = counts.withColumns({"missing": F.col("value").isNull(), "number": number})
    return dense_index(ordered, ["missing", "number", "value"], "position", ["facet"]).select("facet", "position", "value", "num_rows")


def verified_split_gains(reviews: DataFrame) -> DataFrame:
    """How well text attributes and their single values tell verified reviews from the rest."""
    labelled = reviews.withColumn("verified", F.col("verified_purchase").eqNullSafe("Y").cast("int"))
    return text_split_gains(labelled, ["marketplace", "product_category", "product_id", "vine"], "verified")


def category_mean_ratings(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("num_reviews"),
        F.count("star_rating").alias("num_ratings"),
        F.avg("star_rating").alias("avg_rating"),
    )


def review_category_ratings_job(spark: SparkSession, tsv_path: str, out_path: str) -> DataFrame:
    """The whole review job: read delivered TSV files, filter, average, write the top 15 as TSV."""
    top = cut_lineage(top_rated_categories(read_tsv(spark, tsv_path, REVIEW_SCHEMA)))
    write_delimited(top, out_path, sep="\t", header=False, single_file=True)
    return top


def review_order():
    """Merge order: latest review_date (text, NULL oldest), then greatest review_body.

    The remaining columns, in declared order, settle any further tie so that a
    rerun always keeps the same row.
    """
    rest = [c for c in REVIEW_SCHEMA.fieldNames() if c not in ("review_date", "review_body")]
    return F.struct(F.col("review_date"), F.col("review_body"), *[F.col(c) for c in rest])


def merge_reviews(spark: SparkSession, delivered: DataFrame, table: str) -> DataFrame:
    """Merge delivered rows into the review table at ``table``, keyed by review_id.

    Per review_id the row with the latest review_date wins (text order, NULL
    oldest), then the greatest review_body; exact repeats collapse.  Merging
    the same rows again leaves the table as it is.
    """
    merge_changes(delivered.select(*REVIEW_SCHEMA.fieldNames()), table, ["review_id"], review_order())
    return read_keyed_table(spark, table, REVIEW_SCHEMA, ["review_id"], review_order())


def run_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    return facets(read_table(spark, data_dir, "reviews", REVIEW_SCHEMA))


def run_verified_split_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    return verified_split_gains(read_table(spark, data_dir, "reviews", REVIEW_SCHEMA))


def run_category_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_mean_ratings(read_table(spark, data_dir, "reviews", REVIEW_SCHEMA))


def run_top_rated_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rated_categories(read_table(spark, data_dir, "reviews", REVIEW_SCHEMA))


def run_reviews_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    source = table_path(data_dir, "reviews")
    return merge_reviews(spark, read_table(spark, data_dir, "reviews", REVIEW_SCHEMA), state_path(spark, "reviews_upsert", source))


# Reference SQL (DuckDB) over a view named reviews.

PASSING_SQL = """(SELECT * FROM reviews WHERE length(review_body) >= 100 AND total_votes >= 30 AND verified_purchase = 'Y')"""

REVIEW_CATEGORY_RATINGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, product_category) AS INTEGER) AS rank, product_category, avg_rating
FROM (SELECT product_category, avg(star_rating) AS avg_rating FROM {PASSING_SQL}
      GROUP BY product_category HAVING count(star_rating) > 0)
ORDER BY rank LIMIT 15
"""

CATEGORY_MEAN_RATINGS_SQL = """
SELECT product_category, count(*) AS num_reviews, count(star_rating) AS num_ratings, avg(star_rating) AS avg_rating
FROM reviews GROUP BY product_category
"""

REVIEW_CATEGORY_RATINGS_STREAM_SQL = f"""
SELECT product_category, count(star_rating) AS num_ratings, avg(star_rating) AS avg_rating
FROM {PASSING_SQL} GROUP BY product_category HAVING count(star_rating) > 0
"""

REVIEWS_UPSERT_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY review_date DESC NULLS LAST, review_body DESC NULLS LAST,
    {", ".join(c + " DESC NULLS LAST" for c in REVIEW_SCHEMA.fieldNames() if c not in ("review_date", "review_body"))}) AS rn
  FROM reviews
) WHERE rn = 1
"""

FACETS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS facet, row_number() OVER (ORDER BY {c} NULLS LAST) - 1 AS position, CAST({c} AS VARCHAR) AS value, count(*) AS num_rows
FROM reviews GROUP BY {c}"""
    for c in FACETS
)

_ENTROPY_SQL = "CASE WHEN {n0} <= 0 OR {n0} >= {n} THEN 0 ELSE -({n0} / {n}) * log2({n0} / {n}) - (1 - {n0} / {n}) * log2(1 - {n0} / {n}) END"

VERIFIED_SPLIT_GAINS_SQL = f"""
WITH v AS (
  SELECT *, coalesce(verified_purchase, '') <> 'Y' AS z FROM reviews
), c AS ({" UNION ALL ".join(
    f"SELECT '{a}' AS attribute, {a} AS value, CAST(count(*) AS DOUBLE) AS n, CAST(sum(z::INT) AS DOUBLE) AS n0 FROM v GROUP BY {a}"
    for a in ("marketplace", "product_category", "product_id", "vine")
)}), g AS (
  SELECT *, sum(n) OVER w AS t, sum(n0) OVER w AS t0, sum(n * {_ENTROPY_SQL.format(n0="n0", n="n")}) OVER w AS h
  FROM c WINDOW w AS (PARTITION BY attribute)
), e AS (SELECT *, t - n AS r, t0 - n0 AS r0, {_ENTROPY_SQL.format(n0="t0", n="t")} AS parent FROM g)
SELECT attribute, value, CAST(n AS BIGINT) AS num_rows,
  round(parent - n / t * {_ENTROPY_SQL.format(n0="n0", n="n")} - r / t * {_ENTROPY_SQL.format(n0="r0", n="r")}, 9) AS value_gain,
  round(parent - h / t, 9) AS attribute_gain
FROM e
"""
