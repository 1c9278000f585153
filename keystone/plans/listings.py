"""Listing cleanup: merge brand spelling variants, fill missing brands, parse prices, flag offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.functions.cleaning import flag_above, flag_keywords, is_blank, parse_plain_decimal
from keystone.operators.textsearch import canonical_spellings, fingerprint_clusters
from keystone.sources.tables import read_table

OFFER_WORDS = ["offer", "discount", "sale"]
HIGH_PRICE = 100.0
MISSING_BRAND = "Unbranded"


def listing_cleanup(listings: DataFrame) -> DataFrame:
    """One row per listing (repeats kept) with cleaned brand, parsed price and flags.

    The spelling-to-canonical map has one row per distinct brand spelling; the
    planner broadcasts it when its measured size allows, otherwise it is a
    shuffle join that adaptive execution splits if one brand is hot.
    """
    canon = canonical_spellings(listings, "brand")
    joined = listings.join(canon, listings["brand"] == canon["spelling"], "left")
    price = parse_plain_decimal(F.col("price"))
    return joined.select(
        "listing_id",
        F.when(is_blank(F.col("brand")), F.lit(MISSING_BRAND)).otherwise(F.col("canonical")).alias("brand_clean"),
        price.alias("price_value"),
        flag_above(price, HIGH_PRICE).alias("high_price"),
        flag_keywords(F.col("description"), OFFER_WORDS).alias("has_offer"),
    )


def run_listing_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    return listing_cleanup(read_table(spark, data_dir, "listings"))


def run_brand_fingerprint_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return fingerprint_clusters(read_table(spark, data_dir, "listings"), "brand")


# Reference SQL (DuckDB) over a view named listings.

FINGERPRINT_SQL = r"""(
  WITH c AS (
    SELECT brand, regexp_replace(strip_accents(lower(brand)), '[^\p{L}\p{N}]', '', 'g') AS cleaned
    FROM listings WHERE brand IS NOT NULL AND NOT regexp_full_match(brand, '\s*')
  )
  SELECT brand, CASE WHEN length(cleaned) < 2 THEN cleaned ELSE
    array_to_string(list_sort(list_distinct([substring(cleaned, i, 2) FOR i IN range(1, length(cleaned))])), '') END AS fingerprint
  FROM c
)"""

GROUPS_SQL = f"""(
  WITH s AS (SELECT brand AS spelling, fingerprint, count(*) AS n FROM {FINGERPRINT_SQL} GROUP BY brand, fingerprint)
  SELECT fingerprint, arg_min(spelling, (-n, spelling)) AS canonical, list_sort(list(spelling)) AS spellings,
         CAST(sum(n) AS BIGINT) AS num_rows, count(*) AS num_spellings
  FROM s GROUP BY fingerprint
)"""

BRAND_FINGERPRINT_CLUSTERS_SQL = f"SELECT fingerprint, canonical, spellings, num_rows FROM {GROUPS_SQL} WHERE num_spellings >= 2"

LISTING_CLEANUP_SQL = f"""
WITH m AS (SELECT DISTINCT f.brand, g.canonical FROM {FINGERPRINT_SQL} f JOIN {GROUPS_SQL} g USING (fingerprint)),
     p AS (SELECT *, CASE WHEN regexp_full_match(trim(price), '-?[0-9]+(\\.[0-9]+)?') THEN CAST(trim(price) AS DOUBLE) END AS pv
           FROM listings)
SELECT p.listing_id,
  CASE WHEN p.brand IS NULL OR regexp_full_match(p.brand, '\\s*') THEN 'Unbranded' ELSE m.canonical END AS brand_clean,
  p.pv AS price_value,
  CASE WHEN p.pv IS NULL THEN NULL WHEN p.pv > 100 THEN 1 ELSE 0 END AS high_price,
  CASE WHEN p.description IS NULL THEN NULL
       WHEN contains(p.description, 'offer') OR contains(p.description, 'discount') OR contains(p.description, 'sale') THEN 1
       ELSE 0 END AS has_offer
FROM p LEFT JOIN m ON p.brand = m.brand
"""
