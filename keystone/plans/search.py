"""Piece-name search: a positional token index, prefix search and proximity search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.operators.textsearch import build_postings, near_matches, prefix_matches
from keystone.sources.tables import read_table


def piece_postings(pieces: DataFrame) -> DataFrame:
    return build_postings(pieces, "part_num", "name")


def run_piece_name_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return piece_postings(read_table(spark, data_dir, "pieces"))


def run_piece_prefix_search(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = prefix_matches(piece_postings(read_table(spark, data_dir, "pieces")), "part_num", "mini")
    return hits.agg(F.count(F.lit(1)).alias("num_pieces"))


def run_piece_near_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_matches(piece_postings(read_table(spark, data_dir, "pieces")), "part_num", "minifig", "with", 5)


# Reference SQL (DuckDB) over a view named pieces.

POSTINGS_SQL = r"""(
  SELECT part_num, CAST(pos - 1 AS INTEGER) AS pos, token FROM (
    SELECT part_num, unnest(toks) AS token, generate_subscripts(toks, 1) AS pos FROM (
      SELECT part_num,
        regexp_extract_all(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                           '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+') AS toks
      FROM pieces WHERE name IS NOT NULL
    )
  )
)"""

PIECE_NAME_POSTINGS_SQL = f"SELECT part_num, pos, token FROM {POSTINGS_SQL}"

PIECE_PREFIX_SEARCH_SQL = f"SELECT count(DISTINCT part_num) AS num_pieces FROM {POSTINGS_SQL} WHERE starts_with(token, 'mini')"

PIECE_NEAR_SEARCH_SQL = f"""
SELECT DISTINCT a.part_num FROM {POSTINGS_SQL} a JOIN {POSTINGS_SQL} b ON a.part_num = b.part_num
WHERE a.token = 'minifig' AND b.token = 'with' AND abs(a.pos - b.pos) BETWEEN 1 AND 6
"""
