"""Positional token index, prefix and proximity search, and fingerprint clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystone.functions.text import fingerprint, tokens


def build_postings(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per token occurrence: ``(id, pos, token)``, positions from 0.

    A map-only pass; written out sorted by token, the table serves lookups by
    token range the way an inverted index does.
    """
    return df.select(F.col(id_col), F.posexplode(tokens(F.col(text_col))).alias("pos", "token")).select(
        id_col, F.col("pos").cast("int"), "token"
    )


def prefix_matches(postings: DataFrame, id_col: str, prefix: str) -> DataFrame:
    """Distinct ids having a token that starts with ``prefix`` (matched lower-case)."""
    return postings.where(F.col("token").startswith(prefix.lower())).select(id_col).distinct()


def near_matches(postings: DataFrame, id_col: str, a: str, b: str, gap: int = 5) -> DataFrame:
    """Distinct ids with tokens ``a`` and ``b`` at most ``gap`` tokens apart, either order.

    Only the two terms' postings meet in the join, keyed by id.
    """
    pa = postings.where(F.col("token") == a.lower()).select(F.col(id_col), F.col("pos").alias("pa"))
    pb = postings.where(F.col("token") == b.lower()).select(F.col(id_col), F.col("pos").alias("pb"))
    d = F.abs(F.col("pa") - F.col("pb"))
    return pa.join(pb, id_col).where((d >= 1) & (d <= gap + 1)).select(id_col).distinct()


def spelling_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per non-blank spelling with its fingerprint."""
    present = df.where(F.col(col).isNotNull() & ~F.col(col).rlike(r"^\s*$"))
    counts = present.groupBy(F.col(col).alias("spelling")).agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("fingerprint", fingerprint(F.col("spelling")))


def fingerprint_groups(df: DataFrame, col: str) -> DataFrame:
    """Per fingerprint: canonical spelling (most rows, ties to the smallest), spellings, rows.

    The input is first reduced to one row per distinct spelling, so grouping by
    fingerprint handles only distinct spellings however many rows hold them.
    """
    counts = spelling_counts(df, col)
    return counts.groupBy("fingerprint").agg(
        F.min_by("spelling", F.struct(-F.col("n"), F.col("spelling"))).alias("canonical"),
        F.array_sort(F.collect_list("spelling")).alias("spellings"),
        F.sum("n").alias("num_rows"),
        F.count(F.lit(1)).alias("num_spellings"),
    )


def fingerprint_clusters(df: DataFrame, col: str) -> DataFrame:
    """Fingerprints shared by at least two distinct spellings."""
    return fingerprint_groups(df, col).where(F.col("num_spellings") >= 2).select(
        "fingerprint", "canonical", "spellings", "num_rows"
    )


def canonical_spellings(df: DataFrame, col: str) -> DataFrame:
    """``(spelling, canonical)`` for every non-blank spelling."""
    counts = spelling_counts(df, col)
    groups = fingerprint_groups(df, col).select("fingerprint", "canonical")
    return counts.join(groups, "fingerprint").select("spelling", "canonical")
