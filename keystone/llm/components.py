"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keystone.session import write_through


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each node of ``a, b``: ``node, component``.

    Each pass points a node's larger neighbours, then its smaller ones, at the
    smallest of them.  The number of passes grows with the logarithm of the
    longest chain.  Neighbourhoods are only ever reduced to a minimum, so a node
    with many edges needs no memory of its own.
    """
    edges = write_through(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = write_through(large.where("a != b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges = write_through(small.where("a != b").distinct())
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
