"""Exact top-k search by inner product, pruned with segment statistics.

A vector cut into equal segments has a mean and a deviation in each.  By the
Cauchy-Schwarz inequality these give an upper bound of an inner product, which
is a lower bound of the distance.  The bounds are themselves inner products of
short vectors.  Candidates are compared coarse to fine (one segment, then four,
then sixteen) with the k-th best score found so far; only survivors get their
exact score.

Queries and candidates meet in packed blocks: every block of queries sees every
block of candidates, and a task keeps only k results for each query.

Rows whose id or vector is null, or whose vector is empty or has a null or
non-finite component, take no part.  Vectors of different lengths are never
compared.  Equal scores are ranked by the smaller id.  Scores are exact while
sums of products stay below 2^53.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keystone.sources.tables import read_table

SEGMENTS = (1, 4, 16)
#: Rows in a packed block: 2,048 vectors of 64 components take up to 1 MB.
BLOCK_ROWS = 2048
BLOCK = "dimension int, ids binary, vectors binary"
FOUND = "query_id long, vec_id long, score double"


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Scaled means and deviations of ``segments`` parts, so that products of rows bound those of ``vectors``."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    scale = [np.sqrt(p.shape[1]) for p in parts]
    means = [p.mean(axis=1) * s for p, s in zip(parts, scale)]
    deviations = [p.std(axis=1) * s for p, s in zip(parts, scale)]
    return np.stack(means + deviations, axis=1)


def _to_bytes(vectors: np.ndarray) -> bytes:
    """Components in four bytes each where that loses nothing, otherwise in eight."""
    with np.errstate(over="ignore"):
        short = vectors.astype(np.float32)
    return (short if np.array_equal(short, vectors) else vectors).tobytes()


def _from_bytes(data: bytes, rows: int, dimension: int) -> np.ndarray:
    return np.frombuffer(data, f"f{len(data) // (rows * dimension)}").reshape(rows, dimension).astype(np.float64)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["vector"].value_lengths().to_numpy()
        for size in np.unique(sizes):
            part = batch.filter(pa.array(sizes == size))
            for start in range(0, len(part), BLOCK_ROWS):
                rows = part.slice(start, BLOCK_ROWS)
                ids, vectors = rows["vec_id"].to_numpy(), rows["vector"].flatten().to_numpy()
                yield pa.record_batch(
                    [pa.array([int(size)], pa.int32()), pa.array([ids.tobytes()]), pa.array([_to_bytes(vectors)])],
                    ["dimension", "ids", "vectors"],
                )


class _Best:
    """The k best candidates so far for one block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.statistics = [segment_statistics(vectors, s) for s in SEGMENTS]
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, vectors: np.ndarray, statistics: list[np.ndarray]) -> None:
        worst = self.scores[:, -1]
        queries, rows = np.arange(len(self.ids)), np.arange(len(ids))
        alive = np.ones((len(queries), len(rows)), bool)
        if np.isfinite(worst).any():
            for ours, theirs in zip(self.statistics, statistics):
                bound = ours[queries] @ theirs[rows].T
                # Room for the rounding of the bound itself.
                alive = alive & (bound + 1e-9 * np.abs(bound) + 1e-6 >= worst[queries, None])
                some_query, some_row = alive.any(axis=1), alive.any(axis=0)
                queries, rows, alive = queries[some_query], rows[some_row], alive[some_query][:, some_row]
        if not len(queries) or not len(rows):
            return
        exact = self.vectors[queries] @ vectors[rows].T
        exact[~alive | (self.ids[queries, None] == ids[rows])] = -np.inf
        enough = exact >= worst[queries, None]
        for i in np.flatnonzero((enough & np.isfinite(exact)).any(axis=1)):
            new = np.flatnonzero(enough[i] & np.isfinite(exact[i]))
            scores = np.append(self.scores[queries[i]], exact[i, new])
            found = np.append(self.found[queries[i]], ids[rows[new]])
            order = np.lexsort((found, -scores))[: self.k]
            self.scores[queries[i]], self.found[queries[i]] = scores[order], found[order]


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """For each row of ``vec_id, vector`` that ``is_query`` marks, the ``k`` other rows with the highest products.

    Returns ``query_id, rank, vec_id, score``.
    """
    usable = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull()
        & (F.size("vector") > 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    )
    candidates = usable.mapInArrow(_pack, BLOCK).select("ids", "vectors", "dimension")
    total, asked = usable.agg(F.count(F.lit(1)), F.count(F.when(is_query, 1))).first()
    blocks = usable.where(is_query).repartition(1 + asked // BLOCK_ROWS).mapInArrow(_pack, BLOCK)
    blocks = blocks.toDF("query_dimension", "query_ids", "query_vectors")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, _Best] = {}
        last = None
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if (row["ids"], row["vectors"]) != last:
                    last = row["ids"], row["vectors"]
                    ids = np.frombuffer(row["ids"], np.int64)
                    rows = _from_bytes(row["vectors"], len(ids), row["dimension"])
                    statistics = [segment_statistics(rows, s) for s in SEGMENTS]
                key = row["query_ids"]
                if key not in best:
                    query_ids = np.frombuffer(key, np.int64)
                    of_query = _from_bytes(row["query_vectors"], len(query_ids), row["dimension"])
                    best[key] = _Best(query_ids, of_query, k)
                best[key].add(ids, rows, statistics)
        for b in best.values():
            real = np.isfinite(b.scores)
            columns = np.repeat(b.ids, real.sum(axis=1)), b.found[real], b.scores[real]
            yield pa.record_batch([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    # Whole blocks meet here, not rows: every candidate block meets all query blocks of its dimension.  As most tables
    # have one dimension, candidates are dealt into shares, and each share gets its own copy of the queries.  The copies
    # take about as much room as the candidates, unless that leaves too few shares to work on at once.
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = min(partitions, max(math.isqrt(partitions) + 1, total // max(asked, 1)))
    candidates = candidates.withColumn("share", F.pmod(F.xxhash64("ids"), F.lit(shares)))
    blocks = blocks.withColumn("query_share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    # Spark estimates the queries without their copies; a broadcast would take all of them through the driver.
    same = (F.col("dimension") == F.col("query_dimension")) & (F.col("share") == F.col("query_share"))
    met = candidates.join(blocks.hint("merge"), same)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        met.mapInArrow(search, FOUND)
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def run_nearest_vectors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` best partners of every 50th embedding, on components scaled by 256 and rounded down."""
    scaled = F.transform(
        F.col("embedding").cast("array<double>"), lambda x: F.when(F.abs(x) < float("inf"), F.floor(x * 256))
    )
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", scaled.alias("vector"))
    found = top_k(vectors, F.col("vec_id") % 50 == 0, k)
    return found.withColumn("score", F.col("score").cast("long"))
