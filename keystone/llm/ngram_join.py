"""Near-duplicate documents: an exact Jaccard join on word shingles.

Documents with equal shingle sets become one class and only its representative
goes on.  Representatives meet where a thin slice of their sets agrees: shingles
are dealt into slices of two to four by their hash, and the first 32 slices are
keys.  Two sets with a similarity of 0.8 or more agree in about half of them, so
the chance of missing such a pair is below one in a million.  Small sets use
prefixes of their sorted shingles instead, which can't miss.

Documents that meet form groups around the smallest id that shares a key with
them.  In every group a blocked product of the sparse document-by-shingle matrix
with itself counts all overlaps; pairs below the size-derived bound are dropped
and only a spanning forest of the links leaves the task.  A large group is cut
into blocks of documents and every two blocks are multiplied in a task of their
own.

Null and empty texts, and those of white space alone, have no shingles and link
with nothing.  Ids must be unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.llm.batches import limit_batches, slices
from keystone.llm.bitmaps import keep_likely
from keystone.llm.components import connected_components
from keystone.llm.shingles import mix, shingle_sets
from keystone.session import write_through
from keystone.sources.tables import read_table

#: Keys of a large set, and the set size from which slices replace prefixes.
SLICES, SMALL_SET = 32, 50
#: Documents that one task multiplies with as many others.
BLOCK_DOCS = 500


def slice_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted set; two sets that are ``percent`` alike share at least one."""
    n, keys = len(shingles), []
    if n <= SMALL_SET:
        keys.append(shingles[: n - -(-percent * n // 100) + 1])
    if n >= SMALL_SET * percent // 100:
        # The larger set of a linked pair may be on the next level, which deals out its shingles twice as thin.
        for level in {int(np.log2(n)), int(np.log2(n * 100 / percent))}:
            count = 2**level // 2
            place = (shingles >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
            ends = np.searchsorted(place, np.arange(min(count, SLICES) + 1))
            sums = np.append(np.uint64(0), np.cumsum(mix(shingles[: ends[-1]])))
            full = ends[1:] > ends[:-1]
            keys.append(mix((sums[ends[1:]] - sums[ends[:-1]])[full] + np.uint64(level)))
    return np.concatenate(keys) if n else shingles


def overlap_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share: the product of the incidence matrix with its transpose."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, columns, frequency = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    counts = np.diag(sizes).astype(np.float32)
    order = np.argsort(columns, kind="stable")
    rows, columns, frequency = rows[order], columns[order], frequency[columns[order]]
    # Frequent shingles: dense blocks of columns.  Rare ones: their few pairs, by distance within the column.
    dense = frequency >= 16
    _, column = np.unique(columns[dense], return_inverse=True)
    for first in range(0, int(column.max(initial=-1)) + 1, 4096):
        part = (column >= first) & (column < first + 4096)
        block = np.zeros((len(sets), 4096), np.float32)
        block[rows[dense][part], column[part] - first] = 1
        counts += block @ block.T * (1 - np.eye(len(sets), dtype=np.float32))
    rows, columns = rows[~dense], columns[~dense]
    for step in range(1, 16):
        same = np.flatnonzero(columns[step:] == columns[:-step])
        pairs = np.bincount(rows[same] * len(sets) + rows[same + step], minlength=len(sets) ** 2)
        pairs = pairs.reshape(len(sets), -1)
        counts += pairs + pairs.T
    return counts


def link_forest(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``(id, smallest id linked with it by any chain)`` for the rows of one block; unlinked rows are left out."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    common = overlap_counts(sets).astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    label = np.argsort(np.argsort(ids))
    while True:
        new = np.where(linked, label, len(ids)).min(axis=1)
        if (new == label).all():
            break
        label = new
    root = np.sort(ids)[label]
    return ids[root != ids], root[root != ids]


def _class_keys(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, signature, keys`` of every document."""
    kinds = [pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64())]

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch["text"].to_pylist(), width)
            keys = [slice_keys(s, percent).view(np.int64) for s in sets]
            twice = [np.array([s.sum(), mix(s + np.uint64(1)).sum()], np.uint64).tobytes() for s in sets]
            columns = batch["doc_id"].to_pylist(), list(map(len, sets)), twice, keys
            names = ["doc_id", "n_shingles", "signature", "keys"]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(
        keyed, "doc_id long, n_shingles long, signature binary, keys array<long>"
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The component of each row of ``doc_id, text``: ``doc_id, n_shingles, component_id``.

    Two documents link if their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` hundredths.  A component is named after
    its smallest id.
    """
    limit_batches(docs.sparkSession)
    keyed = write_through(_class_keys(docs, width, percent))
    some = keyed.where("n_shingles > 0")
    classes = some.groupBy("signature", "n_shingles").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n"))
    copies = classes.where("n > 1").select("signature", "n_shingles", "class_id")
    of_class = write_through(
        some.select("doc_id", "signature", "n_shingles").join(copies, ["signature", "n_shingles"])
        .where("doc_id != class_id").select("doc_id", "class_id")
    )
    rows = some.join(of_class.select("doc_id"), "doc_id", "left_anti").select("doc_id", F.explode("keys").alias("key"))
    centres = rows.groupBy("key").agg(F.min("doc_id").alias("centre"), F.count("*").alias("n")).where("n > 1")
    members = write_through(rows.join(centres.drop("n"), "key").select("centre", "doc_id").distinct())
    links = _links_in_groups(members, docs, width, percent)
    components = connected_components(links.union(of_class))
    return keyed.select("doc_id", "n_shingles").join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _links_in_groups(members: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    sizes = members.groupBy("centre").agg(F.ceil(F.count("*") / BLOCK_DOCS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    pair = F.transform(blocks, lambda b: F.struct(F.least(b, own).alias("low"), F.greatest(b, own).alias("high")))
    group = F.transform(pair, lambda p: F.struct("centre", p["low"].alias("low"), p["high"].alias("high")))
    placed = members.join(sizes, "centre").groupBy("doc_id").agg(F.flatten(F.collect_list(group)).alias("groups"))

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([s.tobytes() for s in shingle_sets(texts.to_pylist(), width)], pa.binary())

    placed = write_through(placed)
    # Most documents meet no other; their texts needn't be shuffled.
    rows = (
        keep_likely(docs.select("doc_id", "text"), "doc_id", placed).join(placed, "doc_id")
        .select("doc_id", packed("text").alias("shingles"), "groups")
        .select("doc_id", "shingles", F.explode("groups").alias("g")).select("doc_id", "shingles", "g.*")
    )

    def multiply(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        a, b = link_forest(group["doc_id"].to_numpy(), sets, percent)
        return pd.DataFrame({"a": a, "b": b})

    return rows.groupBy("centre", "low", "high").applyInPandas(multiply, "a long, b long")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that are at least 80 percent alike in their five-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
