"""Ranked lexical search of documents for the terms of query items.

Terms are runs of letters, digits and non-ASCII characters, with only A-Z
lower-cased.  A document scores, for each term of the item, the term's weight
(rarer terms weigh more) times a saturating function of how often it stands in
the document, less in long documents.  Everything but the weight is integer
arithmetic, so scores don't depend on the order of additions.

The index is partitioned by term: an owner holds the postings of terms that are
about equally rare, cut into blocks of documents, so that a frequent term never
meets in one task.  Bundles of items visit the owners one after the other, the
rarest terms first.  A bundle carries sparse accumulators, the scores so far, and
meets each owner's postings in a ``cogroup`` on the block.  After each owner the
``k`` best scores so far give a limit for every item; an accumulator that can't
reach it with all the terms to come is dropped, which changes no result.

Documents without text have no terms.  Rows without an id are left out.  Each row
of repeated document ids counts as a document; rows of repeated item ids make one
item with the terms of all.  Equal scores go by document id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keystone.llm.batches import limit_batches, slices
from keystone.llm.bitmaps import BITS, bitmap_of, contains
from keystone.llm.shingles import word_hashes
from keystone.session import write_through
from keystone.sources.tables import read_table

#: Terms belong to the first owner whose share of all documents they don't exceed.
OWNER_SHARES = (0.001, 0.02, 0.2, 1.0)
#: Query terms, with repeats in other items, that a bundle holds; the driver and every task keep one bundle.
BUNDLE_TERMS = 500_000
_separates = np.ones(256, bool)
_separates[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

INDEX = "block long, doc_ids array<long>, sizes array<int>, terms array<long>, ends array<int>, places array<int>, times array<int>"
SCORES = "block long, item int, places array<int>, scores array<long>"


def _terms(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term of the texts, and where each text's terms end."""
    raw = [(t or "").encode() for t in texts]
    joined = b"\n".join(raw)
    inside = np.append(False, ~_separates[np.frombuffer(joined, np.uint8)])
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    ends = np.searchsorted(starts, np.cumsum(np.array([len(r) + 1 for r in raw], np.int64)))
    return word_hashes(joined, _separates).view(np.int64), ends


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where the runs of equal rows begin."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    return pa.array([r.astype(kind.to_pandas_dtype()) for r in rows], pa.list_(kind))


def _item_terms(items: DataFrame) -> DataFrame:
    """How often each term stands in each item: ``item_id, term, repeats``."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            terms, ends = _terms(batch["text"].to_pylist())
            owner = np.searchsorted(ends, np.arange(len(terms)), "right")
            yield pa.record_batch([batch["item_id"].take(pa.array(owner)), pa.array(terms)], ["item_id", "term"])

    named = items.where("item_id is not null").select("item_id", "text")
    terms = named.mapInArrow(split, f"item_id {named.schema['item_id'].dataType.simpleString()}, term long")
    return terms.groupBy("item_id", "term").agg(F.count("*").alias("repeats"))


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings of ``docs`` (``doc_id, text``) for the hashes in ``terms``, a row for each block of documents.

    ``sizes`` counts all terms of a document, ``terms`` are in order, and ``ends``
    tells where the postings of each end: the document's place in the block and
    how often it holds the term.
    """
    slots = terms.select(F.col("term").bitwiseAND(2**BITS - 1).alias("slot")).distinct()
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap_of(slots))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(slices(batches)):
            hashes, ends = _terms(batch["text"].to_pylist())
            sizes = np.diff(ends, prepend=0)
            hit = np.flatnonzero(contains(wanted.value, hashes & (2**BITS - 1)))
            hit = hit[np.argsort(hashes[hit], kind="stable")]
            found, place = hashes[hit], np.searchsorted(ends, hit, "right")
            first = _runs(found, place)
            times = np.diff(first, append=len(found))
            found, place = found[first], place[first]
            starts = _runs(found)
            columns = [
                pa.array([(TaskContext.get().partitionId() << 32) + number]), _lists([batch["doc_id"].to_numpy()], pa.int64()),
                _lists([sizes], pa.int32()), _lists([found[starts]], pa.int64()),
                _lists([np.append(starts[1:], len(found))[: len(starts)]], pa.int32()),
                _lists([place], pa.int32()), _lists([times], pa.int32()),
            ]
            yield pa.record_batch(columns, [c.split()[0] for c in INDEX.split(", ")])

    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text").mapInArrow(index, INDEX)


def _saturation(times: np.ndarray, sizes: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What one unit of weight adds to the score of a document."""
    length = 25 + 75 * sizes.astype(np.int64) * n_docs // max(1, n_terms)
    return 1_000_000_000 * times.astype(np.int64) // (1000 * times + 8 * length)


def _term_statistics(index: DataFrame, n_docs: int, n_terms: int) -> DataFrame:
    """For each term the number of its documents and the most that a unit of weight adds: ``term, docs, most``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sizes, terms, ends, places, times = (batch[c][row].values.to_numpy() for c in ("sizes", "terms", "ends", "places", "times"))
                if len(terms):
                    starts = np.append(0, ends[:-1])
                    most = np.maximum.reduceat(_saturation(times, sizes[places], n_docs, n_terms), starts)
                    yield pa.record_batch([pa.array(terms), pa.array(np.diff(ends, prepend=0).astype(np.int64)), pa.array(most)], ["term", "docs", "most"])

    counts = index.drop("block", "doc_ids").mapInArrow(count, "term long, docs long, most long")
    return counts.groupBy("term").agg(F.sum("docs").alias("docs"), F.max("most").alias("most"))


class Bundle:
    """The query terms of some items, with the owner and the weight of each."""

    def __init__(self, rows: pa.Table, n_docs: int):
        named = rows["item_id"].combine_chunks().dictionary_encode()
        self.ids, self.item = named.dictionary, named.indices.to_numpy()
        self.term, docs, repeats = (rows[c].to_numpy() for c in ("term", "docs", "repeats"))
        weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for d in docs.tolist()]
        self.weight = np.array(weight, np.int64) * repeats
        self.owner = np.searchsorted(np.array(OWNER_SHARES[:-1]) * n_docs, docs)
        most = self.weight * rows["most"].to_numpy()
        #: By owner and item: the most that the owners after it can add.
        self.rest = np.array([np.bincount(self.item, most * (self.owner > o), len(self.ids)) for o in range(len(OWNER_SHARES))])


def _visit(scores: DataFrame | None, index: DataFrame, bundle: Bundle, owner: int, limits: np.ndarray, corpus: tuple[int, int]) -> DataFrame:
    """Let the bundle's accumulators meet the postings of one owner."""
    own = bundle.owner == owner
    item, term, weight = bundle.item[own], bundle.term[own], bundle.weight[own]
    held, needed = np.unique(term), limits - bundle.rest[owner]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sizes, terms, ends, places, times = (batch[c][row].values.to_numpy() for c in ("sizes", "terms", "ends", "places", "times"))
                mine = np.isin(terms, held)
                if mine.any():
                    counts = np.diff(ends, prepend=0)
                    chosen = np.repeat(mine, counts)
                    adds = _saturation(times[chosen], sizes[places[chosen]], *corpus)
                    columns = [terms[mine], np.cumsum(counts[mine]), places[chosen], adds]
                    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64()]
                    yield pa.record_batch([batch["block"][row : row + 1], *[_lists([c], k) for c, k in zip(columns, kinds)]], ["block", "terms", "ends", "places", "adds"])

    postings = index.select("block", "sizes", "terms", "ends", "places", "times").mapInArrow(
        send, "block long, terms array<long>, ends array<int>, places array<int>, adds array<long>"
    )

    def add(before: pa.Table, postings: pa.Table) -> pa.Table:
        block = (before if before.num_rows else postings)["block"][0].as_py()
        carried = {i: (p.values.to_numpy(), s.values.to_numpy()) for i, p, s in zip(before["item"].to_pylist(), before["places"], before["scores"])}
        visits: dict[int, list[int]] = {i: [] for i in carried}
        if postings.num_rows:
            terms, ends, places, adds = (postings[c][0].values.to_numpy() for c in ("terms", "ends", "places", "adds"))
            starts = np.append(0, ends[:-1])
            at = np.searchsorted(terms, term)
            found = np.flatnonzero(terms[np.minimum(at, len(terms) - 1)] == term)
            for q in found.tolist():
                visits.setdefault(int(item[q]), []).append(q)
        size = 1 + max([int(p.max()) for p, _ in carried.values()] + ([int(places.max())] if postings.num_rows else []))
        rows = []
        for i, queries in visits.items():
            total = np.zeros(size, np.int64)
            if i in carried:
                total[carried[i][0]] = carried[i][1]
            for q in queries:
                part = slice(starts[at[q]], ends[at[q]])
                total[places[part]] += weight[q] * adds[part]
            kept = np.flatnonzero((total > 0) & (total >= needed[i]))
            if len(kept):
                rows.append((i, kept, total[kept]))
        columns = [pa.array([block] * len(rows), pa.int64()), pa.array([r[0] for r in rows], pa.int32())]
        columns += [_lists([r[1] for r in rows], pa.int32()), _lists([r[2] for r in rows], pa.int64())]
        return pa.table(columns, ["block", "item", "places", "scores"])

    if scores is None:
        scores = index.sparkSession.createDataFrame([], SCORES)
    return write_through(scores.groupBy("block").cogroup(postings.groupBy("block")).applyInArrow(add, SCORES))


def _limits(scores: DataFrame, items: int, k: int) -> np.ndarray:
    """The ``k``-th best score so far of each item, 0 if it has fewer."""
    best = F.slice(F.sort_array("scores", asc=False), 1, k)
    ranked = scores.select("item", F.explode(best).alias("score")).withColumn(
        "rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score")))
    )
    limits = np.zeros(items)
    for item, score in ranked.where(F.col("rank") == k).select("item", "score").collect():
        limits[item] = score
    return limits


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents of ``doc_id, text`` for each item of ``item_id, text``.

    Returns ``item_id, rank`` (from 1), ``doc_id, score``.  Only documents with a
    score above 0 appear.
    """
    spark = docs.sparkSession
    limit_batches(spark)
    terms = write_through(_item_terms(items))
    index = write_through(build_index(docs, terms))
    size = index.select(F.explode("sizes").alias("size")).agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
    corpus = size[0], size[1] or 0
    weighed = write_through(terms.join(_term_statistics(index, *corpus), "term"))
    bundles = 1 + weighed.count() // BUNDLE_TERMS
    found = spark.createDataFrame([], f"item_id {dict(terms.dtypes)['item_id']}, doc_id long, score long")
    for number in range(bundles):
        part = weighed.where(F.pmod(F.xxhash64("item_id"), F.lit(bundles)) == number).toArrow()
        if not part.num_rows:
            continue
        bundle = Bundle(part, corpus[0])
        scores, limits = None, np.zeros(len(bundle.ids))
        for owner in range(len(OWNER_SHARES)):
            scores = _visit(scores, index, bundle, owner, limits, corpus)
            limits = _limits(scores, len(bundle.ids), k)
        names = spark.createDataFrame(pa.table([pa.array(np.arange(len(bundle.ids), dtype=np.int32)), bundle.ids], ["item", "item_id"]))
        doc_ids = F.transform("places", lambda p: F.get("doc_ids", p))
        pairs = scores.join(index.select("block", "doc_ids"), "block").select(
            "item", F.explode(F.arrays_zip(doc_ids.alias("doc_id"), "scores")).alias("hit")
        )
        found = found.union(pairs.join(F.broadcast(names), "item").select("item_id", "hit.doc_id", "hit.scores"))
    in_order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def run_ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for the text of each benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
