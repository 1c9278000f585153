"""Packing of tokenised documents into fixed-length training sequences.

A document is cut at every multiple of the sequence length, so only its last
piece is shorter than a sequence.  The pieces are packed by their lengths alone:
a histogram with at most one bin for each length goes to Spark's driver, where
shortest-pack-first turns it into packing patterns with counts.  Every piece
then finds its place by its rank among the pieces of its length.

The histogram, the patterns and the table of places depend on the sequence
length, not on the data, so their size is bounded.  Ranks come from the order in
a partition plus the counts of earlier partitions; no task sees all pieces of a
frequent length.

A null or empty text is one piece: the end-of-document id.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from keystone.llm.batches import limit_batches, slices
from keystone.llm.byte_bpe import merges_of, read_ranks
from keystone.session import write_through
from keystone.sources.tables import read_table

PIECE = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "partition", "rank")]
    + [("ids", pa.list_(pa.int32()))]
)


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int, end_id: int = 0, keep_ids: bool = True) -> DataFrame:
    """Tokenise ``doc_id, text`` and cut each document into pieces of at most ``capacity`` ids.

    ``end_id`` closes every document.  ``rank`` counts pieces of one length
    within their partition, so the result must be written before it is used
    twice.  Without ``keep_ids`` the column ``ids`` is null.
    """
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, seen, partition = merges_of(shared), defaultdict(int), TaskContext.get().partitionId()
        for batch in slices(batches):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), merges.encode(batch["text"].to_pylist())):
                ids = np.append(ids, end_id).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start : start + capacity]
                    n = len(piece)
                    kept = piece.astype(np.int32) if keep_ids else None
                    rows.append((doc_id, start, n, zlib.crc32(piece), len(ids), partition, seen[n], kept))
                    seen[n] += 1
            if rows:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), PIECE)], schema=PIECE)

    return docs.select("doc_id", "text").mapInArrow(cut, from_arrow_schema(PIECE))


def packing_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Shortest-pack-first over a histogram of lengths: ``(how many sequences, the lengths in each)``.

    Lengths are placed longest first, each into the emptiest packs that exist.
    Packs with equal contents are one pattern with a count, so the work depends
    on the number of bins only.
    """
    by_room: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        placed = []
        while left:
            room = max((r for r, packs in by_room.items() if packs and r >= length), default=capacity)
            count, lengths = by_room[room].pop() if by_room[room] else (left, [])
            each = min(room // length, left)
            used = min(count, left // each)
            placed.append((used, lengths + [length] * each))
            left -= used * each
            if lengths and count > used:
                by_room[room].append((count - used, lengths))
        for count, lengths in placed:
            by_room[capacity - sum(lengths)].append((count, lengths))
    return [pack for packs in by_room.values() for pack in packs]


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the written pieces of :func:`cut_documents`."""
    spark = pieces.sparkSession
    counts = pieces.groupBy("length", "partition").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots, ranked, sequence = [], defaultdict(int), 0
    for count, lengths in packing_patterns(histogram, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, ranked[length], ranked[length] + count, sequence - ranked[length], offset))
            ranked[length] += count
            offset += length
        sequence += count
    slots = spark.createDataFrame(slots, "length long, from_rank long, to_rank long, shift long, offset long")
    earlier = Window.partitionBy("length").orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "partition", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    ranked = pieces.join(earlier, ["length", "partition"]).withColumn("rank", F.col("rank") + F.col("earlier"))
    # At most one row for each length and pattern: bounded by the capacity.
    within = (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("to_rank"))
    placed = ranked.alias("p").join(F.broadcast(slots).alias("s"), (F.col("p.length") == F.col("s.length")) & within)
    return placed.select("p.*", (F.col("rank") + F.col("shift")).alias("sequence_id"), "offset").drop(
        "partition", "rank", "earlier"
    )


def build_sequences(placed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """The training sequences: ``sequence_id, ids, n_tokens``, padded to ``capacity`` unless a power of two long."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = placed.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))
    n = F.size("ids")
    padding = F.when(n.bitwiseAND(n - 1) == 0, 0).otherwise(capacity - n)
    return joined.select(
        "sequence_id", F.concat("ids", F.array_repeat(F.lit(pad_id), padding)).alias("ids"), n.alias("n_tokens")
    )


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 1024, keep_ids: bool = True) -> DataFrame:
    """Tokenise, cut and pack ``doc_id, text``; one row for each piece with its sequence and offset."""
    return place_pieces(write_through(cut_documents(docs, vocabulary, capacity, keep_ids=keep_ids)), capacity)


def run_pack_documents(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens; ``vocabulary`` defaults to the one in ``$TOKENIZER_DIR``."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary, keep_ids=False).drop("ids")
