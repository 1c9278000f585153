"""Removal of byte windows that an earlier document already holds.

This is the part of a suffix array that deduplication needs: suffixes are
ordered only through the first 50 bytes, by most-significant-digit passes, and
equal groups are the repeated windows.

Pass 1 takes as digit the hash of one 20-byte string of each window: the one
with the smallest hash, so equal windows pick the same.  Neighbouring windows
mostly pick the same string too; together they are its territory, and about one
position in sixteen is a digit.  Digits that stand in one document only are
dropped.  Pass 2 groups the rest by whole territory: all windows of a territory
that an earlier document holds are repeats at once.  Pass 3 compares single
windows, only where one digit has several territories, at the edges of copies.
A digit at the edge of a passage that many documents quote has about as many
territories as documents.  The windows of such digits are dealt by their own
hashes instead, so that no task gets a whole digit.

Every pass reads the texts again instead of moving them; bitmaps of fixed size
tell it which digits still matter.  Chance hits in them cost work, never
correctness.  Digits travel packed in buckets by their highest bits, and equal
territories of a chunk only once, so a frequent passage doesn't fill a task.

Null and empty texts, and those shorter than a window, keep all they have.
Windows never cross documents.  Ids must be unique.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.llm.batches import limit_batches, slices
from keystone.llm.bitmaps import BITS, bitmap_of, contains
from keystone.llm.shingles import BYTE_FACTOR, mix, powers
from keystone.session import write_through
from keystone.sources.tables import read_table

#: Bytes of the string that stands for a window.
DIGIT = 20
#: Territories of one digit that a task compares by itself.
COMMON = 1_000
CHUNK_BYTES = 250_000
_values = np.random.default_rng(31_337).integers(0, 2**64, 256, np.uint64)


def territories(raw: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Digits of joined texts: hashes, and the first and last start of the windows that each stands for.

    ``ends`` holds where each text ends in ``raw``.
    """
    n = len(raw) - window + 1
    if n <= 0:
        return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 2
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_values[raw] * powers(BYTE_FACTOR, len(raw)), out=sums[1:])
    hashes = mix((sums[DIGIT:] - sums[:-DIGIT]) * powers(pow(BYTE_FACTOR, -1, 2**64), len(raw))[: len(raw) - DIGIT + 1])
    # The smallest hash within each window, the leftmost of equals: its place stands in the low bits.
    low = np.uint64(2**28 - 1)
    best = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    width, span = 1, window - DIGIT + 1
    while width < span:
        step = min(width, span - width)
        best = np.minimum(best[:-step], best[step:])
        width += step
    valid = np.ones(n + window, bool)
    for i in range(1, window):
        # Empty texts at the beginning end at 0; no start lies before that.
        valid[(ends - i)[ends >= i]] = False
    starts = np.flatnonzero(valid[:n])
    if not len(starts):
        return (np.zeros(0, np.uint64),) + (np.zeros(0, np.int64),) * 2
    place = (best[starts] & low).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    last = np.append(first[1:], len(starts)) - 1
    return hashes[place[first]], starts[first], starts[last]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, joined bytes and text ends of a few documents at a time."""
    for batch in slices(batches):
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
            texts.append((text or "").encode())
            ids.append(doc_id)
            size += len(texts[-1])
            if size > CHUNK_BYTES:
                yield np.array(ids), np.frombuffer(b"".join(texts), np.uint8), np.cumsum([*map(len, texts)])
                ids, texts, size = [], [], 0
        if ids:
            yield np.array(ids), np.frombuffer(b"".join(texts), np.uint8), np.cumsum([*map(len, texts)])


def _bucket_cuts(digits: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets that sorted digits fall into, by their highest bits, and where each begins and the last ends."""
    bucket = ((digits >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)])
    return bucket[first], np.append(first, len(bucket))


def _slot(digits: np.ndarray) -> np.ndarray:
    return (digits >> np.uint64(5)).astype(np.int64) & 2**BITS - 1


def _starts_of_runs(*sorted_columns: np.ndarray) -> np.ndarray:
    """For each row, the first row of its run of equal values."""
    new = np.ones(len(sorted_columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in sorted_columns], axis=0)
    return np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))


def _repeated_digits(docs: DataFrame, buckets: int, window: int) -> np.ndarray:
    """Pass 1: the map of digits that stand in more than one document."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, raw, ends in _chunks(batches):
            hashes, starts, _ = territories(raw, ends, window)
            # One entry for each digit of a chunk; its lowest bit tells whether several documents hold it.
            owner = np.searchsorted(ends, starts, "right")
            order = np.lexsort((owner, hashes))
            hashes, owner = hashes[order], owner[order]
            run = _starts_of_runs(hashes)
            last = np.flatnonzero(np.append(run[1:] != run[:-1], True)[: len(run)])
            digits, several = hashes[last], owner[last] != owner[run[last]]
            short = (digits >> np.uint64(4)).astype(np.uint32) & np.uint32(2**32 - 2) | several
            names, cuts = _bucket_cuts(digits, buckets)
            rows = [short[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.record_batch([pa.array(names), pa.array(rows, pa.binary())], ["bucket", "digits"])

    def repeated(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digits = np.concatenate([np.frombuffer(x, np.uint32) for g in groups for x in g["digits"].to_pylist()])
        digits.sort()
        plain = digits >> np.uint32(1)
        again = np.append(plain[1:] == plain[:-1], False) | (digits & np.uint32(1) == 1)
        slots = np.unique(plain[again] & np.uint32(2**BITS - 1))
        yield pa.record_batch([pa.array(slots.astype(np.int64))], ["slot"])

    sent = docs.select("doc_id", "text").mapInArrow(send, "bucket long, digits binary")
    return bitmap_of(sent.groupBy("bucket").applyInArrow(repeated, "slot long"))


#: One digit of a document with the hash of its territory, or a span that is known to be a repeat.
FOUND = np.dtype([("digit", "<u8"), ("territory", "<u8"), ("doc_id", "<i8"), ("start", "<i4"), ("length", "<i4")])
SPAN = FOUND.names[2:]


def _joined(rows: np.ndarray) -> np.ndarray:
    """One row for each unbroken run of spans of a document, whose ends rise with their starts."""
    rows = rows[np.lexsort((rows["start"], rows["doc_id"]))]
    if not len(rows):
        return rows
    ends = rows["start"] + rows["length"]
    new = (rows["doc_id"][1:] != rows["doc_id"][:-1]) | (rows["start"][1:] > ends[:-1])
    first = np.flatnonzero(np.append(True, new))
    runs = rows[first]
    runs["length"] = ends[np.append(first[1:], len(rows)) - 1] - runs["start"]
    return runs


def _spans(rows: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(rows[c].astype(np.int64)) for c in SPAN], list(SPAN))


def _copied_territories(docs: DataFrame, buckets: int, window: int) -> tuple[DataFrame, DataFrame]:
    """Pass 2: spans of territories that an earlier document holds, and ``slot, territories`` of digits with several."""
    shared = docs.sparkSession.sparkContext.broadcast(_repeated_digits(docs, buckets, window))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, raw, ends in _chunks(batches):
            digits, starts, lasts = territories(raw, ends, window)
            hit = contains(shared.value, _slot(digits))
            rows = np.zeros(int(hit.sum()), FOUND)
            if not len(rows):
                continue
            starts, stops = starts[hit], lasts[hit] + window
            owner = np.searchsorted(ends, starts, "right")
            sums = np.zeros(len(raw) + 1, np.uint64)
            np.cumsum(_values[raw] * powers(BYTE_FACTOR, len(raw)), out=sums[1:])
            back = powers(pow(BYTE_FACTOR, -1, 2**64), len(raw))
            rows["digit"], rows["territory"] = digits[hit], mix((sums[stops] - sums[starts]) * back[starts])
            rows["doc_id"], rows["start"] = ids[owner], starts - np.append(0, ends)[owner]
            rows["length"] = stops - starts
            rows = rows[np.lexsort((rows["doc_id"], rows["territory"], rows["digit"]))]
            # A territory leaves its chunk with one document; later ones of the chunk are known to repeat it.
            run = _starts_of_runs(rows["digit"], rows["territory"])
            new = rows["doc_id"] == rows["doc_id"][run]
            names, cuts = _bucket_cuts(rows["digit"][new], buckets)
            sent = [_to_bytes(rows[new][a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
            again = _joined(rows[~new])
            yield pa.record_batch(
                [pa.array([*names.tolist(), -1]), pa.array([*sent, _to_bytes(again)], pa.binary())], ["bucket", "found"]
            )

    def compare(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.concatenate([_from_bytes(x) for g in groups for x in g["found"].to_pylist()])
        rows = rows[np.lexsort((rows["doc_id"], rows["territory"], rows["digit"]))]
        run = _starts_of_runs(rows["digit"], rows["territory"])
        again = rows[rows["doc_id"] > rows["doc_id"][run]]
        spans = _spans(again)
        yield pa.record_batch([*spans.columns, *[pa.nulls(len(again), pa.int64())] * 2], [*SPAN, "slot", "territories"])
        place = np.arange(len(rows))
        first = np.flatnonzero(_starts_of_runs(rows["digit"]) == place)
        territories = np.add.reduceat((run == place).astype(np.int64), first)
        several = territories > 1
        slots = _slot(rows["digit"][first[several]])
        empty = [pa.nulls(len(slots), pa.int64())] * 3
        yield pa.record_batch([*empty, pa.array(slots), pa.array(territories[several])], [*SPAN, "slot", "territories"])

    sent = write_through(docs.select("doc_id", "text").mapInArrow(send, "bucket long, found binary"))
    known = sent.where("bucket = -1").mapInArrow(_unpack, "doc_id long, start long, length long")
    compared = write_through(
        sent.where("bucket >= 0").groupBy("bucket").applyInArrow(
            compare, "doc_id long, start long, length long, slot long, territories long"
        )
    )
    edges = compared.where("slot is not null").groupBy("slot").agg(F.sum("territories").alias("territories"))
    return known.union(compared.where("slot is null").select(*SPAN)), write_through(edges)


def _to_bytes(rows: np.ndarray) -> bytes:
    """Column after column, and in each all first bytes, then all second ones: high bytes are mostly 0 and compress well."""
    columns = (np.ascontiguousarray(rows[c]).view(np.uint8).reshape(len(rows), FOUND[c].itemsize) for c in FOUND.names)
    return b"".join(c.T.tobytes() for c in columns)


def _from_bytes(data: bytes) -> np.ndarray:
    rows, at = np.zeros(len(data) // FOUND.itemsize, FOUND), 0
    for name in FOUND.names:
        width = FOUND[name].itemsize
        planes = np.frombuffer(data, np.uint8, len(rows) * width, at).reshape(width, len(rows))
        rows[name] = np.frombuffer(planes.T.tobytes(), FOUND[name])
        at += planes.size
    return rows


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for found in batch["found"].to_pylist():
            yield _spans(_from_bytes(found))


def _edge_windows(docs: DataFrame, slots: DataFrame, window: int) -> DataFrame:
    """Pass 3: spans of single windows that an earlier document holds, for digits with several territories."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmap_of(slots))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, raw, ends in _chunks(batches):
            digits, starts, lasts = territories(raw, ends, window)
            hit = contains(shared.value, _slot(digits))
            owner = np.searchsorted(ends, starts[hit], "right")
            data, first = raw.tobytes(), {}
            order = np.argsort(ids[owner], kind="stable")
            columns = digits[hit].view(np.int64), ids[owner], starts[hit], lasts[hit], np.append(0, ends)[owner]
            for digit, doc_id, a, b, begin in zip(*(c[order].tolist() for c in columns)):
                holder, places = first.setdefault((digit, data[a : b + window]), (doc_id, []))
                if holder == doc_id:
                    places.append(a - begin)
            rows = [(digit, content, *place) for (digit, content), place in first.items()]
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], ["digit", "content", "doc_id", "starts"])

    found = docs.select("doc_id", "text").mapInArrow(send, "digit long, content binary, doc_id long, starts array<long>")
    # Digits are dealt into many small groups, so that a task holds the territories of a few thousand digits.  Few
    # territories repeat between chunks, so rows move once, to their group, and the first of equals is chosen there.
    part = F.pmod(F.xxhash64("digit"), F.lit(1 + slots.count() // 2_000))
    dealt = found.withColumn("part", part).repartition("part")
    firsts = dealt.groupBy("part", "digit", "content").agg(F.min(F.struct("doc_id", "starts")).alias("first"))
    firsts = firsts.select("part", "digit", "content", "first.*")

    def compare(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[int, bytes], int] = {}
        held = (r for g in groups for r in zip(*(g[c].to_pylist() for c in ("doc_id", "starts", "digit", "content"))))
        rows = [(doc_id, start, *key) for doc_id, starts, *key in held for start in starts]
        spans: list[tuple[int, int, int]] = []
        for doc_id, start, digit, content in sorted(rows):
            for i in range(len(content) - window + 1):
                if seen.setdefault((digit, content[i : i + window]), doc_id) < doc_id:
                    last = spans[-1] if spans else (None, 0, 0)
                    if last[0] == doc_id and last[1] <= start + i <= last[1] + last[2]:
                        spans[-1] = (doc_id, last[1], start + i + window - last[1])
                    else:
                        spans.append((doc_id, start + i, window))
        if spans:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*spans)], list(SPAN))

    return firsts.groupBy("part").applyInArrow(compare, "doc_id long, start long, length long")


def _common_edge_windows(docs: DataFrame, slots: DataFrame, buckets: int, window: int) -> DataFrame:
    """Pass 3 for digits with very many territories: windows travel packed in buckets of their own hashes.

    A window leaves its chunk with one document; later ones of the chunk are known
    to repeat it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(bitmap_of(slots))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, raw, ends in _chunks(batches):
            digits, starts, lasts = territories(raw, ends, window)
            hit = contains(shared.value, _slot(digits))
            if not hit.any():
                continue
            counts = (lasts - starts + 1)[hit]
            start = np.repeat(starts[hit] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            sums = np.zeros(len(raw) + 1, np.uint64)
            np.cumsum(_values[raw] * powers(BYTE_FACTOR, len(raw)), out=sums[1:])
            owner = np.searchsorted(ends, start, "right")
            rows = np.zeros(len(start), FOUND)
            # A window is its own digit here; the territory stays 0, which takes no room once compressed.
            rows["digit"] = mix((sums[start + window] - sums[start]) * powers(pow(BYTE_FACTOR, -1, 2**64), len(raw))[start])
            rows["doc_id"], rows["start"], rows["length"] = ids[owner], start - np.append(0, ends)[owner], window
            rows = rows[np.lexsort((rows["doc_id"], rows["digit"]))]
            new = rows["doc_id"] == rows["doc_id"][_starts_of_runs(rows["digit"])]
            names, cuts = _bucket_cuts(rows["digit"][new], buckets)
            sent = [_to_bytes(rows[new][a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.record_batch(
                [pa.array([*names.tolist(), -1]), pa.array([*sent, _to_bytes(_joined(rows[~new]))], pa.binary())],
                ["bucket", "found"],
            )

    def compare(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.concatenate([_from_bytes(x) for g in groups for x in g["found"].to_pylist()])
        rows = rows[np.lexsort((rows["doc_id"], rows["digit"]))]
        yield _spans(_joined(rows[rows["doc_id"] > rows["doc_id"][_starts_of_runs(rows["digit"])]]))

    sent = write_through(docs.select("doc_id", "text").mapInArrow(send, "bucket long, found binary"))
    known = sent.where("bucket = -1").mapInArrow(_unpack, "doc_id long, start long, length long")
    # Each chunk sends a window once, so even one that every document holds takes little room in its bucket.
    again = sent.where("bucket >= 0").groupBy("bucket").applyInArrow(compare, "doc_id long, start long, length long")
    return known.union(again)


def repeated_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Byte spans ``doc_id, start, length`` whose windows all stand in a document with a smaller id; they may overlap."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    copies, edges = _copied_territories(docs, 1 + size // 10_000_000, window)
    common = F.col("territories") > COMMON
    spans = copies.union(_edge_windows(docs, edges.where(~common).select("slot"), window))
    crowded = edges.where(common)
    n = crowded.agg(F.sum("territories")).first()[0]
    # A bucket holds the windows of some 50,000 territories, each with up to 31 of them.
    return spans.union(_common_edge_windows(docs, crowded.select("slot"), 1 + n // 50_000, window)) if n else spans


def cut_repeats(docs: DataFrame, window: int = 50, whole_characters: bool = False) -> DataFrame:
    """Each document as ``row``, with ``cut``: ``kept`` (the remaining bytes of its text), ``n_removed`` and ``n_spans``.

    With ``whole_characters``, a character of several bytes goes as soon as one of
    them does, so that what is left is text.
    """
    limit_batches(docs.sparkSession)
    spans = repeated_spans(docs, window).groupBy(F.col("doc_id").alias("span_id")).agg(
        F.collect_list(F.struct("start", "length")).alias("spans")
    )

    @F.arrow_udf("struct<kept binary, n_removed bigint, n_spans bigint>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, found in zip(texts.to_pylist(), spans):
            raw = np.frombuffer((text or "").encode(), np.uint8)
            change = np.zeros(len(raw) + 1, np.int64)
            if found.is_valid:
                start, length = (found.values.field(i).to_numpy() for i in (0, 1))
                np.add.at(change, start, 1)
                np.add.at(change, start + length, -1)
            gone = np.cumsum(change)[:-1] > 0
            if whole_characters and gone.any():
                first = np.flatnonzero(raw & 0xC0 != 0x80)
                gone = np.repeat(np.logical_or.reduceat(gone, first), np.diff(first, append=len(raw)))
            runs = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
            rows.append({"kept": raw[~gone].tobytes(), "n_removed": int(gone.sum()), "n_spans": runs})
        return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())]))

    # Within a struct, no column of the documents can clash with the added ones.
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    return rows.join(spans, F.col("row.doc_id") == F.col("span_id"), "left").select("row", cut("row.text", "spans").alias("cut"))


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id`` and ``text`` of all documents with ``kept``, ``n_removed`` and ``n_spans``."""
    return cut_repeats(docs.select("doc_id", "text"), window).select("row.*", "cut.*")


def run_remove_repeats(spark: SparkSession, data_dir: str, window: int = 50) -> DataFrame:
    """Sizes and digests of all documents without the windows that earlier ones hold."""
    cut = remove_repeats(read_table(spark, data_dir, "documents"), window)
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes")
    return cut.select("doc_id", n_bytes, "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
