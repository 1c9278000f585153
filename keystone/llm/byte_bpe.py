"""Byte-level BPE encoding and decoding of whole text columns.

Texts are split into words the way byte-level vocabularies expect (a word keeps
one leading space).  Only distinct words are merged: all new ones of a chunk of
text are folded side by side, one best-ranked merge per word and pass, over one
array of byte symbols.  The rank map has a fixed size (a vocabulary file) and
travels with the query as a broadcast value.

Nothing is shuffled, and a lost executor costs only
its own tasks.

Null texts encode to an empty list, as do empty ones.  Null ids decode to empty
bytes.  Ids outside the vocabulary raise an error.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.llm.batches import limit_batches
from keystone.sources.tables import read_table

#: Code points handled at once; bounds the temporary arrays of a task to about 20 MB, unless one text is longer.
CHUNK_CHARS = 200_000
#: Merged words that a Python worker keeps for its next texts (about 20 MB) before it starts afresh.
KNOWN_WORDS = 400_000
#: Words with more bytes are merged one at a time through a heap.
LONG_WORD = 64
NO_MERGE = np.int32(2**31 - 1)
#: The code points with the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
SPACE, LETTER, NUMBER, OTHER, END = range(5)
#: An odd multiplier for hashes modulo 2^64.
ODD = 0x9E3779B97F4A7C1B


def read_ranks(path: str) -> list[bytes]:
    """The byte pieces of a vocabulary in rank order, from a ``.tiktoken`` or a ``tokenizers`` JSON file."""
    data = Path(path).read_bytes()
    if not path.endswith(".json"):
        ranks = dict(map(bytes.split, data.splitlines()))
        return [base64.b64decode(piece) for piece, _ in sorted(ranks.items(), key=lambda x: int(x[1]))]
    model = json.loads(data)
    special = {x["id"] for x in model["added_tokens"]}
    as_byte = {char: byte for byte, char in _byte_characters().items()}
    vocabulary = sorted((i, piece) for piece, i in model["model"]["vocab"].items() if i not in special)
    if [i for i, _ in vocabulary] != list(range(len(vocabulary))):
        raise ValueError(f"ids of {path} have gaps")
    return [bytes(as_byte[c] for c in piece) for _, piece in vocabulary]


def _byte_characters() -> dict[int, str]:
    """Printable stand-ins for bytes in JSON vocabularies: Latin-1's visible characters, then U+0100 onwards."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


@lru_cache(1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    table[WHITE_SPACE] = SPACE
    return np.append(table, np.uint8(END))


@lru_cache(1)
def _code_point_hashes() -> np.ndarray:
    return np.random.default_rng(20_011).integers(0, 2**64, sys.maxunicode + 2, np.uint64)


@lru_cache(2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_starts(points: np.ndarray) -> np.ndarray:
    """Where words start in ``points``; every text in it ends with the code point above all others."""
    kind = _classes()[points]
    start = np.empty(len(points), bool)
    start[0] = True
    np.not_equal(kind[1:], kind[:-1], out=start[1:])
    run = np.flatnonzero(start & (kind != SPACE))
    run = run[run > 0]
    after_space = run[(kind[run - 1] == SPACE) & (kind[run] != END)]
    # The last white space before a word leaves its run; a plain space joins the word.
    start[after_space - 1] = True
    start[after_space[points[after_space - 1] == 32]] = False
    # A lone apostrophe keeps the ending of a contraction.
    lone = np.flatnonzero(start & (points == 39))
    lone = lone[kind[lone + 1] == LETTER]
    first, second = points[lone + 1], points[np.minimum(lone + 2, len(points) - 1)]
    one = np.isin(first, [ord(c) for c in "stmd"])
    two = np.zeros(len(lone), bool)
    for a, b in ("re", "ve", "ll"):
        two |= (first == ord(a)) & (second == ord(b))
    start[lone[one | two] + 1] = False
    start[lone[one] + 2] = True
    start[lone[two] + 3] = True
    start[np.flatnonzero(kind == END)] = True
    return np.flatnonzero(start)


class Merges:
    """The rank map as a hash table from two adjacent pieces to the piece they form."""

    def __init__(self, pieces: list[bytes]):
        ranks = {piece: i for i, piece in enumerate(pieces)}
        self._forget()
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            ranks[piece[:cut]] << 32 | ranks[piece[cut:]]: i
            for i, piece in enumerate(pieces)
            for cut in range(1, len(piece))
            if piece[:cut] in ranks and piece[cut:] in ranks
        }
        self.bits = max(10, (8 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, NO_MERGE, np.int32)
        self.pairs = pairs
        keys, ranks_of = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int32)
        slot = self._slot(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slot] == -1)
            _, first = np.unique(slot[free], return_index=True)
            put = free[first]
            self.keys[slot[put]], self.ranks[slot[put]] = keys[put], ranks_of[put]
            left = np.ones(len(keys), bool)
            left[put] = False
            keys, ranks_of, slot = keys[left], ranks_of[left], (slot[left] + 1) & (len(self.keys) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(ODD)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        slot = self._slot(keys)
        found = self.keys[slot]
        out = np.where(found == keys, self.ranks[slot], NO_MERGE)
        open_ = np.flatnonzero((found != keys) & (found != -1))
        while len(open_):
            slot = (slot if len(slot) == len(open_) else slot[open_]) + 1 & len(self.keys) - 1
            found, wanted = self.keys[slot], keys[open_]
            hit = found == wanted
            out[open_[hit]] = self.ranks[slot[hit]]
            more = ~hit & (found != -1)
            open_, slot = open_[more], slot[more]
        return out

    def fold(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and how many ids each word has."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        long = np.flatnonzero(sizes > LONG_WORD)
        if len(long):
            for w in long:
                ids = self._fold_long(words[w])
                done.append((np.full(len(ids), w), ids))
            short = sizes[owner] <= LONG_WORD
            symbols, owner = symbols[short], owner[short]
        rank = np.full(len(symbols), NO_MERGE, np.int32)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        rank[inner] = self.rank(symbols[inner], symbols[inner + 1])
        while len(symbols):
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            length = np.diff(np.append(first, len(owner)))
            best = np.minimum.reduceat(rank, first)
            live = best != NO_MERGE
            if not live.all():
                over = np.repeat(~live, length)
                done.append((owner[over], symbols[over]))
                symbols, owner, rank = symbols[~over], owner[~over], rank[~over]
                first, length, best = np.cumsum(length[live]) - length[live], length[live], best[live]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(best, length))
            at = at[np.append(True, owner[at[1:]] != owner[at[:-1]])]
            symbols[at] = best
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            symbols, owner, rank = symbols[keep], owner[keep], rank[keep]
            for left in (at - 1, at):
                ok = (left >= 0) & (left + 1 < len(owner))
                left = left[ok]
                same = owner[left] == owner[left + 1]
                rank[left[same]] = self.rank(symbols[left[same]], symbols[left[same] + 1])
            last = np.append(owner[1:] != owner[:-1], True)
            rank[last] = NO_MERGE
        owners = np.concatenate([x[0] for x in done] or [np.zeros(0, np.int64)])
        ids = np.concatenate([x[1] for x in done] or [np.zeros(0, np.int64)])
        return ids[np.argsort(owners, kind="stable")].astype(np.int32), np.bincount(owners, minlength=len(words))

    def _fold_long(self, word: bytes) -> np.ndarray:
        """One word's ids in n log n steps: a heap of ranked merges over a linked list of pieces."""
        ids = self.of_byte[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        pair = lambda i: self.pairs.get(ids[i] << 32 | ids[after[i]]) if after[i] < len(ids) else None
        heap = [(r, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (r := pair(i)) is not None]
        heapq.heapify(heap)
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i] if ids[i] == a else len(ids)
            if j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], after[i] = r, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            for k in (before[i], i):
                if k >= 0 and (r := pair(k)) is not None:
                    heapq.heappush(heap, (r, k, ids[k], ids[after[k]]))
        return np.array([x for x in ids if x >= 0], np.int64)

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text in order."""
        group: list[str] = []
        size = 0
        for text in texts:
            text = text or ""
            if size + len(text) + 1 > CHUNK_CHARS and group:
                yield from self._encode(group)
                group, size = [], 0
            group.append(text)
            size += len(text) + 1
        if group:
            yield from self._encode(group)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        ends = np.cumsum(sizes + 1) - 1
        joined = "\0".join(texts) + "\0"
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).copy()
        points[ends] = sys.maxunicode + 1
        starts = word_starts(points)
        stops = np.append(starts[1:], len(points))
        real = points[starts] <= sys.maxunicode
        # A word's hash is a polynomial over its code points, so prefix sums give all words at once.
        room = 1 << len(points).bit_length() if len(points) > CHUNK_CHARS else CHUNK_CHARS
        sums = np.zeros(len(points) + 1, np.uint64)
        np.cumsum(_code_point_hashes()[points] * _powers(ODD, room)[: len(points)], out=sums[1:])
        hashes = (sums[stops[real]] - sums[starts[real]]) * _powers(pow(ODD, -1, 2**64), room)[starts[real]]
        hashes, example, word = np.unique(hashes, return_index=True, return_inverse=True)
        place = self._look_up(hashes, joined, starts[real][example], stops[real][example])[word]
        counts = self.counts[place]
        out_starts = np.cumsum(counts) - counts
        tokens = self.ids[np.repeat(self.begins[place] - out_starts, counts) + np.arange(int(counts.sum()))]
        of_text = np.searchsorted(starts[real], ends)
        return np.split(tokens, np.append(out_starts, len(tokens))[of_text][:-1])

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.places = self.begins = self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def _look_up(self, hashes: np.ndarray, text: str, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Places of distinct words in the store of merged words, which gains those it lacks."""
        if len(self.known) > KNOWN_WORDS:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = np.append(self.known, np.uint64(0))[at] != hashes
        new |= at == len(self.known)
        ids, counts = self.fold([text[a:b].encode() for a, b in zip(starts[new].tolist(), stops[new].tolist())])
        self.places = np.insert(self.places, at[new], np.arange(len(counts)) + len(self.counts))
        self.known = np.insert(self.known, at[new], hashes[new])
        self.begins = np.append(self.begins, np.cumsum(counts) - counts + len(self.ids))
        self.counts, self.ids = np.append(self.counts, counts), np.append(self.ids, ids)
        return self.places[np.searchsorted(self.known, hashes)]


_by_broadcast: dict[int, Merges] = {}


def merges_of(vocabulary: Broadcast) -> Merges:
    """The hash table of a broadcast vocabulary, built once in each Python worker."""
    pieces = vocabulary.value
    if id(pieces) not in _by_broadcast:
        _by_broadcast.clear()
        _by_broadcast[id(pieces)] = Merges(pieces)
    return _by_broadcast[id(pieces)]


class ByteBpe:
    """Column functions for one vocabulary file."""

    def __init__(self, spark: SparkSession, path: str):
        limit_batches(spark)
        vocabulary = spark.sparkContext.broadcast(read_ranks(path))

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            ids = list(merges_of(vocabulary).encode(texts.to_pylist()))
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

        @F.arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            pieces = np.array(vocabulary.value, object)
            flat = pieces[ids.flatten().to_numpy()].tolist()
            ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy()).tolist()
            return pa.array([b"".join(flat[a:b]) for a, b in zip([0, *ends], ends)], pa.binary())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        """``text`` as a list of ids."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that a list of ids stands for, its pieces concatenated."""
        return self._decode(ids)


def run_encode_round_trip(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document and give digests of both results.

    ``vocabulary`` defaults to the 50k byte-level ranks in ``$TOKENIZER_DIR``.
    """
    bpe = ByteBpe(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = read_table(spark, data_dir, "documents").select("doc_id", bpe.encode("text").alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )
