"""Distinct word shingles of texts as 64-bit hashes, a whole batch at a time."""

from __future__ import annotations

import numpy as np

from keystone.functions.hashing import mix

#: Odd multipliers for hashes modulo 2^64.
BYTE_FACTOR, WORD_FACTOR = 0x9E3779B97F4A7C1B, 0xD1342543DE82EF95
CHUNK_BYTES = 250_000
_table = np.random.default_rng(7_919).integers(0, 2**64, 256, np.uint64)
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
_is_space = np.isin(np.arange(256), [32, *range(9, 14)])


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_hashes(data: bytes, separates: np.ndarray = _is_space) -> np.ndarray:
    """A hash of each word of UTF-8 ``data``: A-Z count as a-z.

    ``separates`` tells of each byte whether it stands between words, as blanks and
    control white space do.
    """
    raw = np.frombuffer(data, np.uint8)
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~separates[raw]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    out = [np.zeros(0, np.uint64)]
    first = 0
    while first < len(starts):
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + CHUNK_BYTES, "right")))
        a, b = int(starts[first]), int(ends[last - 1])
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum(_table[_lower[raw[a:b]]] * powers(BYTE_FACTOR, b - a), out=sums[1:])
        begin, end = starts[first:last] - a, ends[first:last] - a
        back = powers(pow(BYTE_FACTOR, -1, 2**64), b - a)
        out.append(mix((sums[end] - sums[begin]) * back[begin]))
        first = last
    return np.concatenate(out)


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """The sorted distinct shingles of ``width`` words of each text.

    A text with fewer words has one shingle, its whole sequence; a text without
    words has none.
    """
    sets = []
    group: list[bytes] = []
    size = 0
    for text in texts:
        group.append((text or "").encode())
        size += len(group[-1]) + 1
        if size > CHUNK_BYTES:
            sets += _sets(group, width)
            group, size = [], 0
    return sets + _sets(group, width)


def _sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    counts, hashes = [], word_hashes(b"\n".join(texts))
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    joined = np.frombuffer(b"\n".join(texts), np.uint8)
    space = np.ones(len(joined) + 1, bool)
    space[1:] = _is_space[joined]
    starts = np.flatnonzero(space[:-1] & ~space[1:])
    bounds = np.searchsorted(starts, np.append(0, np.cumsum(lengths + 1)))
    factors = powers(WORD_FACTOR, width + 1)[1:]
    rolling = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for i in range(width):
        rolling += hashes[i : len(hashes) - width + 1 + i] * factors[i] if len(rolling) else np.uint64(0)
    rolling = mix(rolling)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            counts.append(np.unique(rolling[a : b - width + 1]))
        else:
            few = hashes[a:b]
            counts.append(mix((few * factors[: len(few)]).sum(keepdims=True) + np.uint64(len(few))) if b > a else few)
    return counts
