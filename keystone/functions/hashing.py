"""Seeded draws that Spark and SQL engines compute alike.

``unit_hash(text)`` is the first 8 hexadecimal digits of the MD5 of the UTF-8
text, read as an unsigned integer and divided by 2^32, so it lies in [0, 1).
Splits, folds, bootstrap draws and teleport weights all derive from it, which
makes them depend only on the keys and never on row order or partitioning.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def unit_hash(text: Column) -> Column:
    """H(text) in [0, 1) from the first 8 hex digits of md5(text)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def seeded_hash(seed: str | int, key: Column) -> Column:
    """H(seed + ':' + key), with the key written in decimal for numbers."""
    return unit_hash(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def duckdb_unit_hash(text_sql: str) -> str:
    """The same draw as a DuckDB SQL expression over ``text_sql``."""
    return f"(('0x' || substr(md5({text_sql}), 1, 8))::BIGINT / 4294967296.0)"


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread 64-bit hashes so that every bit depends on every other."""
    h = hashes.astype(np.uint64)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))
