"""Sets of hashes as bitmaps of one fixed size, small enough to broadcast whatever the data.

A bitmap answers "maybe" or "no": use it to skip rows early, before an exact step.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a bitmap: 2^27 take 16 MB.
BITS = 27


def bitmap_of(slots: DataFrame) -> np.ndarray:
    """The numbers in column ``slot``, from 0 to ``2^BITS - 1``, as one byte for each eight."""
    # Spark numbers the bits from 1.
    parts = slots.select((F.col("slot") + 1).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
    out = np.zeros(2**BITS // 8, np.uint8)
    for part, bits in parts.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot"))).toLocalIterator():
        out[(part - 1) * 4096 : part * 4096] = np.frombuffer(bits, np.uint8)
    return out


def contains(bitmap: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def slot_of(key: Column) -> Column:
    return F.xxhash64(key).bitwiseAND(2**BITS - 1)


def keep_likely(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` isn't in ``wanted``; join afterwards to drop the rest."""
    shared = rows.sparkSession.sparkContext.broadcast(bitmap_of(wanted.select(slot_of(F.col(key)).alias("slot"))))

    @F.arrow_udf("boolean")
    def likely(slots: pa.Array) -> pa.Array:
        return pa.array(contains(shared.value, slots.to_numpy()))

    return rows.where(likely(slot_of(F.col(key))))
