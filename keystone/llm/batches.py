"""Arrow batches cut small, so that what a task holds for one of them stays small."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

ROWS = 1_000
BATCH_BYTES = 2**20


def limit_batches(spark: SparkSession) -> None:
    """Send texts to Python in batches of about ``BATCH_BYTES``, in this session from now on.

    The limit holds when a query runs, which is after the operator has returned
    its DataFrame, so it isn't taken back.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of up to ``ROWS`` rows.

    Python workers serve many tasks, so memory that Arrow has freed but kept is
    given back after each batch instead of standing beside the next task's.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)
        pa.default_memory_pool().release_unused()
