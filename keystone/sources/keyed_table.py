"""Keyed tables kept as Parquet folders of changes, for idempotent merges.

A merge writes only the rows it was given, one per key, into a new folder, so
it costs what changed and not what the table holds.  A read takes the newest
row per key over all folders.  Spark's job commit marks a folder complete with
``_SUCCESS``: a merge that was stopped part-way leaves one that readers ignore,
and a repeated merge adds rows that lose or tie with those already there.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def keep_latest(df: DataFrame, key: Sequence[str], order: Column) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (a struct), by aggregation.

    ``max_by`` aggregates partially on the map side, so a key with very many
    rows is reduced inside every task before the shuffle.
    """
    best = df.groupBy(*key).agg(F.max_by(F.struct(*df.columns), order).alias("_row"))
    return best.select("_row.*")


def merge_changes(changes: DataFrame, path: str, key: Sequence[str], order: Column) -> None:
    """Upsert ``changes`` into the keyed table at ``path``: per key the greatest ``order`` wins."""
    keep_latest(changes, key, order).write.parquet(f"{path}/changes-{uuid.uuid4().hex}")


def complete_changes(spark: SparkSession, path: str) -> list[str]:
    """Folders under ``path`` whose merge was completed."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/changes-*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def read_keyed_table(spark: SparkSession, path: str, schema: StructType, key: Sequence[str], order: Column) -> DataFrame:
    """The current row of every key; empty before the first merge."""
    folders = complete_changes(spark, path)
    if not folders:
        return spark.createDataFrame([], schema)
    return keep_latest(spark.read.schema(schema).parquet(*folders), key, order)
