"""Run a streaming query to the end of its input, merging every micro-batch into a keyed table.

Progress lives in the query's checkpoint folder, and ``foreachBatch`` merges the
rows of each micro-batch, tagged with its epoch, into a table of changes (see
``keystone.sources.keyed_table``).  A restart resumes after the last committed
batch.  A batch that is replayed after a failure writes the same rows for the
same epoch again, so no row is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from keystone.sources.keyed_table import merge_changes, read_keyed_table

EPOCH_COL = "_epoch"


def file_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read landed Parquet files under ``path`` as a stream.

    ``path`` is a folder of landed files; a single file is read by streaming its
    folder filtered to that file's name.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        reader = reader.option("pathGlobFilter", p.getName())
        path = p.getParent().toString()
    return reader.parquet(path)


def merge_stream(stream: DataFrame, state: str, key: Sequence[str], order: Sequence[str] = (), output_mode: str = "update") -> DataFrame:
    """Process everything available now, then stop and return the table.

    Per key the row with the greatest ``order`` columns wins, then the one of
    the newest batch: the rows an aggregation emits in update mode carry the
    key's new running value.  Table and progress live under ``state``.
    """
    table = f"{state}/changes"
    newest = F.struct(*order, EPOCH_COL)

    def merge_batch(batch: DataFrame, epoch: int) -> None:
        merge_changes(batch.withColumn(EPOCH_COL, F.lit(epoch).cast("long")), table, key, newest)

    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(merge_batch)
        .option("checkpointLocation", f"{state}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    schema = StructType(stream.schema.fields).add(EPOCH_COL, LongType())
    return read_keyed_table(stream.sparkSession, table, schema, key, newest).drop(EPOCH_COL)
