"""Publish DataFrames as catalog tables and views, re-runnably."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from keystone.session import output_path

COLUMN_LISTING_SCHEMA = StructType(
    [
        StructField("object_name", StringType()),
        StructField("column_name", StringType()),
        StructField("position", IntegerType()),
        StructField("data_type", StringType()),
    ]
)


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    views: Mapping[str, str],
    database: str = "catalogue",
) -> DataFrame:
    """Write ``tables`` (replacing earlier copies), define ``views`` and list every column.

    Every run writes its tables to new folders and then points ``database`` at
    them, so a rerun - in another application, or after a stop part-way - finds
    nothing in its way and replaces each table rather than appending to it.  Views are SQL texts over
    the published table names, created with ``CREATE OR REPLACE``.  The result
    lists ``object_name, column_name, position, data_type`` for every table and
    view, from the catalog's metadata.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    folder = output_path(spark, database)
    for name, df in tables.items():
        df.write.mode("overwrite").format("parquet").option("path", f"{folder}/{name}").saveAsTable(f"{database}.{name}")
    for name, sql in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {sql}")
    rows = []
    for name in list(tables) + list(views):
        for pos, column in enumerate(spark.catalog.listColumns(f"{database}.{name}"), start=1):
            rows.append((name.lower(), column.name, pos, column.dataType))
    return spark.createDataFrame(rows, COLUMN_LISTING_SCHEMA)
