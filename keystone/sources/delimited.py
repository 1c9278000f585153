"""Delimited text in and out: CSV / TSV scans with declared schemas, and result sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    header: bool = False,
    null_value: str | None = None,
    sep: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Typed CSV scan; ``null_value`` names a literal token (such as ``null``) that reads as NULL.

    Fields that do not parse as their declared type read as NULL (permissive mode),
    and a leading byte-order mark or CRLF line ends are handled by Spark's reader.
    Quotes within a quoted field are doubled; with ``multi_line`` it may hold line
    breaks, and a file is read by one task.
    """
    reader = spark.read.schema(schema).option("header", header).option("sep", sep).option("mode", "PERMISSIVE")
    reader = reader.option("escape", '"').option("multiLine", multi_line)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Tab-separated scan of one file, a folder or a glob of many files, with no header.

    Fields are split on every TAB with no quoting, as plain tab-separated exports
    are written; a field that does not parse as its declared integer type is NULL.
    """
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("quote", "")
        .option("header", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def write_delimited(
    df: DataFrame, path: str, sep: str = "\t", header: bool = False, single_file: bool = False, quoted: bool = True
) -> str:
    """Write ``df`` as delimited text under ``path`` and return the path.

    Fields that hold the separator, a quote or a line break are quoted, so that
    :func:`read_csv` gets back what was written; only an empty text reads as NULL.
    ``quoted=False`` writes plain text for :func:`read_tsv`, which knows no quotes; no
    field may hold the separator or a line break then.

    ``single_file`` merges the output into one part file; use it only for results
    whose size is bounded (a top-k or a histogram), never for a full table.
    """
    out = df.coalesce(1) if single_file else df
    quoting = {"escape": '"'} if quoted else {"quote": "", "emptyValue": ""}
    (
        out.write.mode("errorifexists")
        .options(**quoting)
        .option("sep", sep)
        .option("header", header)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


def write_lines(df: DataFrame, path: str, column: str = "value", single_file: bool = False) -> str:
    """Write one text line per row from a string column."""
    out = df.select(F.col(column).alias("value"))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(path)
    return path
