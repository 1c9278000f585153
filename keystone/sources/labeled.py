"""Labelled numeric rows: an id, feature columns and a label."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keystone.functions.calendar import year_start


def coerce_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Give text columns their types; what doesn't parse becomes NULL.

    Besides Spark's type names, ``year`` turns a bare year into its 1 January.
    """
    casts = {c: year_start(F.col(c)) if t == "year" else F.col(c).try_cast(t) for c, t in types.items()}
    return df.withColumns(casts)


def read_labeled(
    spark: SparkSession,
    path: str,
    label: str,
    features: Sequence[str] | None = None,
    id_col: str | None = None,
    fmt: str = "csv",
) -> DataFrame:
    """Read labelled rows; CSV files have a header naming the columns.

    Feature columns are cast to double and the label to int; ``features``
    defaults to every column other than the id and the label.  Fields that do
    not parse become NULL.
    """
    if fmt == "csv":
        raw = spark.read.option("header", True).option("mode", "PERMISSIVE").csv(path)
    else:
        raw = spark.read.format(fmt).load(path)
    feats = list(features) if features is not None else [c for c in raw.columns if c not in (label, id_col)]
    types = ({id_col: "bigint"} if id_col else {}) | {f: "double" for f in feats} | {label: "int"}
    return coerce_columns(raw.select(*types), types)
