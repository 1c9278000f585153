"""Calendar columns from epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(epoch_seconds: Column) -> Column:
    """The UTC calendar date of an epoch-seconds column (NULL stays NULL)."""
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def year_start(year: Column) -> Column:
    """1 January of a year given as a number or as text; NULL for anything else."""
    return F.make_date(year.try_cast("int"), F.lit(1), F.lit(1))


def with_calendar(df: DataFrame, epoch: str, prefix: str = "event_") -> DataFrame:
    """Add ``event_time`` (an instant), ``event_date``, ``year`` and ``month`` in UTC."""
    date = utc_date(F.col(epoch))
    return (
        df.withColumn(f"{prefix}time", F.timestamp_seconds(F.col(epoch)))
        .withColumn(f"{prefix}date", date)
        .withColumn("year", F.year(date))
        .withColumn("month", F.month(date))
    )


def epoch_of(year: int, month: int, day: int = 1) -> int:
    """Epoch seconds of midnight UTC on a date, for range predicates the scan can use."""
    import datetime as _dt

    return int(_dt.datetime(year, month, day, tzinfo=_dt.timezone.utc).timestamp())
