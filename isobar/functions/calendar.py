"""Calendar expressions.

Year filters compare the bare ``date`` column with literal bounds, so the
predicate reaches the Parquet scan (row-group statistics, partition pruning);
a filter on ``year(date)`` would not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def year_col(date: str = "date") -> Column:
    return F.year(date).cast("int")


def month_col(date: str = "date") -> Column:
    return F.month(date).cast("int")


def in_years(first: int | None, last: int | None, date: str = "date") -> Column:
    """``date`` within calendar years ``first``..``last``, both ends inclusive."""
    cond = F.lit(True)
    if first is not None:
        cond = cond & (F.col(date) >= F.lit(dt.date(first, 1, 1)))
    if last is not None:
        cond = cond & (F.col(date) <= F.lit(dt.date(last, 12, 31)))
    return cond


def with_calendar_parts(df: DataFrame, date: str = "date") -> DataFrame:
    """Add ``year``, ``month`` (ints) and a ``year_month`` label ``YYYY-MM``."""
    return (df.withColumn("year", year_col(date))
              .withColumn("month", month_col(date))
              .withColumn("year_month", F.date_format(date, "yyyy-MM")))


def time_seconds(time: str = "time") -> Column:
    """Seconds since midnight of an ``HH:MM:SS`` text column."""
    t = F.col(time)
    return (F.substring(t, 1, 2).cast("int") * 3600
            + F.substring(t, 4, 2).cast("int") * 60
            + F.substring(t, 7, 2).cast("int"))
