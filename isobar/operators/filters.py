"""Row filters: year ranges, thresholds, history cut-offs and HAVING bands."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions.calendar import in_years


def filter_years(df: DataFrame, first: int | None, last: int | None, date: str = "date") -> DataFrame:
    """Keep rows dated in calendar years ``first``..``last``, both ends inclusive.

    ``None`` leaves that end open. The bounds are date literals on the bare
    column, so the filter is pushed into the scan.
    """
    if first is None and last is None:
        return df
    return df.where(in_years(first, last, date))


def filter_above(df: DataFrame, measure: str, threshold: float = 10.0) -> DataFrame:
    """Keep rows whose non-null ``measure`` is strictly above ``threshold``."""
    return df.where(F.col(measure) > F.lit(float(threshold)))


def filter_before(df: DataFrame, date: dt.date | str, column: str = "date") -> DataFrame:
    """Keep history strictly before ``date``; the day itself is dropped."""
    if isinstance(date, str):
        date = dt.date.fromisoformat(date)
    return df.where(F.col(column) < F.lit(date))


def filter_band(df: DataFrame, column: str, low: float, high: float) -> DataFrame:
    """Keep rows (typically per-group aggregates) with ``low <= column <= high``."""
    return df.where(F.col(column).between(F.lit(float(low)), F.lit(float(high))))


def non_null(df: DataFrame, *columns: str) -> DataFrame:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)
