"""Aggregations.

All are built-in aggregates, so Spark plans a partial (map-side) aggregate
before each shuffle and moves one row per group and task, not one per
reading. Aggregates with variable-width buffers (min of a string or struct)
plan as sort aggregates; they are applied only to already reduced inputs.

Exact sums. A sum documented as exact is taken over ``DECIMAL`` values and
returned as a double, so a daily total of readings written with one decimal
is the exact decimal total (100.0 stays 100.0 and passes an inclusive bound)
and does not depend on partitioning or summation order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.functions.calendar import month_col, year_col
from isobar.operators.joins import rows_at_extreme

# Decimal type measures are summed in: six decimals covers any value written
# with up to six decimals exactly; twelve integer digits cover any reading.
EXACT_TYPE = T.DecimalType(18, 6)


def exact_sum(col) -> Column:
    """Exact decimal sum of a double column, returned as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(EXACT_TYPE)).cast("double")


def group_extremes(df: DataFrame, keys: Sequence[str], measure: str,
                   max_name: str | None = None, min_name: str | None = None) -> DataFrame:
    """Max and min of ``measure`` per group (nulls ignored)."""
    return (df.where(F.col(measure).isNotNull())
              .groupBy(*keys)
              .agg(F.max(measure).alias(max_name or f"max_{measure}"),
                   F.min(measure).alias(min_name or f"min_{measure}")))


def arg_extreme(df: DataFrame, keys: Sequence[str], measure: str, payload: str,
                kind: str = "max", bounded_groups: bool = False) -> DataFrame:
    """Exactly one row per group: the extreme ``measure`` and one ``payload`` at it.

    Among tied rows the smallest ``payload`` (as text) is chosen, so the
    result is deterministic. The extreme is found by a hash aggregate and
    joined back; the final ``min(payload)`` runs only over the tied rows.
    """
    tied = rows_at_extreme(df, keys, measure, kind, bounded_groups)
    return (tied.groupBy(*keys)
                .agg(F.min(payload).alias(payload), F.first(measure).alias(measure)))


def count_by(df: DataFrame, keys: Sequence[str], name: str = "n_rows") -> DataFrame:
    """Rows per group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def distinct_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns``."""
    return df.select(*columns).distinct()


def count_distinct_by(df: DataFrame, keys: Sequence[str], column: str,
                      name: str | None = None) -> DataFrame:
    """Exact number of distinct non-null ``column`` values per group.

    Computed as two grouped aggregates (distinct pairs, then counts): both
    have partial aggregation, and a hot group is spread over tasks by the
    first one's key.
    """
    pairs = df.where(F.col(column).isNotNull()).select(*keys, column).distinct()
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(name or f"n_{column}"))


def mean_by(df: DataFrame, keys: Sequence[str], measure: str, name: str | None = None) -> DataFrame:
    """Mean of non-null ``measure`` per group, each row weighing the same."""
    return (df.where(F.col(measure).isNotNull())
              .groupBy(*keys).agg(F.avg(measure).alias(name or f"mean_{measure}")))


def period_totals(df: DataFrame, measure: str, period: str = "day",
                  name: str = "total", count_name: str | None = None) -> DataFrame:
    """Exact total of non-null ``measure`` per station and day or month.

    ``period='day'`` gives ``station, date, <name>``; ``'month'`` gives
    ``station, year, month, <name>``.
    """
    src = df.where(F.col(measure).isNotNull())
    if period == "day":
        keys = [F.col("station"), F.col("date")]
    elif period == "month":
        keys = [F.col("station"), year_col().alias("year"), month_col().alias("month")]
    else:
        raise ValueError(f"unknown period {period!r}")
    aggs = [exact_sum(measure).alias(name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return src.groupBy(*keys).agg(*aggs)


def max_period_total(df: DataFrame, measure: str, period: str = "day",
                     name: str | None = None) -> DataFrame:
    """Each station's largest period total (for example its wettest day)."""
    totals = period_totals(df, measure, period, "__total")
    return totals.groupBy("station").agg(F.max("__total").alias(name or f"max_{period}_{measure}"))


def mean_station_total(df: DataFrame, measure: str, name: str = "mean_total") -> DataFrame:
    """Monthly totals averaged over the stations that reported that month.

    A silent station is left out, not counted as zero.
    """
    totals = period_totals(df, measure, "month", "__total")
    return (totals.groupBy("year", "month")
                  .agg(F.count(F.lit(1)).alias("n_stations"), F.avg("__total").alias(name)))


def station_month_means(df: DataFrame, measure: str) -> DataFrame:
    """Mean of each station's non-null ``measure`` per (station, year, month)."""
    return (df.where(F.col(measure).isNotNull())
              .groupBy("station", year_col().alias("year"), month_col().alias("month"))
              .agg(F.avg(measure).alias("station_mean")))


def mean_of_station_means(df: DataFrame, measure: str, name: str = "mean") -> DataFrame:
    """Per (year, month): mean of the stations' monthly means, each station weighing the same."""
    return (station_month_means(df, measure)
            .groupBy("year", "month")
            .agg(F.count(F.lit(1)).alias("n_stations"), F.avg("station_mean").alias(name)))


def monthly_baseline(df: DataFrame, measure: str, years: tuple[int, int] = (1950, 1980),
                     weighting: str = "reading") -> DataFrame:
    """Long-term mean per calendar month over ``years``.

    ``weighting='reading'`` pools the readings (each row weighs the same) and
    returns ``month, baseline, n_readings``. ``'station'`` averages stations
    within each year-month, then year-months within each calendar month, and
    returns ``month, baseline, n_years``.
    """
    from isobar.operators.filters import filter_years

    src = filter_years(df.where(F.col(measure).isNotNull()), years[0], years[1])
    if weighting == "reading":
        return (src.groupBy(month_col().alias("month"))
                   .agg(F.avg(measure).alias("baseline"),
                        F.count(F.lit(1)).alias("n_readings")))
    if weighting == "station":
        ym = mean_of_station_means(src, measure, "ym_mean")
        return (ym.groupBy("month")
                  .agg(F.avg("ym_mean").alias("baseline"),
                       F.count(F.lit(1)).alias("n_years")))
    raise ValueError(f"unknown weighting {weighting!r}")


def weighted_mean(df: DataFrame, keys: Sequence[str], measure: str, weight: str,
                  name: str = "weighted_mean") -> DataFrame:
    """``sum(w * x) / sum(w)`` per group; null when the weights sum to zero."""
    return (df.groupBy(*keys)
              .agg(F.try_divide(F.sum(F.col(weight) * F.col(measure)),
                                F.sum(F.col(weight))).alias(name)))
