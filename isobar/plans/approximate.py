"""Approximate monthly statistics with stated error bounds.

Both use mergeable sketches (HyperLogLog++ for distinct counts, the
Greenwald-Khanna style summary behind ``percentile_approx`` for quantiles),
so partial sketches are built per task and merged after the shuffle; memory
per group is bounded whatever the group's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.calendar import month_col, year_col
from isobar.sources.tables import WeatherTables

# Relative standard deviation of the distinct-count sketch. At 0.02 about
# 98% of estimates lie within 5% of the exact count.
COUNT_RSD = 0.02

# Quantile sketch accuracy: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_monthly_station_count(temps: DataFrame, rsd: float = COUNT_RSD) -> DataFrame:
    """Estimated distinct reporting stations per (year, month)."""
    return (temps.where(F.col("temperature").isNotNull())
                 .groupBy(year_col().alias("year"), month_col().alias("month"))
                 .agg(F.approx_count_distinct("station", rsd).alias("approx_stations")))


def approx_monthly_temperature_quantiles(temps: DataFrame,
                                         accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th temperature percentile per (year, month).

    Each estimate is a temperature that occurs in the month; its rank error
    is at most ``n / accuracy``.
    """
    q = F.percentile_approx("temperature", [0.1, 0.5, 0.9], accuracy)
    return (temps.where(F.col("temperature").isNotNull())
                 .groupBy(year_col().alias("year"), month_col().alias("month"))
                 .agg(q.alias("q"))
                 .select("year", "month", F.col("q")[0].alias("p10"),
                         F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")))


def run_approx_monthly_station_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_monthly_station_count(WeatherTables(spark, tables_dir).temperature)


def run_approx_monthly_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_monthly_temperature_quantiles(WeatherTables(spark, tables_dir).temperature)
