"""Monthly temperature analyses: threshold counts, station means, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.calendar import month_col, year_col
from isobar.operators.filters import filter_above, filter_years
from isobar.sources.sinks import reported
from isobar.sources.tables import WeatherTables

YEARS = (1950, 2014)
MEAN_YEARS = (1960, 2014)
THRESHOLD = 10.0


def _warm_readings(temps: DataFrame, threshold: float, years) -> DataFrame:
    return filter_above(filter_years(temps, *years), "temperature", threshold)


def monthly_readings_above(temps: DataFrame, threshold: float = THRESHOLD, years=YEARS) -> DataFrame:
    """Readings strictly above ``threshold`` per month; months with none are absent.

    Every quality flag counts and repeated rows count each time.
    """
    return (_warm_readings(temps, threshold, years)
            .groupBy(year_col().alias("year"), month_col().alias("month"))
            .agg(F.count(F.lit(1)).alias("n_readings")))


def warm_station_months(temps: DataFrame, threshold: float = THRESHOLD, years=YEARS) -> DataFrame:
    """Distinct (year, month, station) with a reading strictly above ``threshold``."""
    return (_warm_readings(temps, threshold, years)
            .select(year_col().alias("year"), month_col().alias("month"), "station")
            .distinct())


def monthly_stations_above(temps: DataFrame, threshold: float = THRESHOLD, years=YEARS) -> DataFrame:
    """Distinct stations with a reading strictly above ``threshold`` per month."""
    return (warm_station_months(temps, threshold, years)
            .groupBy("year", "month").agg(F.count(F.lit(1)).alias("n_stations")))


def station_monthly_mean(temps: DataFrame, years=MEAN_YEARS) -> DataFrame:
    """Mean temperature per (year, month, station); ``years=None`` keeps all years."""
    src = temps.where(F.col("temperature").isNotNull())
    if years is not None:
        src = filter_years(src, *years)
    return (src.groupBy(year_col().alias("year"), month_col().alias("month"), "station")
               .agg(F.avg("temperature").alias("mean_temperature")))


def monthly_quality_counts(temps: DataFrame) -> DataFrame:
    """Rows per (year, month, quality flag) and how many of them lack a value.

    A null flag forms its own group.
    """
    return (temps.groupBy(year_col().alias("year"), month_col().alias("month"), "quality")
                 .agg(F.count(F.lit(1)).alias("n_rows"),
                      F.count_if(F.col("temperature").isNull()).alias("n_missing")))


def station_coverage(temps: DataFrame) -> DataFrame:
    """Per station and year: rows, distinct days, first and last day observed.

    Days are counted by a first aggregate to (station, date), so the distinct
    count needs no expansion of the readings.
    """
    days = temps.groupBy("station", "date").agg(F.count(F.lit(1)).alias("n"))
    return (days.groupBy("station", year_col().alias("year"))
                .agg(F.sum("n").alias("n_rows"),
                     F.count(F.lit(1)).alias("n_days"),
                     F.min("date").alias("first_date"),
                     F.max("date").alias("last_date")))


def run_monthly_readings_above(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    found = monthly_readings_above(WeatherTables(spark, tables_dir).temperature)
    return reported(found, "monthly_readings_above", folder, ["n_readings", "year", "month"], [True, False, False])


def run_monthly_stations_above(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    return reported(monthly_stations_above(WeatherTables(spark, tables_dir).temperature), "monthly_stations_above", folder)


def run_warm_station_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warm_station_months(WeatherTables(spark, tables_dir).temperature)


def run_station_monthly_mean(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    found = station_monthly_mean(WeatherTables(spark, tables_dir).temperature)
    order = ["mean_temperature", "year", "month", "station"]
    return reported(found, "station_monthly_mean", folder, order, [True, False, False, False])


def run_station_monthly_mean_all_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_monthly_mean(WeatherTables(spark, tables_dir).temperature, years=None)


def run_monthly_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_quality_counts(WeatherTables(spark, tables_dir).temperature)


def run_station_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_coverage(WeatherTables(spark, tables_dir).temperature)


# Reference SQL (DuckDB, over views named after the tables).

_WARM = """temperature_readings
  WHERE temperature > 10.0 AND date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'"""

MONTHLY_READINGS_ABOVE_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS n_readings
FROM {_WARM} GROUP BY 1, 2
"""

MONTHLY_STATIONS_ABOVE_SQL = f"""
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(DISTINCT station) AS n_stations
FROM {_WARM} GROUP BY 1, 2
"""

WARM_STATION_MONTHS_SQL = f"""
SELECT DISTINCT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station
FROM {_WARM}
"""

STATION_MONTHLY_MEAN_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
       avg(temperature) AS mean_temperature
FROM temperature_readings
WHERE temperature IS NOT NULL AND date BETWEEN DATE '1960-01-01' AND DATE '2014-12-31'
GROUP BY 1, 2, 3
"""

STATION_MONTHLY_MEAN_ALL_YEARS_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
       avg(temperature) AS mean_temperature
FROM temperature_readings WHERE temperature IS NOT NULL
GROUP BY 1, 2, 3
"""

MONTHLY_QUALITY_COUNTS_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, quality,
       count(*) AS n_rows, count(*) FILTER (WHERE temperature IS NULL) AS n_missing
FROM temperature_readings GROUP BY 1, 2, 3
"""

STATION_COVERAGE_SQL = """
SELECT station, CAST(year(date) AS INTEGER) AS year, count(*) AS n_rows,
       count(DISTINCT date) AS n_days, min(date) AS first_date, max(date) AS last_date
FROM temperature_readings GROUP BY 1, 2
"""
