"""Temperature extremes: per year, per station, per day, and global top/bottom.

Plan shape. The yearly extremes first reduce the readings to one row per
(year, station) with a partial hash aggregate, a table bounded by years times
stations. Ties, join-backs and the one-station pick all run on that small
table, so the readings are scanned once and no window ever holds a whole
year of readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.calendar import year_col
from isobar.operators.filters import filter_years
from isobar.operators.joins import rows_at_extreme
from isobar.operators.ranking import top_and_bottom
from isobar.session import new_work_dir
from isobar.sources.sinks import reported
from isobar.sources.tables import WeatherTables

YEARS = (1950, 2014)


def _station_year_extreme(temps: DataFrame, years, kind: str) -> DataFrame:
    src = filter_years(temps.where(F.col("temperature").isNotNull()), *years)
    agg = F.max("temperature") if kind == "max" else F.min("temperature")
    return src.groupBy(year_col().alias("year"), "station").agg(agg.alias("temperature"))


def yearly_extreme_stations(temps: DataFrame, years=YEARS, kind: str = "max") -> DataFrame:
    """Every station that reached its year's max (or min) temperature, once per year.

    Output ``year, station, temperature``; all tied stations appear.
    """
    per_station = _station_year_extreme(temps, years, kind)
    tied = rows_at_extreme(per_station, ["year"], "temperature", kind, bounded_groups=True)
    return tied.select("year", "station", "temperature")


def yearly_extreme_temperature(temps: DataFrame, years=YEARS, kind: str = "max") -> DataFrame:
    """One row per year: the extreme temperature and one station that recorded it.

    Among tied stations the smallest id (as text) is reported.
    """
    tied = yearly_extreme_stations(temps, years, kind)
    return (tied.groupBy("year")
                .agg(F.min("station").alias("station"), F.first("temperature").alias("temperature"))
                .select("year", "station", "temperature"))


def yearly_max_temperature(temps: DataFrame, years=YEARS) -> DataFrame:
    """Hottest reading of each year with one station that recorded it."""
    return yearly_extreme_temperature(temps, years, "max")


def yearly_min_temperature(temps: DataFrame, years=YEARS) -> DataFrame:
    """Coldest reading of each year with one station that recorded it."""
    return yearly_extreme_temperature(temps, years, "min")


def yearly_max_stations(temps: DataFrame, years=YEARS) -> DataFrame:
    """Every station that reached its year's highest temperature."""
    return yearly_extreme_stations(temps, years, "max")


def yearly_min_stations(temps: DataFrame, years=YEARS) -> DataFrame:
    """Every station that reached its year's lowest temperature."""
    return yearly_extreme_stations(temps, years, "min")


def yearly_temperature_extremes(temps: DataFrame, years=YEARS) -> DataFrame:
    """Highest and lowest temperature of each year."""
    src = filter_years(temps.where(F.col("temperature").isNotNull()), *years)
    return (src.groupBy(year_col().alias("year"))
               .agg(F.max("temperature").alias("max_temperature"),
                    F.min("temperature").alias("min_temperature")))


def station_temperature_extremes(temps: DataFrame) -> DataFrame:
    """All-time max and min temperature and reading count per station."""
    return (temps.where(F.col("temperature").isNotNull())
                 .groupBy("station")
                 .agg(F.max("temperature").alias("max_temperature"),
                      F.min("temperature").alias("min_temperature"),
                      F.count(F.lit(1)).alias("n_readings")))


def station_yearly_summary(temps: DataFrame) -> DataFrame:
    """Per station and year: count, min, max and mean temperature."""
    return (temps.where(F.col("temperature").isNotNull())
                 .groupBy("station", year_col().alias("year"))
                 .agg(F.count(F.lit(1)).alias("n_readings"),
                      F.min("temperature").alias("min_temperature"),
                      F.max("temperature").alias("max_temperature"),
                      F.avg("temperature").alias("mean_temperature")))


def station_daily_temperature(temps: DataFrame) -> DataFrame:
    """Per station and day: count, min, max and mean temperature."""
    return (temps.where(F.col("temperature").isNotNull())
                 .groupBy("station", "date")
                 .agg(F.count(F.lit(1)).alias("n_readings"),
                      F.min("temperature").alias("min_temperature"),
                      F.max("temperature").alias("max_temperature"),
                      F.avg("temperature").alias("mean_temperature")))


def temperature_top_and_bottom(temps: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest and lowest readings, ties broken by station, date, time."""
    out = top_and_bottom(temps.select("station", "date", "time", "temperature"),
                         "temperature", k, tie_breakers=("station", "date", "time"))
    return out.select("end", "rank", "station", "date", "time", "temperature", "n_ranked")


# Entry points over a folder of tables.

def run_yearly_max_temperature(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Written as text twice, the second time with the hottest year first."""
    folder = folder or new_work_dir(spark, "yearly-max")
    found = reported(yearly_max_temperature(WeatherTables(spark, tables_dir).temperature), "yearly_max", folder)
    reported(found, "yearly_max_sorted", folder, ["temperature", "year"], [True, False])
    return found


def run_yearly_min_temperature(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Written as text twice, the second time with the coldest year first."""
    folder = folder or new_work_dir(spark, "yearly-min")
    found = reported(yearly_min_temperature(WeatherTables(spark, tables_dir).temperature), "yearly_min", folder)
    reported(found, "yearly_min_sorted", folder, ["temperature", "year"], [False, False])
    return found


def run_yearly_max_stations(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    return reported(yearly_max_stations(WeatherTables(spark, tables_dir).temperature), "yearly_max_stations", folder)


def run_yearly_min_stations(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    return reported(yearly_min_stations(WeatherTables(spark, tables_dir).temperature), "yearly_min_stations", folder)


def run_yearly_temperature_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_temperature_extremes(WeatherTables(spark, tables_dir).temperature)


def run_station_temperature_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_temperature_extremes(WeatherTables(spark, tables_dir).temperature)


def run_station_yearly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_yearly_summary(WeatherTables(spark, tables_dir).temperature)


def run_station_daily_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_daily_temperature(WeatherTables(spark, tables_dir).temperature)


def run_temperature_top_and_bottom(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature_top_and_bottom(WeatherTables(spark, tables_dir).temperature)


# Reference SQL (DuckDB, over views named after the tables).

_YEARLY_EXTREME_STATIONS_SQL = """
WITH r AS (
  SELECT CAST(year(date) AS INTEGER) AS year, station, temperature
  FROM temperature_readings
  WHERE temperature IS NOT NULL AND date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'),
e AS (SELECT year, {agg}(temperature) AS t FROM r GROUP BY year)
SELECT DISTINCT r.year, r.station, r.temperature
FROM r JOIN e ON r.year = e.year AND r.temperature = e.t
"""

YEARLY_MAX_STATIONS_SQL = _YEARLY_EXTREME_STATIONS_SQL.format(agg="max")
YEARLY_MIN_STATIONS_SQL = _YEARLY_EXTREME_STATIONS_SQL.format(agg="min")

YEARLY_MAX_TEMPERATURE_SQL = (
    "SELECT year, min(station) AS station, any_value(temperature) AS temperature FROM ("
    + YEARLY_MAX_STATIONS_SQL + ") GROUP BY year")
YEARLY_MIN_TEMPERATURE_SQL = (
    "SELECT year, min(station) AS station, any_value(temperature) AS temperature FROM ("
    + YEARLY_MIN_STATIONS_SQL + ") GROUP BY year")

YEARLY_TEMPERATURE_EXTREMES_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, max(temperature) AS max_temperature,
       min(temperature) AS min_temperature
FROM temperature_readings
WHERE temperature IS NOT NULL AND date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
GROUP BY 1
"""

STATION_TEMPERATURE_EXTREMES_SQL = """
SELECT station, max(temperature) AS max_temperature, min(temperature) AS min_temperature,
       count(*) AS n_readings
FROM temperature_readings WHERE temperature IS NOT NULL GROUP BY station
"""

STATION_YEARLY_SUMMARY_SQL = """
SELECT station, CAST(year(date) AS INTEGER) AS year, count(*) AS n_readings,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature
FROM temperature_readings WHERE temperature IS NOT NULL GROUP BY 1, 2
"""

STATION_DAILY_TEMPERATURE_SQL = """
SELECT station, date, count(*) AS n_readings, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, avg(temperature) AS mean_temperature
FROM temperature_readings WHERE temperature IS NOT NULL GROUP BY 1, 2
"""

TEMPERATURE_TOP_AND_BOTTOM_SQL = """
WITH r AS (SELECT station, date, time, temperature FROM temperature_readings
           WHERE temperature IS NOT NULL),
ranked AS (
  SELECT 'top' AS "end",
         CAST(row_number() OVER (ORDER BY temperature DESC, station, date, time) AS INTEGER) AS rank,
         station, date, time, temperature FROM r
  UNION ALL
  SELECT 'bottom' AS "end",
         CAST(row_number() OVER (ORDER BY temperature ASC, station, date, time) AS INTEGER) AS rank,
         station, date, time, temperature FROM r)
SELECT "end", rank, station, date, time, temperature, (SELECT count(*) FROM r) AS n_ranked
FROM ranked WHERE rank <= 10
"""
