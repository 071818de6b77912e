"""Precipitation analyses: daily and monthly totals, wettest days, regional means,
and the combined temperature/precipitation band screen.

Daily and monthly totals are exact decimal sums of the values as written
(see ``isobar.operators.aggregates``), so a daily total of exactly 100.0 passes
an inclusive bound and ties between days compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.calendar import year_col
from isobar.operators.aggregates import period_totals
from isobar.operators.filters import filter_band, filter_years
from isobar.operators.joins import checked_broadcast, region_members, restrict_to_region, rows_at_extreme
from isobar.operators.sql import sql_over_views
from isobar.sources.sinks import reported
from isobar.sources.tables import WeatherTables

REGION = "Lundmark"
PRECIP_YEARS = (1993, 2016)
HEAVY_THRESHOLD = 10.0


def station_daily_precipitation(precip: DataFrame) -> DataFrame:
    """Exact total and reading count per (station, date)."""
    return period_totals(precip, "precipitation", "day", "total_precipitation", "n_readings")


def station_monthly_precipitation(precip: DataFrame) -> DataFrame:
    """Exact total and reading count per (station, year, month)."""
    return (period_totals(precip, "precipitation", "month", "total_precipitation", "n_readings")
            .select("station", "year", "month", "total_precipitation", "n_readings"))


def station_wettest_day(precip: DataFrame) -> DataFrame:
    """Each station's highest daily total and every day it occurred.

    The daily table holds at most one row per station and calendar day, so
    the join-back works on a table bounded by the calendar, not the readings.
    """
    daily = period_totals(precip, "precipitation", "day", "max_daily_precipitation")
    return rows_at_extreme(daily, ["station"], "max_daily_precipitation", "max")


def yearly_wettest_days(precip: DataFrame) -> DataFrame:
    """Per year, every station-day whose daily total equals the year's highest."""
    daily = (period_totals(precip, "precipitation", "day", "total_precipitation")
             .withColumn("year", year_col()))
    top = rows_at_extreme(daily, ["year"], "total_precipitation", "max", bounded_groups=True)
    return top.select("year", "station", "date", "total_precipitation")


def heavy_precipitation_days(precip: DataFrame, threshold: float = HEAVY_THRESHOLD) -> DataFrame:
    """Per station and year: days with a total, days whose total reached ``threshold``
    (inclusive), and the largest daily total."""
    daily = period_totals(precip, "precipitation", "day", "total")
    return (daily.groupBy("station", year_col().alias("year"))
                 .agg(F.count(F.lit(1)).alias("n_days"),
                      F.count_if(F.col("total") >= F.lit(float(threshold))).alias("n_heavy_days"),
                      F.max("total").alias("max_daily_precipitation")))


def stations_in_bands(temps: DataFrame, precip: DataFrame, temp_band=(25.0, 30.0),
                      precip_band=(100.0, 200.0)) -> DataFrame:
    """Stations whose all-time max temperature and max daily total both lie in
    their inclusive bands. No year filter; a station must appear in both tables.

    Each side is reduced to one row per station and banded before the join.
    """
    tmax = (temps.where(F.col("temperature").isNotNull())
                 .groupBy("station").agg(F.max("temperature").alias("max_temperature")))
    tmax = filter_band(tmax, "max_temperature", *temp_band)
    daily = period_totals(precip, "precipitation", "day", "__total")
    pmax = daily.groupBy("station").agg(F.max("__total").alias("max_daily_precipitation"))
    pmax = filter_band(pmax, "max_daily_precipitation", *precip_band)
    return (tmax.join(pmax, "station", "inner")
                .select("station", "max_temperature", "max_daily_precipitation"))


def stations_in_bands_sql(spark: SparkSession, temps: DataFrame, precip: DataFrame,
                          temp_band=(25.0, 30.0), precip_band=(100.0, 200.0)) -> DataFrame:
    """``stations_in_bands`` written as a chain of Spark SQL steps over named views.

    The inputs are exposed as views ``temperature_readings`` and
    ``precipitation_readings``; each step's result becomes a view for the next
    one, and Catalyst inlines the chain into a single plan.
    """
    steps = [
        ("station_max_temperature", f"""
            SELECT station, max(temperature) AS max_temperature
            FROM temperature_readings WHERE temperature IS NOT NULL
            GROUP BY station
            HAVING max(temperature) BETWEEN {float(temp_band[0])} AND {float(temp_band[1])}"""),
        ("station_daily_precipitation", """
            SELECT station, date,
                   CAST(sum(CAST(precipitation AS DECIMAL(18, 6))) AS DOUBLE) AS total
            FROM precipitation_readings WHERE precipitation IS NOT NULL
            GROUP BY station, date"""),
        ("station_max_daily_precipitation", f"""
            SELECT station, max(total) AS max_daily_precipitation
            FROM station_daily_precipitation GROUP BY station
            HAVING max(total) BETWEEN {float(precip_band[0])} AND {float(precip_band[1])}"""),
        ("stations_in_bands", """
            SELECT t.station, t.max_temperature, p.max_daily_precipitation
            FROM station_max_temperature t
            JOIN station_max_daily_precipitation p ON t.station = p.station"""),
    ]
    return sql_over_views(spark, {"temperature_readings": temps, "precipitation_readings": precip}, steps)


def regional_monthly_precipitation(precip: DataFrame, region_stations: DataFrame,
                                   region: str = REGION, years=PRECIP_YEARS) -> DataFrame:
    """Mean of the region's station monthly totals; silent stations are left out.

    Members are restricted first (broadcast semi join), then totals are taken.
    """
    members = region_members(region_stations, region)
    src = restrict_to_region(filter_years(precip, *years), members)
    totals = period_totals(src, "precipitation", "month", "total")
    return (totals.groupBy("year", "month")
                  .agg(F.avg("total").alias("mean_precipitation")))


def all_regions_monthly_precipitation(precip: DataFrame, region_stations: DataFrame,
                                      years=PRECIP_YEARS) -> DataFrame:
    """Per region and month: reporting member stations and the mean of their totals.

    Totals are formed per station first (one row per station-month), then
    joined to the membership, so a station in two regions is summed once and
    counted in both.
    """
    members = checked_broadcast(region_members(region_stations))
    totals = period_totals(filter_years(precip, *years), "precipitation", "month", "total")
    return (totals.join(members, "station", "inner")
                  .groupBy("region", "year", "month")
                  .agg(F.count(F.lit(1)).alias("n_stations"),
                       F.avg("total").alias("mean_precipitation")))


def run_station_daily_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_daily_precipitation(WeatherTables(spark, tables_dir).precipitation)


def run_station_monthly_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_monthly_precipitation(WeatherTables(spark, tables_dir).precipitation)


def run_station_wettest_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_wettest_day(WeatherTables(spark, tables_dir).precipitation)


def run_yearly_wettest_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_wettest_days(WeatherTables(spark, tables_dir).precipitation)


def run_heavy_precipitation_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_precipitation_days(WeatherTables(spark, tables_dir).precipitation)


def run_stations_in_bands(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    t = WeatherTables(spark, tables_dir)
    return reported(stations_in_bands(t.temperature, t.precipitation), "stations_in_bands", folder)


def run_stations_in_bands_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = WeatherTables(spark, tables_dir)
    return stations_in_bands_sql(spark, t.temperature, t.precipitation)


def run_regional_monthly_precipitation(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    t = WeatherTables(spark, tables_dir)
    found = regional_monthly_precipitation(t.precipitation, t.region_stations)
    return reported(found, "regional_monthly_precipitation", folder, ["year", "month"])


def run_all_regions_monthly_precipitation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = WeatherTables(spark, tables_dir)
    return all_regions_monthly_precipitation(t.precipitation, t.region_stations)


# Reference SQL (DuckDB, over views named after the tables).

_DAILY = """SELECT station, date,
       CAST(sum(CAST(precipitation AS DECIMAL(18,6))) AS DOUBLE) AS total, count(*) AS n
FROM precipitation_readings WHERE precipitation IS NOT NULL GROUP BY station, date"""

STATION_DAILY_PRECIPITATION_SQL = f"""
SELECT station, date, total AS total_precipitation, n AS n_readings FROM ({_DAILY})
"""

STATION_MONTHLY_PRECIPITATION_SQL = """
SELECT station, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(sum(CAST(precipitation AS DECIMAL(18,6))) AS DOUBLE) AS total_precipitation,
       count(*) AS n_readings
FROM precipitation_readings WHERE precipitation IS NOT NULL GROUP BY 1, 2, 3
"""

STATION_WETTEST_DAY_SQL = f"""
WITH d AS ({_DAILY})
SELECT station, date, total AS max_daily_precipitation FROM d
WHERE total = (SELECT max(total) FROM d d2 WHERE d2.station = d.station)
"""

YEARLY_WETTEST_DAYS_SQL = f"""
WITH d AS (SELECT CAST(year(date) AS INTEGER) AS year, * FROM ({_DAILY}))
SELECT year, station, date, total AS total_precipitation FROM d
WHERE total = (SELECT max(total) FROM d d2 WHERE d2.year = d.year)
"""

HEAVY_PRECIPITATION_DAYS_SQL = f"""
SELECT station, CAST(year(date) AS INTEGER) AS year, count(*) AS n_days,
       count(*) FILTER (WHERE total >= 10.0) AS n_heavy_days, max(total) AS max_daily_precipitation
FROM ({_DAILY}) GROUP BY 1, 2
"""

STATIONS_IN_BANDS_SQL = f"""
WITH t AS (SELECT station, max(temperature) AS max_temperature FROM temperature_readings
           WHERE temperature IS NOT NULL GROUP BY station),
p AS (SELECT station, max(total) AS max_daily_precipitation FROM ({_DAILY}) GROUP BY station)
SELECT t.station, max_temperature, max_daily_precipitation FROM t JOIN p USING (station)
WHERE max_temperature BETWEEN 25 AND 30 AND max_daily_precipitation BETWEEN 100 AND 200
"""

_MEMBERS = """SELECT DISTINCT region, trim(station) AS station FROM region_stations"""

_MONTHLY_TOTALS = """SELECT station, CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month,
       CAST(sum(CAST(precipitation AS DECIMAL(18,6))) AS DOUBLE) AS total
FROM precipitation_readings
WHERE precipitation IS NOT NULL AND date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31'
GROUP BY 1, 2, 3"""

REGIONAL_MONTHLY_PRECIPITATION_SQL = f"""
SELECT year, month, avg(total) AS mean_precipitation
FROM ({_MONTHLY_TOTALS}) t
WHERE station IN (SELECT station FROM ({_MEMBERS}) WHERE region = 'Lundmark')
GROUP BY year, month
"""

ALL_REGIONS_MONTHLY_PRECIPITATION_SQL = f"""
SELECT m.region, t.year, t.month, count(*) AS n_stations, avg(t.total) AS mean_precipitation
FROM ({_MONTHLY_TOTALS}) t JOIN ({_MEMBERS}) m ON t.station = m.station
GROUP BY 1, 2, 3
"""
