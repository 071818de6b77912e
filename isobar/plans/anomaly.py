"""Temperature anomalies against a long-term calendar-month baseline.

Two weightings are offered:

* pooled: every reading weighs the same, in the monthly mean and in the
  baseline;
* station-weighted: each station weighs the same within a year-month, and
  each year weighs the same within the baseline of a calendar month.

Plan shape. The readings are reduced once to one row per (station, year,
month) holding a sum and a count (or a station mean), or straight to one row
per (year, month) where no station level is needed (the pooled single-region
anomaly); the series, the baseline and the region joins all run on that
reduced table, so the readings are scanned once and the membership join of
the all-region analyses sees station-months, not readings.
The baseline period is filtered independently of the reported years.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.functions.calendar import month_col, year_col
from isobar.functions.text import trim_space
from isobar.operators.filters import filter_years
from isobar.operators.joins import checked_broadcast, region_members, restrict_to_region
from isobar.sources.sinks import reported
from isobar.sources.tables import WeatherTables

REGION = "Lundmark"
YEARS = (1950, 2014)
BASELINE = (1950, 1980)


def _span(years, baseline):
    return min(years[0], baseline[0]), max(years[1], baseline[1])


def _in(col: str, bounds) -> F.Column:
    return F.col(col).between(bounds[0], bounds[1])


def station_month_sums(temps: DataFrame, years=None) -> DataFrame:
    """Per (station, year, month): sum and count of non-null temperatures."""
    src = temps.where(F.col("temperature").isNotNull())
    if years is not None:
        src = filter_years(src, *years)
    return (src.groupBy("station", year_col().alias("year"), month_col().alias("month"))
               .agg(F.sum("temperature").alias("t_sum"), F.count(F.lit(1)).alias("t_n")))


def _with_station_mean(sums: DataFrame) -> DataFrame:
    return sums.withColumn("station_mean", F.col("t_sum") / F.col("t_n"))


def _against_baseline(months: DataFrame, keys: list[str], baseline_mean: Callable[[Window], F.Column],
                      years) -> DataFrame:
    """Series of ``years`` with each calendar month's baseline.

    ``months`` is reduced to one row per month, and the baseline is a window over
    it. Two branches with a year filter each would scan the readings twice.
    """
    return (months.withColumn("baseline", baseline_mean(Window.partitionBy(*keys, "month")))
                  .where(_in("year", years) & F.col("baseline").isNotNull())
                  .withColumn("anomaly", F.col("mean_temperature") - F.col("baseline"))
                  .select(*keys, "year", "month", "mean_temperature", "baseline", "anomaly"))


def _pooled(sums: DataFrame, keys: list[str], years, baseline) -> DataFrame:
    """Pooled series and baseline from station-month sums grouped by ``keys``."""
    ym = (sums.groupBy(*keys, "year", "month")
              .agg(F.sum("t_sum").alias("s"), F.sum("t_n").alias("n"))
              .withColumn("mean_temperature", F.col("s") / F.col("n")))
    s, n = (F.sum(F.when(_in("year", baseline), F.col(c))) for c in ("s", "n"))
    return _against_baseline(ym, keys, lambda month: s.over(month) / n.over(month), years)


def _station_weighted(means: DataFrame, keys: list[str], years, baseline) -> DataFrame:
    """Station-weighted series and baseline from station means grouped by ``keys``."""
    ym = (means.groupBy(*keys, "year", "month")
               .agg(F.avg("station_mean").alias("mean_temperature")))
    mean = F.avg(F.when(_in("year", baseline), F.col("mean_temperature")))
    return _against_baseline(ym, keys, mean.over, years)


def _region_rows(temps: DataFrame, region_stations: DataFrame, region: str, span) -> DataFrame:
    members = region_members(region_stations, region)
    return restrict_to_region(filter_years(temps, *span), members)


def regional_anomaly_pooled(temps: DataFrame, region_stations: DataFrame, region: str = REGION,
                            years=YEARS, baseline=BASELINE) -> DataFrame:
    """Region's monthly mean minus its calendar-month baseline, every reading weighing the same.

    Output ``year, month, mean_temperature, baseline, anomaly``; months
    without a baseline are absent.
    """
    span = _span(years, baseline)
    rows = _region_rows(temps, region_stations, region, span).where(F.col("temperature").isNotNull())
    # pooled weighting needs no station level: reduce straight to year-months
    sums = (rows.groupBy(year_col().alias("year"), month_col().alias("month"))
                .agg(F.sum("temperature").alias("t_sum"), F.count(F.lit(1)).alias("t_n")))
    return _pooled(sums, [], years, baseline)


def regional_anomaly_station_weighted(temps: DataFrame, region_stations: DataFrame,
                                      region: str = REGION, years=YEARS,
                                      baseline=BASELINE) -> DataFrame:
    """As the pooled anomaly, but stations weigh the same within a month and
    years weigh the same within the baseline."""
    span = _span(years, baseline)
    means = _with_station_mean(station_month_sums(_region_rows(temps, region_stations, region, span)))
    return _station_weighted(means, [], years, baseline)


def regional_baseline_pooled(temps: DataFrame, region_stations: DataFrame, region: str = REGION,
                             baseline=BASELINE) -> DataFrame:
    """Calendar-month mean over the baseline years, pooling the region's readings.

    Output ``month, baseline, n_readings``.
    """
    rows = _region_rows(temps, region_stations, region, baseline).where(F.col("temperature").isNotNull())
    return (rows.groupBy(month_col().alias("month"))
                .agg(F.avg("temperature").alias("baseline"), F.count(F.lit(1)).alias("n_readings")))


def regional_baseline_station_weighted(temps: DataFrame, region_stations: DataFrame,
                                       region: str = REGION, baseline=BASELINE) -> DataFrame:
    """Calendar-month mean over the baseline years: station means, then year-month
    means, then the mean over years. Output ``month, baseline, n_years``."""
    means = _with_station_mean(station_month_sums(_region_rows(temps, region_stations, region, baseline)))
    ym = means.groupBy("year", "month").agg(F.avg("station_mean").alias("ym_mean"))
    return (ym.groupBy("month")
              .agg(F.avg("ym_mean").alias("baseline"), F.count(F.lit(1)).alias("n_years")))


def regional_monthly_station_mean(temps: DataFrame, region_stations: DataFrame,
                                  region: str = REGION, years=YEARS) -> DataFrame:
    """Region's monthly mean of station means. Output ``year, month, n_stations, mean_temperature``."""
    means = _with_station_mean(station_month_sums(_region_rows(temps, region_stations, region, years)))
    return (means.groupBy("year", "month")
                 .agg(F.count(F.lit(1)).alias("n_stations"),
                      F.avg("station_mean").alias("mean_temperature")))


def _all_region_sums(temps: DataFrame, region_stations: DataFrame, span) -> DataFrame:
    members = checked_broadcast(region_members(region_stations))
    sums = station_month_sums(temps, span)
    return sums.join(members, "station", "inner")


def all_regions_anomaly_pooled(temps: DataFrame, region_stations: DataFrame, years=YEARS,
                               baseline=BASELINE) -> DataFrame:
    """Pooled anomaly of every region in one pass over the readings."""
    sums = _all_region_sums(temps, region_stations, _span(years, baseline))
    return _pooled(sums, ["region"], years, baseline)


def all_regions_anomaly_station_weighted(temps: DataFrame, region_stations: DataFrame,
                                         years=YEARS, baseline=BASELINE) -> DataFrame:
    """Station-weighted anomaly of every region in one pass over the readings."""
    means = _with_station_mean(_all_region_sums(temps, region_stations, _span(years, baseline)))
    return _station_weighted(means, ["region"], years, baseline)


def station_monthly_anomaly(temps: DataFrame, years=YEARS, baseline=BASELINE) -> DataFrame:
    """Each station's monthly mean minus its own pooled calendar-month baseline."""
    sums = station_month_sums(temps, _span(years, baseline))
    return _pooled(sums, ["station"], years, baseline)


def regional_warming_trend(temps: DataFrame, region_stations: DataFrame) -> DataFrame:
    """Degrees per decade by which each region warms: ``region, n_months, trend_per_decade``.

    The slope of a straight line through the region's monthly anomalies, which
    are means over its stations' own. Regions with one month have no line.
    """
    members = region_stations.select("region", trim_space("station").alias("station")).distinct()
    months = (station_monthly_anomaly(temps).join(members, "station")
              .groupBy("region", "year", "month").agg(F.avg("anomaly").alias("anomaly")))
    time = F.col("year") + (F.col("month") - 1) / 12
    return (months.groupBy("region")
                  .agg(F.count(F.lit(1)).alias("n_months"), (10 * F.regr_slope("anomaly", time)).alias("trend_per_decade"))
                  .where("n_months > 1"))


def run_regional_anomaly_pooled(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    t = WeatherTables(spark, tables_dir)
    return reported(regional_anomaly_pooled(t.temperature, t.region_stations), "regional_anomaly_pooled", folder)


def run_regional_anomaly_station_weighted(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    t = WeatherTables(spark, tables_dir)
    return reported(regional_anomaly_station_weighted(t.temperature, t.region_stations), "regional_anomaly_station_weighted", folder)


def run_regional_baseline_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = WeatherTables(spark, tables_dir)
    return regional_baseline_pooled(t.temperature, t.region_stations)


def run_regional_baseline_station_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = WeatherTables(spark, tables_dir)
    return regional_baseline_station_weighted(t.temperature, t.region_stations)


def run_regional_monthly_station_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = WeatherTables(spark, tables_dir)
    return regional_monthly_station_mean(t.temperature, t.region_stations)


def run_all_regions_anomaly_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = WeatherTables(spark, tables_dir)
    return all_regions_anomaly_pooled(t.temperature, t.region_stations)


def run_all_regions_anomaly_station_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = WeatherTables(spark, tables_dir)
    return all_regions_anomaly_station_weighted(t.temperature, t.region_stations)


def run_regional_warming_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = WeatherTables(spark, tables_dir)
    return regional_warming_trend(t.temperature, t.region_stations)


def run_station_monthly_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_monthly_anomaly(WeatherTables(spark, tables_dir).temperature)


# Reference SQL (DuckDB, over views named after the tables).

_MEMBERS = "SELECT DISTINCT region, trim(station) AS station FROM region_stations"

_READINGS = """SELECT r.station, CAST(year(r.date) AS INTEGER) AS year,
       CAST(month(r.date) AS INTEGER) AS month, r.temperature
FROM temperature_readings r WHERE r.temperature IS NOT NULL"""

_REGION_READINGS = f"""SELECT m.region, x.* FROM ({_READINGS}) x JOIN ({_MEMBERS}) m
ON x.station = m.station"""

_POOLED = f"""
WITH r AS ({_REGION_READINGS}),
s AS (SELECT region, year, month, avg(temperature) AS mean_temperature FROM r
      WHERE year BETWEEN 1950 AND 2014 GROUP BY 1, 2, 3),
b AS (SELECT region, month, avg(temperature) AS baseline FROM r
      WHERE year BETWEEN 1950 AND 1980 GROUP BY 1, 2)
SELECT s.region, s.year, s.month, s.mean_temperature, b.baseline,
       s.mean_temperature - b.baseline AS anomaly
FROM s JOIN b ON s.region = b.region AND s.month = b.month
"""

_STATION_WEIGHTED = f"""
WITH r AS ({_REGION_READINGS}),
sm AS (SELECT region, station, year, month, avg(temperature) AS station_mean FROM r
       WHERE year BETWEEN 1950 AND 2014 GROUP BY 1, 2, 3, 4),
ym AS (SELECT region, year, month, avg(station_mean) AS mean_temperature FROM sm GROUP BY 1, 2, 3),
b AS (SELECT region, month, avg(mean_temperature) AS baseline FROM ym
      WHERE year BETWEEN 1950 AND 1980 GROUP BY 1, 2)
SELECT ym.region, ym.year, ym.month, ym.mean_temperature, b.baseline,
       ym.mean_temperature - b.baseline AS anomaly
FROM ym JOIN b ON ym.region = b.region AND ym.month = b.month
"""

ALL_REGIONS_ANOMALY_POOLED_SQL = _POOLED
ALL_REGIONS_ANOMALY_STATION_WEIGHTED_SQL = _STATION_WEIGHTED

REGIONAL_ANOMALY_POOLED_SQL = (
    "SELECT year, month, mean_temperature, baseline, anomaly FROM (" + _POOLED
    + ") WHERE region = 'Lundmark'")

REGIONAL_ANOMALY_STATION_WEIGHTED_SQL = (
    "SELECT year, month, mean_temperature, baseline, anomaly FROM (" + _STATION_WEIGHTED
    + ") WHERE region = 'Lundmark'")

REGIONAL_BASELINE_POOLED_SQL = f"""
SELECT month, avg(temperature) AS baseline, count(*) AS n_readings
FROM ({_REGION_READINGS}) WHERE region = 'Lundmark' AND year BETWEEN 1950 AND 1980
GROUP BY month
"""

REGIONAL_BASELINE_STATION_WEIGHTED_SQL = f"""
WITH sm AS (SELECT station, year, month, avg(temperature) AS station_mean
            FROM ({_REGION_READINGS}) WHERE region = 'Lundmark' AND year BETWEEN 1950 AND 1980
            GROUP BY 1, 2, 3),
ym AS (SELECT year, month, avg(station_mean) AS m FROM sm GROUP BY 1, 2)
SELECT month, avg(m) AS baseline, count(*) AS n_years FROM ym GROUP BY month
"""

REGIONAL_MONTHLY_STATION_MEAN_SQL = f"""
WITH sm AS (SELECT station, year, month, avg(temperature) AS station_mean
            FROM ({_REGION_READINGS}) WHERE region = 'Lundmark' AND year BETWEEN 1950 AND 2014
            GROUP BY 1, 2, 3)
SELECT year, month, count(*) AS n_stations, avg(station_mean) AS mean_temperature
FROM sm GROUP BY 1, 2
"""

STATION_MONTHLY_ANOMALY_SQL = f"""
WITH r AS ({_READINGS}),
s AS (SELECT station, year, month, avg(temperature) AS mean_temperature FROM r
      WHERE year BETWEEN 1950 AND 2014 GROUP BY 1, 2, 3),
b AS (SELECT station, month, avg(temperature) AS baseline FROM r
      WHERE year BETWEEN 1950 AND 1980 GROUP BY 1, 2)
SELECT s.station, s.year, s.month, s.mean_temperature, b.baseline,
       s.mean_temperature - b.baseline AS anomaly
FROM s JOIN b ON s.station = b.station AND s.month = b.month
"""

REGIONAL_WARMING_TREND_SQL = f"""
SELECT region, count(*) AS n_months, 10 * regr_slope(anomaly, year + (month - 1) / 12.0) AS trend_per_decade
FROM (SELECT m.region, a.year, a.month, avg(a.anomaly) AS anomaly
      FROM ({STATION_MONTHLY_ANOMALY_SQL}) a
      JOIN (SELECT DISTINCT region, trim(station) AS station FROM region_stations) m USING (station)
      GROUP BY ALL)
GROUP BY region HAVING count(*) > 1
"""
