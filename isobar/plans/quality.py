"""Data-quality reports over readings, the station catalogue and region lists.

The readings are always reduced by a grouped aggregate (partial aggregation
first) before they meet a dimension table, and dimension tables join by a
size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.text import has_edge_space, trim_space
from isobar.operators.joins import checked_broadcast
from isobar.sources.tables import WeatherTables

# Physically plausible ranges, ends inclusive: degrees Celsius and mm.
TEMPERATURE_RANGE = (-60.0, 45.0)
PRECIPITATION_RANGE = (0.0, 300.0)


def repeated_reading_keys(temps: DataFrame) -> DataFrame:
    """Keys (station, date, time) occurring in two or more rows, with their
    row count and number of distinct (temperature, quality) versions.

    Two grouped aggregates: versions first (nulls group together, so a null
    counts as a value), then keys. Keys are nearly unique, so map-side
    partial aggregation would not reduce anything; the readings are instead
    hash-partitioned once by key, which satisfies both aggregates and saves a
    second shuffle. Hashing on the full key spreads a busy station evenly.
    """
    versions = (temps.repartition("station", "date", "time")
                     .groupBy("station", "date", "time", "temperature", "quality")
                     .agg(F.count(F.lit(1)).alias("n")))
    return (versions.groupBy("station", "date", "time")
                    .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
                    .where(F.col("n_rows") > 1))


def distinct_readings(temps: DataFrame) -> DataFrame:
    """Readings with exact repeated rows removed (all five columns, nulls equal)."""
    return temps.distinct()


def readings_without_station(temps: DataFrame, precip: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids with readings but no catalogue entry, with row counts per table."""
    t = temps.groupBy("station").agg(F.count(F.lit(1)).alias("n_temperature_rows"))
    p = precip.groupBy("station").agg(F.count(F.lit(1)).alias("n_precipitation_rows"))
    counts = (t.join(p, "station", "full_outer")
               .select("station",
                       F.coalesce("n_temperature_rows", F.lit(0)).cast("long").alias("n_temperature_rows"),
                       F.coalesce("n_precipitation_rows", F.lit(0)).cast("long").alias("n_precipitation_rows")))
    known = checked_broadcast(stations.select("station"))
    return counts.join(known, "station", "left_anti")


def readings_outside_station_period(temps: DataFrame, stations: DataFrame) -> DataFrame:
    """Per catalogued station, rows dated before its declared start or after its
    declared end (a null end means no end). Only stations with such rows appear.

    Readings are first counted per (station, date), a table bounded by the
    calendar, and only those counts meet the catalogue.
    """
    per_day = temps.groupBy("station", "date").agg(F.count(F.lit(1)).alias("n"))
    period = checked_broadcast(stations.select(
        "station",
        F.to_date("readings_from").alias("first_day"),
        F.to_date("readings_to").alias("last_day")))
    joined = per_day.join(period, "station", "inner")
    early = F.col("date") < F.col("first_day")
    late = F.col("last_day").isNotNull() & (F.col("date") > F.col("last_day"))
    return (joined.groupBy("station")
                  .agg(F.sum(F.when(early, F.col("n")).otherwise(0)).cast("long").alias("n_early"),
                       F.sum(F.when(late, F.col("n")).otherwise(0)).cast("long").alias("n_late"))
                  .where((F.col("n_early") > 0) | (F.col("n_late") > 0)))


def implausible_readings(temps: DataFrame, precip: DataFrame,
                         temperature_range=TEMPERATURE_RANGE,
                         precipitation_range=PRECIPITATION_RANGE) -> DataFrame:
    """Rows whose non-null value lies outside its plausible range, one per row."""
    def outside(df, measure, kind, bounds):
        v = F.col(measure)
        return (df.where(v.isNotNull() & ~v.between(F.lit(bounds[0]), F.lit(bounds[1])))
                  .select(F.lit(kind).alias("kind"), "station", "date", "time",
                          v.alias("value"), "quality"))
    return (outside(temps, "temperature", "temperature", temperature_range)
            .unionByName(outside(precip, "precipitation", "precipitation", precipitation_range)))


def station_catalogue_problems(stations: DataFrame, temps: DataFrame, precip: DataFrame) -> DataFrame:
    """(station, problem) pairs: missing_coordinates, reversed_period, no_readings."""
    missing = (stations.where(F.col("latitude").isNull() | F.col("longitude").isNull())
                       .select("station", F.lit("missing_coordinates").alias("problem")))
    reversed_ = (stations.where(F.col("readings_to") < F.col("readings_from"))
                         .select("station", F.lit("reversed_period").alias("problem")))
    seen = (temps.select("station").distinct()
            .unionByName(precip.select("station").distinct()))
    silent = (stations.select("station").join(seen, "station", "left_anti")
                      .select("station", F.lit("no_readings").alias("problem")))
    return missing.unionByName(reversed_).unionByName(silent).distinct()


def region_station_sets(region_stations: DataFrame, stations: DataFrame) -> DataFrame:
    """Clean membership: one row per (region, trimmed station id) with the times
    listed and whether the station is catalogued."""
    listed = (region_stations.select("region", trim_space("station").alias("station"))
                             .groupBy("region", "station")
                             .agg(F.count(F.lit(1)).alias("listed")))
    known = checked_broadcast(stations.select("station").distinct()
                              .withColumn("catalogued", F.lit(True)))
    return (listed.join(known, "station", "left")
                  .select("region", "station", "listed",
                          F.coalesce("catalogued", F.lit(False)).alias("catalogued")))


def region_list_problems(region_stations: DataFrame, stations: DataFrame) -> DataFrame:
    """Per region: entries, distinct stations, repeated entries, untrimmed ids,
    stations missing from the catalogue and stations shared with other regions."""
    entries = region_stations.select("region", trim_space("station").alias("station"),
                                     has_edge_space("station").alias("untrimmed"))
    per_region = (entries.groupBy("region")
                         .agg(F.count(F.lit(1)).alias("n_entries"),
                              F.count_if(F.col("untrimmed")).alias("n_untrimmed")))
    sets = entries.select("region", "station").distinct()
    n_regions = sets.groupBy("station").agg(F.count(F.lit(1)).alias("n_regions"))
    known = checked_broadcast(stations.select("station").distinct()
                              .withColumn("catalogued", F.lit(True)))
    flags = (sets.join(n_regions, "station", "inner")
                 .join(known, "station", "left")
                 .groupBy("region")
                 .agg(F.count(F.lit(1)).alias("n_stations"),
                      F.count_if(F.col("catalogued").isNull()).alias("n_not_catalogued"),
                      F.count_if(F.col("n_regions") > 1).alias("n_shared")))
    return (per_region.join(flags, "region", "inner")
                      .select("region", "n_entries", "n_stations",
                              (F.col("n_entries") - F.col("n_stations")).alias("n_repeated"),
                              "n_untrimmed", "n_not_catalogued", "n_shared"))


def run_repeated_reading_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_reading_keys(WeatherTables(spark, tables_dir).temperature)


def run_distinct_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_readings(WeatherTables(spark, tables_dir).temperature)


def run_readings_without_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = WeatherTables(spark, tables_dir)
    return readings_without_station(t.temperature, t.precipitation, t.stations)


def run_readings_outside_station_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = WeatherTables(spark, tables_dir)
    return readings_outside_station_period(t.temperature, t.stations)


def run_implausible_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = WeatherTables(spark, tables_dir)
    return implausible_readings(t.temperature, t.precipitation)


def run_station_catalogue_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = WeatherTables(spark, tables_dir)
    return station_catalogue_problems(t.stations, t.temperature, t.precipitation)


def run_region_station_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = WeatherTables(spark, tables_dir)
    return region_station_sets(t.region_stations, t.stations)


def run_region_list_problems(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = WeatherTables(spark, tables_dir)
    return region_list_problems(t.region_stations, t.stations)


# Reference SQL (DuckDB, over views named after the tables).

REPEATED_READING_KEYS_SQL = """
SELECT station, date, time, count(*) AS n_rows,
       count(DISTINCT (temperature, quality)) AS n_versions
FROM temperature_readings GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

DISTINCT_READINGS_SQL = "SELECT DISTINCT * FROM temperature_readings"

READINGS_WITHOUT_STATION_SQL = """
WITH t AS (SELECT station, count(*) AS n FROM temperature_readings GROUP BY 1),
p AS (SELECT station, count(*) AS n FROM precipitation_readings GROUP BY 1)
SELECT coalesce(t.station, p.station) AS station, coalesce(t.n, 0) AS n_temperature_rows,
       coalesce(p.n, 0) AS n_precipitation_rows
FROM t FULL OUTER JOIN p ON t.station = p.station
WHERE coalesce(t.station, p.station) NOT IN (SELECT station FROM stations)
"""

READINGS_OUTSIDE_STATION_PERIOD_SQL = """
SELECT r.station,
       count(*) FILTER (WHERE r.date < CAST(s.readings_from AS DATE)) AS n_early,
       count(*) FILTER (WHERE s.readings_to IS NOT NULL AND r.date > CAST(s.readings_to AS DATE)) AS n_late
FROM temperature_readings r JOIN stations s ON r.station = s.station
GROUP BY r.station
HAVING n_early > 0 OR n_late > 0
"""

IMPLAUSIBLE_READINGS_SQL = """
SELECT 'temperature' AS kind, station, date, time, temperature AS value, quality
FROM temperature_readings WHERE temperature NOT BETWEEN -60.0 AND 45.0
UNION ALL
SELECT 'precipitation' AS kind, station, date, time, precipitation AS value, quality
FROM precipitation_readings WHERE precipitation NOT BETWEEN 0.0 AND 300.0
"""

STATION_CATALOGUE_PROBLEMS_SQL = """
SELECT station, 'missing_coordinates' AS problem FROM stations
WHERE latitude IS NULL OR longitude IS NULL
UNION
SELECT station, 'reversed_period' FROM stations WHERE readings_to < readings_from
UNION
SELECT station, 'no_readings' FROM stations
WHERE station NOT IN (SELECT station FROM temperature_readings)
  AND station NOT IN (SELECT station FROM precipitation_readings)
"""

REGION_STATION_SETS_SQL = """
SELECT region, trim(r.station) AS station, count(*) AS listed,
       bool_or(s.station IS NOT NULL) AS catalogued
FROM region_stations r LEFT JOIN stations s ON trim(r.station) = s.station
GROUP BY 1, 2
"""

REGION_LIST_PROBLEMS_SQL = """
WITH e AS (SELECT region, trim(station) AS station, station <> trim(station) AS untrimmed
           FROM region_stations),
sets AS (SELECT DISTINCT region, station FROM e),
nr AS (SELECT station, count(*) AS n_regions FROM sets GROUP BY 1)
SELECT region,
       (SELECT count(*) FROM e WHERE e.region = r.region) AS n_entries,
       count(*) AS n_stations,
       (SELECT count(*) FROM e WHERE e.region = r.region) - count(*) AS n_repeated,
       (SELECT count(*) FROM e WHERE e.region = r.region AND untrimmed) AS n_untrimmed,
       count(*) FILTER (WHERE station NOT IN (SELECT station FROM stations)) AS n_not_catalogued,
       count(*) FILTER (WHERE n_regions > 1) AS n_shared
FROM sets r JOIN nr USING (station)
GROUP BY region
"""
