"""Running aggregates over reading streams.

Each job is a class with ``start`` (begin or resume the query from its
checkpoint) and ``result`` (the current answer, read from the sink). The
checkpoint and sink folders are arguments, so a restarted job resumes where
it stopped without double counting. ``run_*`` entry points stream a table
folder to the end and return the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from isobar import schemas
from isobar.functions.calendar import in_years, month_col, year_col
from isobar.operators.aggregates import EXACT_TYPE
from isobar.operators.joins import checked_broadcast, region_members, rows_at_extreme
from isobar.session import new_work_dir
from isobar.sources.tables import WeatherTables, table_path
from isobar.streaming.common import latest_per_key, read_stream, run_to_end, start_changelog


class RunningAggregate:
    """An update-mode streaming aggregate with a changelog sink."""

    keys: list[str] = []
    result_schema: T.StructType = T.StructType([])

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.sink = f"{work_dir}/sink"
        self.checkpoint = f"{work_dir}/checkpoint"

    def updates(self, stream: DataFrame) -> DataFrame:
        raise NotImplementedError

    def start(self, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        return start_changelog(self.updates(stream), self.sink, self.checkpoint, available_now)

    def result(self) -> DataFrame:
        return self.finish(latest_per_key(self.spark, self.sink, self.keys, self.state_schema()))

    def state_schema(self) -> T.StructType:
        return self.result_schema

    def finish(self, latest: DataFrame) -> DataFrame:
        return latest


class StationDailyExtremes(RunningAggregate):
    """Per (station, date): readings, min and max temperature; late rows count
    for their own day."""

    keys = ["station", "date"]
    result_schema = T.StructType([
        T.StructField("station", T.StringType()), T.StructField("date", T.DateType()),
        T.StructField("n_readings", T.LongType()), T.StructField("min_temperature", T.DoubleType()),
        T.StructField("max_temperature", T.DoubleType())])

    def updates(self, stream: DataFrame) -> DataFrame:
        return (stream.where(F.col("temperature").isNotNull())
                      .groupBy("station", "date")
                      .agg(F.count(F.lit(1)).alias("n_readings"),
                           F.min("temperature").alias("min_temperature"),
                           F.max("temperature").alias("max_temperature")))


class MonthlyReadingsAbove(RunningAggregate):
    """Readings strictly above a threshold per (year, month) within a year range."""

    keys = ["year", "month"]
    result_schema = T.StructType([
        T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
        T.StructField("n_readings", T.LongType())])

    def __init__(self, spark, work_dir, threshold: float = 10.0, years=(1950, 2014)):
        super().__init__(spark, work_dir)
        self.threshold, self.years = threshold, years

    def updates(self, stream: DataFrame) -> DataFrame:
        return (stream.where(in_years(*self.years) & (F.col("temperature") > F.lit(self.threshold)))
                      .groupBy(year_col().alias("year"), month_col().alias("month"))
                      .agg(F.count(F.lit(1)).alias("n_readings")))


class DailyPrecipitationTotals(RunningAggregate):
    """Exact daily precipitation total and reading count per (station, date)."""

    keys = ["station", "date"]
    result_schema = T.StructType([
        T.StructField("station", T.StringType()), T.StructField("date", T.DateType()),
        T.StructField("total_precipitation", T.DoubleType()), T.StructField("n_readings", T.LongType())])

    def updates(self, stream: DataFrame) -> DataFrame:
        return (stream.where(F.col("precipitation").isNotNull())
                      .groupBy("station", "date")
                      .agg(F.sum(F.col("precipitation").cast(EXACT_TYPE)).cast("double")
                            .alias("total_precipitation"),
                           F.count(F.lit(1)).alias("n_readings")))


class HeatAlerts(RunningAggregate):
    """One alert per (station, date) with a reading strictly above the threshold,
    updated as later rows of that day arrive."""

    keys = ["station", "date"]
    result_schema = T.StructType([
        T.StructField("station", T.StringType()), T.StructField("date", T.DateType()),
        T.StructField("max_temperature", T.DoubleType()), T.StructField("n_above", T.LongType())])

    def __init__(self, spark, work_dir, threshold: float = 30.0):
        super().__init__(spark, work_dir)
        self.threshold = threshold

    def updates(self, stream: DataFrame) -> DataFrame:
        day = (stream.where(F.col("temperature").isNotNull())
                     .groupBy("station", "date")
                     .agg(F.max("temperature").alias("max_temperature"),
                          F.count_if(F.col("temperature") > F.lit(self.threshold)).alias("n_above")))
        return day.where(F.col("n_above") > 0)


class YearlyRecordStations(RunningAggregate):
    """Every station that shares its year's highest or lowest temperature.

    State holds each station's extremes of each year, so a year's readings are
    reduced before they meet and a reading counts however late it comes. Which
    stations hold the records is settled when the result is read.
    """

    keys = ["year", "station"]

    def __init__(self, spark, work_dir, years=(1950, 2014)):
        super().__init__(spark, work_dir)
        self.years = years

    def state_schema(self) -> T.StructType:
        return T.StructType.fromDDL("year int, station string, max double, min double")

    def updates(self, stream: DataFrame) -> DataFrame:
        return (stream.where(in_years(*self.years) & F.col("temperature").isNotNull())
                      .groupBy(year_col().alias("year"), "station")
                      .agg(F.max("temperature").alias("max"), F.min("temperature").alias("min")))

    def finish(self, latest: DataFrame) -> DataFrame:
        held = [rows_at_extreme(latest.select(F.lit(kind).alias("extreme"), "year", "station", F.col(kind).alias("temperature")),
                                ["year"], "temperature", kind, bounded_groups=True) for kind in ("max", "min")]
        return held[0].unionByName(held[1])


class RegionalMonthlyPrecipitation(RunningAggregate):
    """Running mean of the region's station monthly totals.

    The stream is joined with the static membership (broadcast), exact totals
    are kept per (station, year, month) in state, and the mean over reporting
    stations is taken when the result is read.
    """

    keys = ["station", "year", "month"]
    result_schema = T.StructType([
        T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType()),
        T.StructField("mean_precipitation", T.DoubleType())])

    def __init__(self, spark, work_dir, region_stations: DataFrame, region: str = "Lundmark",
                 years=(1993, 2016)):
        super().__init__(spark, work_dir)
        self.members = region_members(region_stations, region).select("station")
        self.years = years

    def state_schema(self) -> T.StructType:
        return T.StructType([
            T.StructField("station", T.StringType()), T.StructField("year", T.IntegerType()),
            T.StructField("month", T.IntegerType()), T.StructField("total", T.DoubleType())])

    def updates(self, stream: DataFrame) -> DataFrame:
        rows = (stream.where(in_years(*self.years) & F.col("precipitation").isNotNull())
                      .join(checked_broadcast(self.members), "station", "left_semi"))
        return (rows.groupBy("station", year_col().alias("year"), month_col().alias("month"))
                    .agg(F.sum(F.col("precipitation").cast(EXACT_TYPE)).cast("double").alias("total")))

    def finish(self, latest: DataFrame) -> DataFrame:
        return latest.groupBy("year", "month").agg(F.avg("total").alias("mean_precipitation"))


def _run(job: RunningAggregate, stream: DataFrame) -> DataFrame:
    run_to_end(job.start(stream))
    return job.result()


def run_stream_station_daily_extremes(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    stream = read_stream(spark, table_path(tables_dir, "temperature_readings"), schemas.TEMPERATURE)
    return _run(StationDailyExtremes(spark, folder or new_work_dir(spark, "stream-daily-extremes")), stream)


def run_stream_monthly_readings_above(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    stream = read_stream(spark, table_path(tables_dir, "temperature_readings"), schemas.TEMPERATURE)
    return _run(MonthlyReadingsAbove(spark, folder or new_work_dir(spark, "stream-monthly-above")), stream)


def run_stream_daily_precipitation_totals(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    stream = read_stream(spark, table_path(tables_dir, "precipitation_readings"), schemas.PRECIPITATION)
    return _run(DailyPrecipitationTotals(spark, folder or new_work_dir(spark, "stream-daily-precip")), stream)


def run_stream_yearly_record_stations(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    stream = read_stream(spark, table_path(tables_dir, "temperature_readings"), schemas.TEMPERATURE)
    return _run(YearlyRecordStations(spark, folder or new_work_dir(spark, "stream-yearly-records")), stream)


def run_stream_heat_alerts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    stream = read_stream(spark, table_path(tables_dir, "temperature_readings"), schemas.TEMPERATURE)
    return _run(HeatAlerts(spark, folder or new_work_dir(spark, "stream-heat-alerts")), stream)


def run_stream_regional_monthly_precipitation(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    stream = read_stream(spark, table_path(tables_dir, "precipitation_readings"), schemas.PRECIPITATION)
    regions = WeatherTables(spark, tables_dir).region_stations
    job = RegionalMonthlyPrecipitation(spark, folder or new_work_dir(spark, "stream-regional-precip"), regions)
    return _run(job, stream)


# Started again with the same ``folder``, each of the jobs above goes on where it stopped.

# Reference SQL (DuckDB, over views named after the tables): the answers the
# running aggregates reach once the whole table has streamed.

STREAM_STATION_DAILY_EXTREMES_SQL = """
SELECT station, date, count(*) AS n_readings, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature
FROM temperature_readings WHERE temperature IS NOT NULL GROUP BY 1, 2
"""

STREAM_HEAT_ALERTS_SQL = """
SELECT station, date, max(temperature) AS max_temperature,
       count(*) FILTER (WHERE temperature > 30.0) AS n_above
FROM temperature_readings WHERE temperature IS NOT NULL GROUP BY 1, 2
HAVING count(*) FILTER (WHERE temperature > 30.0) > 0
"""

STREAM_YEARLY_RECORD_STATIONS_SQL = """
WITH r AS (SELECT CAST(year(date) AS INTEGER) AS year, station, temperature FROM temperature_readings
           WHERE temperature IS NOT NULL AND date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'),
e AS (SELECT year, max(temperature) AS high, min(temperature) AS low FROM r GROUP BY year)
SELECT DISTINCT 'max' AS extreme, year, station, temperature FROM r JOIN e USING (year) WHERE temperature = high
UNION ALL
SELECT DISTINCT 'min' AS extreme, year, station, temperature FROM r JOIN e USING (year) WHERE temperature = low
"""
