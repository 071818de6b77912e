"""Streaming jobs end equal to their batch counterparts, and resume without
double counting when new files arrive after a stop."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from isobar import schemas
from isobar.plans import deliveries, extremes, monthly, precipitation
from isobar.sources.tables import WeatherTables
from isobar.streaming import aggregates, pipelines
from isobar.streaming.aggregates import StationDailyExtremes, YearlyRecordStations
from isobar.streaming.common import read_stream, run_to_end
from tests.compare import assert_same_rows, spark_rows


def rows(df):
    return spark_rows(df)[1]


def test_stream_station_daily_extremes_equals_batch(spark, odd_dir):
    got = aggregates.run_stream_station_daily_extremes(spark, odd_dir)
    want = extremes.run_station_daily_temperature(spark, odd_dir).drop("mean_temperature")
    assert got.columns == want.columns
    assert_same_rows(rows(got), rows(want))


def test_stream_monthly_readings_above_equals_batch(spark, odd_dir):
    got = aggregates.run_stream_monthly_readings_above(spark, odd_dir)
    want = monthly.run_monthly_readings_above(spark, odd_dir)
    assert_same_rows(rows(got), rows(want))


def test_stream_daily_precipitation_equals_batch(spark, odd_dir):
    got = aggregates.run_stream_daily_precipitation_totals(spark, odd_dir)
    want = precipitation.run_station_daily_precipitation(spark, odd_dir)
    assert_same_rows(rows(got), rows(want))


def test_stream_regional_precipitation_equals_batch(spark, odd_dir):
    got = aggregates.run_stream_regional_monthly_precipitation(spark, odd_dir)
    want = precipitation.run_regional_monthly_precipitation(spark, odd_dir)
    assert_same_rows(rows(got), rows(want))


def test_stream_heat_alerts_match_daily_maxima(spark, odd_dir):
    got = aggregates.run_stream_heat_alerts(spark, odd_dir)
    temps = WeatherTables(spark, odd_dir).temperature.where(F.col("temperature").isNotNull())
    want = (temps.groupBy("station", "date")
                 .agg(F.max("temperature").alias("max_temperature"),
                      F.count_if(F.col("temperature") > 30.0).alias("n_above"))
                 .where(F.col("n_above") > 0))
    assert_same_rows(rows(got), rows(want))


def test_stream_dedupe_keeps_one_row_per_key(spark, odd_dir):
    got = pipelines.run_stream_dedupe_readings(spark, odd_dir)
    temps = WeatherTables(spark, odd_dir).temperature
    assert got.count() == temps.select("station", "date", "time").distinct().count()
    assert got.select("station", "date", "time").distinct().count() == got.count()
    # every output row is one of the input rows
    assert got.exceptAll(temps).count() == 0


def test_stream_load_deliveries_equals_both_loads(spark, small_dir):
    got = pipelines.run_stream_load_deliveries(spark, small_dir)
    t = deliveries.run_load_temperature_deliveries(spark, small_dir)
    p = deliveries.run_load_precipitation_deliveries(spark, small_dir)
    want = (t.select(F.lit("temperature").alias("kind"), "file", "line_number", "station", "date",
                     "time", F.col("temperature").alias("value"), "quality")
            .unionByName(p.select(F.lit("precipitation").alias("kind"), "file", "line_number",
                                  "station", "date", "time", F.col("precipitation").alias("value"),
                                  "quality")))
    assert_same_rows(rows(got), rows(want))


def test_stream_resumes_without_double_counting(spark, tiny_dir):
    """Split the readings into three files; stream two, stop, add the third,
    restart from the checkpoint: the result equals the batch answer."""
    temps = WeatherTables(spark, tiny_dir).temperature
    parts = temps.randomSplit([1.0, 1.0, 1.0], seed=7)
    source = tempfile.mkdtemp(prefix="isobar-src-")
    work = tempfile.mkdtemp(prefix="isobar-work-")
    parts[0].write.mode("append").parquet(source)
    parts[1].write.mode("append").parquet(source)
    stream = read_stream(spark, source, schemas.TEMPERATURE, max_files_per_trigger=1)
    job = StationDailyExtremes(spark, work)
    run_to_end(job.start(stream))
    parts[2].write.mode("append").parquet(source)
    job2 = StationDailyExtremes(spark, work)
    run_to_end(job2.start(read_stream(spark, source, schemas.TEMPERATURE, max_files_per_trigger=1)))
    want = extremes.station_daily_temperature(temps).drop("mean_temperature")
    assert_same_rows(rows(job2.result()), rows(want))


def test_record_stations_survive_a_restart(spark, tmp_path):
    """Ties, an overtaken station and a late reading, with a stop before each file."""
    day = dt.date(1999, 7, 1)
    files = [[("1", day, 30.0), ("2", day, 30.0), ("3", day, -5.0)], [("4", day, 31.0), ("3", dt.date(2014, 1, 1), 0.0)],
             [("5", day, 31.0), ("4", day, 31.0), ("1", day, None), ("6", day, -5.0), ("7", dt.date(1949, 1, 1), 99.0)]]
    for file in files:
        rows_now = [(station, date, "12:00:00", temperature, "G") for station, date, temperature in file]
        spark.createDataFrame(rows_now, schemas.TEMPERATURE).coalesce(1).write.mode("append").parquet(f"{tmp_path}/source")
        job = YearlyRecordStations(spark, f"{tmp_path}/work")
        run_to_end(job.start(read_stream(spark, f"{tmp_path}/source", schemas.TEMPERATURE, max_files_per_trigger=1)))
    assert sorted(map(tuple, job.result().collect())) == [
        ("max", 1999, "4", 31.0), ("max", 1999, "5", 31.0), ("max", 2014, "3", 0.0),
        ("min", 1999, "3", -5.0), ("min", 1999, "6", -5.0), ("min", 2014, "3", 0.0)]


def test_stream_dedupe_finds_late_repeats_in_what_has_passed(spark, tmp_path):
    def arrive(*readings):
        days = [(station, dt.date(2000, 1, day), "06:00:00", value, "G") for station, day, value in readings]
        spark.createDataFrame(days, schemas.TEMPERATURE).coalesce(1).write.mode("append").parquet(str(tmp_path / "source"))
        run_to_end(job.start(read_stream(spark, str(tmp_path / "source"), schemas.TEMPERATURE)))
        return sorted((r.station, r.date.day, r.temperature) for r in job.result().collect())

    job = pipelines.DedupeReadings(spark, str(tmp_path / "job"))
    assert arrive(("1", 1, 5.0), ("1", 1, 5.0), ("2", 3, 6.0)) == [("1", 1, 5.0), ("2", 3, 6.0)]
    assert arrive(("1", 1, 7.0), ("1", 2, 8.0), ("1", 2, 8.0)) == [("1", 1, 5.0), ("1", 2, 8.0), ("2", 3, 6.0)]
    assert not (tmp_path / "job" / "checkpoint" / "state").exists()  # keys are kept once
