"""Jobs on whole stations: wet days, snow, shifts, the archive, zones and the learned forecast."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from isobar.plans import climate_zones, learned_forecast, level_shifts, snow_rain, wet_days
from isobar.sources.arranged import arranged_by_station
from isobar.sources.tables import WeatherTables
from tests.test_plans import plan

DAY = dt.date(2000, 1, 31)
NEXT = dt.date(2000, 2, 1)
TEMPS = "station string, date date, time string, temperature double"
PRECIP = "station string, date date, time string, precipitation double"


def test_wet_days_read_stored_tables_in_place(spark, odd_dir, tmp_path):
    t = WeatherTables(spark, odd_dir)
    temps = arranged_by_station(t.temperature, f"{tmp_path}/t", "wet_days_t", 4)
    precip = arranged_by_station(t.precipitation, f"{tmp_path}/p", "wet_days_p", 4)
    assert sorted(map(str, temps.collect())) == sorted(map(str, t.temperature.collect()))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to send to all tasks
    try:
        plan = wet_days.wet_and_dry_day_temperatures(temps, precip)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    exchanges, joins = ([line for line in plan.splitlines() if word in line] for word in ("Exchange", "SortMergeJoin"))
    assert len(exchanges) == len(joins) == 1
    assert plan.index("Exchange") < plan.index("SortMergeJoin")  # only the monthly sums move


def test_snow_and_rain_by_the_latest_temperature(spark):
    temps = spark.createDataFrame([
        ("a", DAY, "12:00:00", -1.0), ("a", DAY, "13:00:00", 2.0), ("a", DAY, "13:00:00", 0.0), ("a", DAY, "14:00:00", None),
        ("a", NEXT, "06:00:00", 3.0)], TEMPS)
    precip = spark.createDataFrame([
        ("a", DAY, "11:00:00", 1.0),  # before any temperature
        ("a", DAY, "12:00:00", 0.1), ("a", DAY, "12:00:00", 0.2), ("a", DAY, "15:00:00", 4.0),  # 0 degrees is the lower of two
        ("a", NEXT, "01:00:00", 8.0), ("a", NEXT, "01:00:01", 16.0),  # exactly 12 hours, and a second more
        ("a", NEXT, "06:00:00", 32.0), ("a", NEXT, "07:00:00", None), ("b", NEXT, "07:00:00", -1.0)], PRECIP)
    rows = {tuple(r) for r in snow_rain.snow_and_rain_totals(temps, precip).collect()}
    assert rows == {("a", 2000, 1, 4.3, 0.0, 1.0), ("a", 2000, 2, 8.0, 32.0, 16.0), ("b", 2000, 2, 0.0, 0.0, -1.0)}


def test_snow_and_rain_move_each_reading_once(spark, odd_dir):
    t = WeatherTables(spark, odd_dir)
    text = snow_rain.snow_and_rain_totals(t.temperature, t.precipitation)._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange") == 1  # the search and the totals share it


def test_snow_and_rain_over_midnight_and_the_end_of_a_month(spark):
    temps = spark.createDataFrame([("a", dt.date(2000, 1, 30), "18:00:00", -1.0), ("a", DAY, "18:00:00", 2.0), ("a", dt.date(2000, 12, 31), "12:00:00", -3.0)], TEMPS)
    precip = spark.createDataFrame([("a", DAY, "06:00:00", 1.0), ("a", DAY, "06:00:01", 2.0), ("a", NEXT, "06:00:00", 4.0), ("a", NEXT, "06:00:01", 8.0),
                                    ("a", dt.date(2001, 1, 1), "00:00:00", 16.0), ("a", dt.date(2001, 1, 1), "00:00:01", 32.0)], PRECIP)
    rows = {tuple(r) for r in snow_rain.snow_and_rain_totals(temps, precip).collect()}
    assert rows == {("a", 2000, 1, 1.0, 0.0, 2.0), ("a", 2000, 2, 0.0, 4.0, 8.0), ("a", 2001, 1, 16.0, 0.0, 32.0)}


def test_a_moved_station_is_found(spark):
    rows = [(s, dt.date(y, m, 15), "12:00:00", 10.0 * math.cos(m) + 0.1 * ((y * 7 + m * 3 + i) % 5) + (3.0 if s == "moved" and (y, m) >= (1965, 6) else 0.0))
            for i, s in enumerate(["moved", "b", "c", "d"]) for y in range(1960, 1970) for m in range(1, 13)]
    found = {r.station: r for r in level_shifts.station_level_shifts(spark.createDataFrame(rows, TEMPS)).collect()}
    moved = found["moved"]
    assert (moved.n_months, moved.year, moved.month) == (120, 1965, 6)
    assert abs(moved.shift - 3) < 0.2 and 100 < moved.statistic <= 120
    alone = spark.createDataFrame([r for r in rows if r[0] == "moved"], TEMPS)
    assert level_shifts.station_level_shifts(alone).isEmpty()


def test_zones_are_settled(spark, odd_dir, tmp_path):
    zone = dict(map(tuple, climate_zones.run_climate_zones(spark, odd_dir, str(tmp_path)).collect()))
    months = duckdb.sql(f"""SELECT station, list(mean ORDER BY month) FROM (
        SELECT station, month(date) AS month, avg(temperature) AS mean FROM read_parquet('{odd_dir}/temperature_readings.parquet')
        WHERE temperature IS NOT NULL GROUP BY ALL) GROUP BY station HAVING count(*) = 12""").fetchall()
    courses = dict(months)
    assert set(zone) == set(courses) and set(zone.values()) == set(range(1, 9))
    centres = {z: [sum(v) / len(v) for v in zip(*[courses[s] for s in zone if zone[s] == z])] for z in range(1, 9)}
    assert sorted(centres, key=lambda z: sum(centres[z])) == list(range(1, 9))
    for station, course in courses.items():
        off = {z: math.dist(course, centre) for z, centre in centres.items()}
        assert off[zone[station]] <= min(off.values()) + 1e-6
    stored = spark.read.parquet(f"{tmp_path}/centres")
    again = climate_zones.nearest_zone(spark.read.parquet(f"{tmp_path}/courses"), stored)
    assert {r.station: r.zone for r in again.collect()} == zone


def test_few_different_courses(spark):
    courses = spark.createDataFrame([("a", [1.0] * 12), ("b", [0.0] * 12), ("c", [1.0] * 12)], "station string, course array<double>")
    grouped, centres = climate_zones.group_courses(courses)
    assert {(r.zone, r.centre[0]) for r in centres.collect()} == {(1, 0.0), (2, 1.0)} and grouped.count() == 2
    assert climate_zones.group_courses(courses.limit(0))[1].isEmpty()


def test_learned_forecast_beats_the_monthly_mean(spark, odd_dir, tmp_path):
    rows = learned_forecast.run_learned_temperature_forecast(spark, odd_dir, str(tmp_path)).toPandas()
    means = dict(duckdb.sql(f"""SELECT month(date), avg(temperature) FROM read_parquet('{odd_dir}/temperature_readings.parquet')
        JOIN (SELECT station FROM read_parquet('{odd_dir}/stations.parquet') WHERE latitude IS NOT NULL AND longitude IS NOT NULL) USING (station)
        WHERE date < '2011-01-01' GROUP BY ALL""").fetchall())
    usual = rows.date.map(lambda d: means[d.month])
    assert len(rows) > 10_000 and rows.prediction.notna().all()
    assert (rows.prediction - rows.temperature).abs().mean() <= 0.65 * (usual - rows.temperature).abs().mean()
    targets = WeatherTables(spark, odd_dir).targets
    stored = learned_forecast.LinearRegressionModel.load(f"{tmp_path}/model")
    again = learned_forecast.forecast(stored, learned_forecast.target_times(targets)).drop("elevation").collect()
    assert sorted(map(str, again)) == sorted(map(str, spark.read.parquet(f"{tmp_path}/targets").collect())) and len(again) == 11 * targets.count()
