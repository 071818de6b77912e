"""Operators on small tables built here, odd rows included (nulls, ties,
repeated rows, a duplicate region entry, a station missing from the
catalogue)."""

from __future__ import annotations

import datetime as dt

import pytest

from isobar import operators as ops
from isobar import schemas
from isobar.functions.calendar import with_calendar_parts

D = dt.date


@pytest.fixture(scope="module")
def temps(spark):
    rows = [("1", D(1950, 7, 1), "06:00:00", 10.0, "G"),
            ("1", D(1950, 7, 1), "12:00:00", 20.0, "G"),
            ("1", D(1950, 7, 1), "12:00:00", 20.0, "G"),
            ("2", D(1950, 7, 1), "12:00:00", 20.0, "Y"),
            ("2", D(1950, 7, 2), "12:00:00", None, "G"),
            ("3", D(1951, 1, 5), "00:00:00", -4.0, None),
            ("9", D(1951, 1, 5), "00:00:00", 1.0, "G")]
    return spark.createDataFrame(rows, schemas.TEMPERATURE)


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_calendar_parts_and_year_filter(temps):
    parts = with_calendar_parts(temps).select("year", "month", "year_month").distinct()
    assert collect(parts, "year", "month", "year_month") == [(1950, 7, "1950-07"), (1951, 1, "1951-01")]
    assert ops.filter_years(temps, 1951, 1951).count() == 2
    assert ops.filter_years(temps, None, 1950).count() == 5
    assert ops.filter_before(temps, "1950-07-02").count() == 4


def test_threshold_and_band(temps):
    assert ops.filter_above(temps, "temperature", 10.0).count() == 3
    ext = ops.group_extremes(temps, ["station"], "temperature")
    assert collect(ops.filter_band(ext, "max_temperature", 20, 20), "station") == [("1",), ("2",)]


def test_extremes_and_arg_extreme(temps):
    ext = ops.group_extremes(with_calendar_parts(temps), ["year"], "temperature")
    assert collect(ext, "year", "max_temperature", "min_temperature") == [(1950, 20.0, 10.0), (1951, 1.0, -4.0)]
    one = ops.arg_extreme(with_calendar_parts(temps), ["year"], "temperature", "station", "max")
    assert collect(one, "year", "station", "temperature") == [(1950, "1", 20.0), (1951, "9", 1.0)]
    tied = ops.rows_at_extreme(with_calendar_parts(temps), ["year"], "temperature", "max")
    assert tied.count() == 4


def test_counts_and_distincts(temps):
    assert collect(ops.count_by(temps, ["station"]), "station", "n_rows") == [("1", 3), ("2", 2), ("3", 1), ("9", 1)]
    assert ops.distinct_keys(temps, ["station", "date"]).count() == 5
    got = ops.count_distinct_by(with_calendar_parts(temps), ["year"], "station")
    assert collect(got, "year", "n_station") == [(1950, 2), (1951, 2)]


def test_means(temps):
    got = ops.mean_by(temps, ["station"], "temperature")
    assert dict(collect(got, "station", "mean_temperature"))["1"] == pytest.approx(50.0 / 3)
    sm = ops.mean_of_station_means(temps.where("station in ('1', '2')"), "temperature", "m")
    row = sm.collect()[0]
    assert (row["n_stations"], row["m"]) == (2, pytest.approx((50.0 / 3 + 20.0) / 2))
    base = ops.monthly_baseline(temps, "temperature", (1950, 1950))
    assert collect(base, "month", "baseline", "n_readings") == [(7, 17.5, 4)]
    base_w = ops.monthly_baseline(temps, "temperature", (1950, 1950), weighting="station")
    assert collect(base_w, "month", "n_years") == [(7, 1)]


def test_period_totals(spark):
    rows = [("1", D(2000, 1, 1), "00:00:00", 60.0, "G"), ("1", D(2000, 1, 1), "01:00:00", 40.0, "G"),
            ("1", D(2000, 1, 2), "00:00:00", 5.0, "G"), ("2", D(2000, 1, 1), "00:00:00", None, "G"),
            ("2", D(2000, 2, 1), "00:00:00", 7.0, "G")]
    p = spark.createDataFrame(rows, schemas.PRECIPITATION)
    assert collect(ops.max_period_total(p, "precipitation", "day", "wettest"), "station", "wettest") == \
        [("1", 100.0), ("2", 7.0)]
    monthly = ops.mean_station_total(p, "precipitation")
    assert collect(monthly, "year", "month", "n_stations", "mean_total") == [(2000, 1, 1, 105.0), (2000, 2, 1, 7.0)]


def test_weighted_mean_zero_weight(spark):
    df = spark.createDataFrame([("a", 1.0, 2.0), ("a", 3.0, 2.0), ("b", 5.0, 0.0)], "k string, x double, w double")
    got = dict(collect(ops.weighted_mean(df, ["k"], "x", "w"), "k", "weighted_mean"))
    assert got == {"a": 2.0, "b": None}


def test_region_and_coordinate_joins(spark, temps):
    # a duplicate entry and surrounding spaces must not weigh a station twice
    region = spark.createDataFrame([("1", "R"), (" 1 ", "R"), ("2", "S")], "station string, region string")
    members = ops.region_members(region, "R")
    assert collect(members, "station") == [("1",)]
    assert ops.restrict_to_region(temps, members).count() == 3
    stations = spark.createDataFrame([("1", 58.0, 15.0), ("2", 59.0, 16.0)], "station string, latitude double, longitude double")
    located = ops.attach_coordinates(temps, stations)
    assert located.count() == 5 and "latitude" in located.columns
    a = ops.group_extremes(temps, ["station"], "temperature")
    b = ops.count_by(temps, ["station"])
    assert ops.join_station_summaries(a, b).count() == 4
    base = spark.createDataFrame([(7, 15.0)], "month int, baseline double")
    series = spark.createDataFrame([(1950, 7, 17.0), (1951, 1, 0.0)], "year int, month int, mean_temperature double")
    assert collect(ops.subtract_baseline(series, base), "year", "anomaly") == [(1950, 2.0)]


def test_ordering_and_top_k(temps):
    ordered = ops.order_results(temps.where("temperature is not null"), ["temperature"], True,
                                tie_breakers=["station", "date", "time"]).collect()
    assert [r["temperature"] for r in ordered] == [20.0, 20.0, 20.0, 10.0, 1.0, -4.0]
    tb = ops.top_and_bottom(temps, "temperature", k=2, tie_breakers=["station", "date", "time"])
    got = collect(tb, "end", "rank", "station", "temperature", "n_ranked")
    assert got == [("bottom", 1, "3", -4.0, 6), ("bottom", 2, "9", 1.0, 6),
                   ("top", 1, "1", 20.0, 6), ("top", 2, "1", 20.0, 6)]
    first = ops.preview(temps, 3).collect()
    assert [r["position"] for r in first] == [1, 2, 3] and first[0]["station"] == "1"


def test_sql_over_views(spark, temps):
    out = ops.sql_over_views(spark, {"readings": temps}, [
        ("warm", "SELECT station, temperature FROM readings WHERE temperature > 10"),
        ("per_station", "SELECT station, count(*) AS n FROM warm GROUP BY station"),
    ])
    assert collect(out, "station", "n") == [("1", 2), ("2", 1)]


def test_checked_broadcast_marks_only_small_sides(spark):
    small = spark.range(10)
    assert ops.checked_broadcast(small, max_rows=10) is not small
    assert ops.checked_broadcast(small, max_rows=5) is small
