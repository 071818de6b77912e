"""Edge cases on a small hand-built fixture: ties, year bounds, inclusive and
strict thresholds, exact daily totals, both anomaly weightings and the kernel
forecasts. Expected values were worked out by hand from the definitions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from isobar import schemas
from isobar.plans import anomaly, extremes, monthly, precipitation

TEMPERATURE_LINES = """\
1;1949-07-01;12:00:00;29.0;G
1;1950-07-01;06:00:00;10.0;G
1;1950-07-01;12:00:00;20.0;G
1;1950-07-02;12:00:00;20.0;Y
2;1950-07-01;12:00:00;20.0;G
1;1980-07-01;12:00:00;14.0;G
1;2012-07-05;23:00:00;16.0;G
1;2013-07-03;12:00:00;22.0;G
2;2013-07-04;12:00:00;25.0;G
1;2014-01-15;00:00:00;-5.0;G
3;2015-07-01;12:00:00;30.1;G"""

PRECIPITATION_LINES = """\
1;1993-07-01;00:00:00;60.0;G
1;1993-07-01;01:00:00;40.0;Y
1;1993-07-02;00:00:00;10.0;G
2;1993-07-01;00:00:00;200.1;G
3;1993-07-01;00:00:00;150.0;G
1;2016-07-01;00:00:00;0.0;G
1;2017-01-01;00:00:00;5.0;G"""


def _parse(lines):
    out = []
    for line in lines.splitlines():
        s, d, t, v, q = line.split(";")
        out.append((s, dt.date.fromisoformat(d), t, float(v), q))
    return out


@pytest.fixture(scope="module")
def temps(spark):
    return spark.createDataFrame(_parse(TEMPERATURE_LINES), schemas.TEMPERATURE)


@pytest.fixture(scope="module")
def precip(spark):
    return spark.createDataFrame(_parse(PRECIPITATION_LINES), schemas.PRECIPITATION)


@pytest.fixture(scope="module")
def stations(spark):
    rows = [("1", "a", 2.0, 58.41, 15.618, None, None, 10.0),
            ("2", "b", 2.0, 59.41, 15.618, None, None, 10.0),
            ("3", "c", 2.0, 60.2788, 12.8538, None, None, 10.0)]
    return spark.createDataFrame(rows, schemas.STATIONS)


@pytest.fixture(scope="module")
def region(spark):
    return spark.createDataFrame([("1", "R"), ("2", "R"), (" 2", "R")], "station string, region string")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def approx_rows(df, *cols):
    return sorted(tuple(round(r[c], 6) if isinstance(r[c], float) else r[c] for c in cols)
                  for r in df.collect())


def test_yearly_max_stations_keeps_ties(temps):
    got = rows(extremes.yearly_max_stations(temps), "year", "station", "temperature")
    assert got == [(1950, "1", 20.0), (1950, "2", 20.0), (1980, "1", 14.0), (2012, "1", 16.0),
                   (2013, "2", 25.0), (2014, "1", -5.0)]


def test_yearly_max_temperature_picks_one_station(temps):
    got = rows(extremes.yearly_max_temperature(temps), "year", "station", "temperature")
    assert got == [(1950, "1", 20.0), (1980, "1", 14.0), (2012, "1", 16.0),
                   (2013, "2", 25.0), (2014, "1", -5.0)]


def test_yearly_minimum(temps):
    want = [(1950, "1", 10.0), (1980, "1", 14.0), (2012, "1", 16.0), (2013, "1", 22.0), (2014, "1", -5.0)]
    assert rows(extremes.yearly_min_temperature(temps), "year", "station", "temperature") == want
    assert rows(extremes.yearly_min_stations(temps), "year", "station", "temperature") == want


def test_threshold_counts_are_strict(temps):
    readings = rows(monthly.monthly_readings_above(temps), "year", "month", "n_readings")
    assert readings == [(1950, 7, 3), (1980, 7, 1), (2012, 7, 1), (2013, 7, 2)]
    stations = rows(monthly.monthly_stations_above(temps), "year", "month", "n_stations")
    assert stations == [(1950, 7, 2), (1980, 7, 1), (2012, 7, 1), (2013, 7, 2)]


def test_station_monthly_mean_year_variants(temps):
    assert monthly.station_monthly_mean(temps).count() == 5
    all_years = monthly.station_monthly_mean(temps, years=None)
    assert all_years.count() == 9
    got = all_years.where("year = 1950 AND station = '1'").collect()[0]["mean_temperature"]
    assert got == pytest.approx(16.666667, abs=1e-6)


def test_stations_in_bands_keeps_exact_bound(spark, temps, precip):
    got = rows(precipitation.stations_in_bands(temps, precip),
               "station", "max_temperature", "max_daily_precipitation")
    assert got == [("1", 29.0, 100.0)]
    via_sql = rows(precipitation.stations_in_bands_sql(spark, temps, precip),
                   "station", "max_temperature", "max_daily_precipitation")
    assert via_sql == got


def test_exact_daily_total_of_float_sum(spark):
    # 0.1 added ten times is 0.9999999999999999 in binary floating point
    rows_ = [("1", dt.date(2000, 1, 1), f"{h:02d}:00:00", 0.1, "G") for h in range(10)]
    df = spark.createDataFrame(rows_, schemas.PRECIPITATION)
    total = precipitation.station_daily_precipitation(df).collect()[0]["total_precipitation"]
    assert total == 1.0


def test_regional_precipitation_mean_of_station_totals(precip, region):
    got = approx_rows(precipitation.regional_monthly_precipitation(precip, region, "R"),
                      "year", "month", "mean_precipitation")
    assert got == [(1993, 7, 155.05), (2016, 7, 0.0)]


def test_pooled_anomaly(temps, region):
    out = anomaly.regional_anomaly_pooled(temps, region, "R")
    got = approx_rows(out, "year", "month", "baseline", "anomaly")
    assert got == [(1950, 7, 16.8, 0.7), (1980, 7, 16.8, -2.8), (2012, 7, 16.8, -0.8),
                   (2013, 7, 16.8, 6.7)]


def test_station_weighted_anomaly(temps, region):
    out = anomaly.regional_anomaly_station_weighted(temps, region, "R")
    got = approx_rows(out, "year", "month", "baseline", "anomaly")
    assert got == [(1950, 7, 16.166667, 2.166667), (1980, 7, 16.166667, -2.166667),
                   (2012, 7, 16.166667, -0.166667), (2013, 7, 16.166667, 7.333333)]
