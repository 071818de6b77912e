"""Estimated numbers of stations against exact ones, over the given and over other spans."""

from __future__ import annotations

import datetime as dt

import pytest

from isobar.plans import network_size
from isobar.schemas import TEMPERATURE
from isobar.sources.tables import WeatherTables


def exact(temps, spans) -> dict[tuple, int]:
    months: dict[int, set] = {}
    for r in temps.where("temperature is not null").selectExpr("12 * year(date) + month(date) - 1 AS m", "station").distinct().collect():
        months.setdefault(r.m, set()).add(r.station)
    return {(m // 12, m % 12 + 1, n): len(set().union(*(months.get(k, set()) for k in range(m - n + 1, m + 1)))) for m in months for n in spans}


@pytest.mark.parametrize("spans", [(1, 12, 120, 360), (2, 7, 13, 24, 25)])
def test_estimates(spark, odd_dir, spans):
    temps = WeatherTables(spark, odd_dir).temperature
    summaries = network_size.station_summaries(temps.unionByName(temps))
    got = {(r.year, r.month, r.n_months): r.approx_stations for r in network_size.stations_over_periods(summaries, spans).collect()}
    want = exact(temps, spans)
    assert got.keys() == want.keys()
    assert all(abs(got[key] - want[key]) <= max(1, 0.05 * want[key]) for key in want)


def test_large_network(spark):
    day = dt.date(2000, 2, 1)
    temps = spark.range(40_000).selectExpr("cast(id AS string) AS station", "date_add(DATE '2000-02-01', cast(id % 700 AS int)) AS date",
                                           "'06:00:00' AS time", "1.0 AS temperature", "'G' AS quality").to(TEMPERATURE)
    rows = network_size.stations_over_periods(network_size.station_summaries(temps), (24,)).collect()
    last = max(rows, key=lambda r: (r.year, r.month))
    assert last.year == day.year + 2 - 1 and abs(last.approx_stations - 40_000) < 4_000
