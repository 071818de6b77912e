"""Analyses leave their results as text, in the stated order."""

from __future__ import annotations

import os

import pytest

from isobar.plans import anomaly, extremes, monthly, precipitation

JOBS = [
    (extremes.run_yearly_max_temperature, "yearly_max", None), (extremes.run_yearly_max_temperature, "yearly_max_sorted", (2, True)),
    (extremes.run_yearly_min_temperature, "yearly_min", None), (extremes.run_yearly_min_temperature, "yearly_min_sorted", (2, False)),
    (extremes.run_yearly_max_stations, "yearly_max_stations", None), (extremes.run_yearly_min_stations, "yearly_min_stations", None),
    (monthly.run_monthly_readings_above, "monthly_readings_above", (2, True)), (monthly.run_monthly_stations_above, "monthly_stations_above", None),
    (monthly.run_station_monthly_mean, "station_monthly_mean", (3, True)), (precipitation.run_stations_in_bands, "stations_in_bands", None),
    (precipitation.run_regional_monthly_precipitation, "regional_monthly_precipitation", (slice(0, 2), False)),
    (anomaly.run_regional_anomaly_pooled, "regional_anomaly_pooled", None),
    (anomaly.run_regional_anomaly_station_weighted, "regional_anomaly_station_weighted", None),
]


@pytest.mark.parametrize("run, name, order", JOBS, ids=[job[1] for job in JOBS])
def test_text_holds_the_result(spark, odd_dir, tmp_path, run, name, order):
    result = run(spark, odd_dir, str(tmp_path))
    lines = []
    for part in sorted(p for p in os.listdir(tmp_path / name) if p.startswith("part-")):
        lines += (tmp_path / name / part).read_text(encoding="utf-8").splitlines()
    kinds = {"int": int, "bigint": int, "double": float, "string": str}
    rows = [tuple(kinds[kind](value) for (_, kind), value in zip(result.dtypes, line.split(";"), strict=True)) for line in lines]
    assert sorted(rows) == sorted(map(tuple, result.collect()))
    assert rows or name == "stations_in_bands"  # in these tables no station lies in both bands
    if order:
        place, descending = order
        keys = [row[place] for row in rows]
        assert keys == sorted(keys, reverse=descending)
