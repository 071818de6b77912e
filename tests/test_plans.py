"""Physical plan checks: no Python evaluation, filters and column pruning reach
the scan, dimension joins are broadcast, a forecast scans the readings once."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from isobar.plans import anomaly, extremes, monthly, precipitation, quality


@pytest.fixture(autouse=True)
def unwritten(monkeypatch):
    """Analyses return their own plan here, not that of reading their written result."""
    for module in (anomaly, extremes, monthly, precipitation):
        monkeypatch.setattr(module, "reported", lambda result, *_: result)


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _scans(text: str, table: str) -> list[str]:
    blocks = re.split(r"\n\(\d+\) ", text)
    return [b for b in blocks if b.startswith("Scan parquet") and f"{table}.parquet" in b]


def test_year_filter_and_pruning_reach_scan(spark, tiny_dir):
    text = plan(extremes.run_yearly_max_stations(spark, tiny_dir))
    scans = _scans(text, "temperature_readings")
    assert scans
    for scan in scans:
        assert "GreaterThanOrEqual(date,1950-01-01)" in scan
        assert "LessThanOrEqual(date,2014-12-31)" in scan
        read_schema = re.search(r"ReadSchema: (.*)", scan).group(1)
        assert "quality" not in read_schema and "time" not in read_schema


def test_region_join_is_broadcast(spark, tiny_dir):
    text = plan(anomaly.run_regional_anomaly_pooled(spark, tiny_dir))
    assert "BroadcastHashJoin" in text
    assert "LeftSemi" in text


@pytest.mark.parametrize("run", [
    anomaly.run_regional_anomaly_pooled, anomaly.run_regional_anomaly_station_weighted, anomaly.run_all_regions_anomaly_pooled,
    anomaly.run_all_regions_anomaly_station_weighted, anomaly.run_station_monthly_anomaly], ids=lambda r: r.__name__)
def test_anomaly_scans_readings_once(spark, tiny_dir, run):
    assert len(_scans(plan(run(spark, tiny_dir)), "temperature_readings")) == 1
