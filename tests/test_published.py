"""Refreshing the published monthly means."""

from __future__ import annotations

import glob
import os

from isobar.plans import published
from isobar.plans.deliveries import merge_deliveries
from isobar.plans.monthly import station_monthly_mean
from isobar.sources.tables import WeatherTables
from tests.compare import assert_same_rows
from tests.test_plans import plan


def files(path: str) -> dict[str, tuple]:
    return {name: (os.stat(name).st_mtime_ns, os.stat(name).st_size) for name in glob.glob(f"{path}/*/*.parquet")}


def test_published_table_after_refreshes(spark, odd_dir, tmp_path):
    t = WeatherTables(spark, odd_dir)
    table = published.PublishedMeans(spark, str(tmp_path / "means"))
    table.publish(t.temperature)
    before = files(table.path)
    early, late = (t.delivery_lines.where(f"file {sign} 'incoming/temperature/2016-11-15'") for sign in ("<", ">="))
    readings = t.temperature
    for lines in (early, late, late):  # the last one again, as after a stopped run
        changes = table.refresh(readings, lines)
        assert changes.count() == changes.select(published.STATION_MONTH).distinct().count() > 0
        readings = merge_deliveries(readings, lines, "temperature")
    after = files(table.path)
    assert before.items() < after.items()  # nothing was rewritten
    wanted = station_monthly_mean(readings, years=None).select(*published.STATION_MONTH, "mean_temperature")
    assert_same_rows(list(map(tuple, table.current().drop("n_readings").collect())), list(map(tuple, wanted.collect())))


def test_no_deliveries(spark, tiny_dir, tmp_path):
    t = WeatherTables(spark, tiny_dir)
    table = published.PublishedMeans(spark, str(tmp_path / "means"))
    table.publish(t.temperature)
    assert table.refresh(t.temperature, t.delivery_lines.where("false")).count() == 0
    assert table.current().count() == station_monthly_mean(t.temperature, years=None).count()


def test_many_deliveries_to_few_months(spark, odd_dir, monkeypatch):
    t = WeatherTables(spark, odd_dir)
    monkeypatch.setattr(published, "BROADCAST_MAX_ROWS", t.delivery_lines.count() // 2)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to send to all tasks
    try:
        text = plan(published.changed_means(t.temperature, t.delivery_lines))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin LeftSemi" in text  # readings of other months aren't shuffled
