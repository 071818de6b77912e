"""Delivery validation, quarantine coverage, upserts and the resumable load."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from isobar import schemas
from isobar.plans import deliveries
from isobar.sources.tables import WeatherTables, table_path
from tests.compare import assert_same_rows, spark_rows

F_T = "incoming/temperature/2016-10-01/batch-000-0.csv"
F_P = "incoming/precipitation/2016-10-01/batch-000-0.csv"

# Delivered lines made up for the test: one per validation rule.
LINES = [
    (F_T, 1, "\ufeff100001;2016-09-30;06:00:00;1.5;G"),
    (F_T, 2, "100001;2016-09-30;07:00:00;-2;Y\r"),
    (F_T, 3, ""),
    (F_T, 4, "station;date;time;temperature;quality"),
    (F_T, 5, "100001;2016-02-30;06:00:00;1.5;G"),
    (F_T, 6, "100001;2016-09-30;24:00:00;1.5;G"),
    (F_T, 7, "100001;2016-09-30;06:00;1.5;G"),
    (F_T, 8, "100001;2016-09-30;06:00:00;1,5;G"),
    (F_T, 9, "100001;2016-09-30;06:00:00;NA;G"),
    (F_T, 10, "100001;2016-09-30;06:00:00;1.5;X"),
    (F_T, 11, "100001;2016-09-30;06:00:00;1.5;G;"),
    (F_T, 12, " 100001;2016-09-30;06:00:00;1.5;G"),
    (F_T, 13, "1234;2016-09-30;06:00:00;1.5;G"),
    (F_T, 14, "100001;2016-09-30;06:00:00;1.5;G\r\r"),
    (F_T, 15, "\ufeff100001;2016-09-30;06:00:00;1.5;G"),
    (F_T, 16, "100001;2016-09-30;06:00:00;.5;G"),
    (F_T, 17, "100001;2016-09-30;06:00:00;5.;G"),
    (F_P, 1, "100002;2016-09-29;03:00:00;0.0;G"),
    (F_P, 2, "100002;2016-09-29;04:00:00;999.9;Y"),
    ("incoming/humidity/2016-10-01/batch-000-0.csv", 1, "100002;2016-09-29;04:00:00;80;G"),
]
VALID = {(F_T, 1), (F_T, 2), (F_P, 1), (F_P, 2)}


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, schemas.DELIVERY_LINES)


def test_loads_and_quarantine_cover_every_line_once(spark, small_dir):
    t = WeatherTables(spark, small_dir)
    lines = t.delivery_lines
    keys = (deliveries.load_deliveries(lines, "temperature").select("file", "line_number")
            .unionByName(deliveries.load_deliveries(lines, "precipitation").select("file", "line_number"))
            .unionByName(deliveries.quarantine_delivery_lines(lines).select("file", "line_number")))
    assert keys.count() == lines.count()
    assert keys.distinct().count() == lines.count()
    q = deliveries.quarantine_delivery_lines(lines)
    assert q.where(F.col("reason").isNull()).count() == 0
    # quarantined lines are kept whole
    assert q.join(lines, ["file", "line_number", "line"], "left_anti").count() == 0


def test_merge_replaces_each_delivered_key_once(spark, small_dir):
    t = WeatherTables(spark, small_dir)
    merged = deliveries.merge_deliveries(t.temperature, t.delivery_lines, "temperature")
    delivered = deliveries.load_deliveries(t.delivery_lines, "temperature").select("station", "date", "time").distinct()
    counts = merged.join(delivered, ["station", "date", "time"]).groupBy("station", "date", "time").count()
    assert counts.where("count != 1").count() == 0
    assert counts.count() == delivered.count()
    untouched = t.temperature.join(delivered, ["station", "date", "time"], "left_anti")
    assert merged.join(delivered, ["station", "date", "time"], "left_anti").exceptAll(untouched).count() == 0


def test_later_delivery_wins(spark):
    base = spark.createDataFrame([("100001", dt.date(2016, 9, 30), "06:00:00", 1.0, "G"),
                                  ("100001", dt.date(2016, 9, 30), "06:00:00", 1.0, "G"),
                                  ("100001", dt.date(2016, 9, 30), "07:00:00", None, None)],
                                 schemas.TEMPERATURE)
    # Delivered lines made up for the test: the same reading corrected later.
    lines = spark.createDataFrame([
        ("incoming/temperature/2016-10-01/batch-000-0.csv", 1, "100001;2016-09-30;06:00:00;2.0;Y"),
        ("incoming/temperature/2016-10-02/batch-000-0.csv", 1, "100001;2016-09-30;06:00:00;3.0;G"),
        ("incoming/temperature/2016-10-02/batch-000-0.csv", 2, "100001;2016-09-30;06:00:00;4.0;G"),
    ], schemas.DELIVERY_LINES)
    got = sorted(tuple(r) for r in deliveries.merge_deliveries(base, lines, "temperature").collect())
    assert got == [("100001", dt.date(2016, 9, 30), "06:00:00", 4.0, "G"),
                   ("100001", dt.date(2016, 9, 30), "07:00:00", None, None)]


def test_earlier_file_after_compaction_does_not_win(spark, tmp_path):
    spark.createDataFrame([("100001", dt.date(2016, 9, 30), "06:00:00", 1.0, "G"),
                           ("100001", dt.date(2016, 9, 30), "07:00:00", 1.5, "G")],
                          schemas.TEMPERATURE).write.parquet(f"{tmp_path}/given")
    # Delivered lines made up for the test; the file of the first day comes in last.
    late = spark.createDataFrame([
        ("incoming/temperature/2016-10-01/a.csv", 1, "100001;2016-09-30;06:00:00;2.0;G"),
        ("incoming/temperature/2016-10-01/a.csv", 2, "100001;2016-09-30;07:00:00;2.5;G"),
        ("no-folder.csv", 1, "100001;2016-09-30;07:00:00;9.0;G")], schemas.DELIVERY_LINES)
    first = spark.createDataFrame([
        ("incoming/temperature/2016-10-02/a.csv", 1, "100001;2016-09-30;06:00:00;3.0;Y")], schemas.DELIVERY_LINES)
    table = deliveries.ReadingsTable.create(spark, f"{tmp_path}/table", f"{tmp_path}/given")
    want = [("100001", dt.date(2016, 9, 30), "06:00:00", 3.0, "Y"),
            ("100001", dt.date(2016, 9, 30), "07:00:00", 2.5, "G")]
    for lines in (first, late):
        table.apply(lines)
        table.compact()
    assert sorted(map(tuple, table.read().collect())) == want
    assert table.apply(first.unionByName(late)) == 0


def test_resume_after_stops_equals_merge(spark, small_dir):
    t = WeatherTables(spark, small_dir)
    root = tempfile.mkdtemp(prefix="isobar-resume-")
    base = table_path(small_dir, "temperature_readings")
    table = deliveries.ReadingsTable.create(spark, root, base)
    lines = t.delivery_lines
    n_files = lines.where(F.col("file").startswith("incoming/temperature/")).select("file").distinct().count()
    assert table.apply(lines, max_files=80) == 80
    # a second process picks up where the first stopped
    again = deliveries.ReadingsTable(spark, root)
    assert again.apply(lines, max_files=40) == 40
    assert again.apply(lines) == n_files - 120
    assert again.apply(lines) == 0
    assert again.commits().count() == n_files
    want = deliveries.merge_deliveries(t.temperature, lines, "temperature")
    assert_same_rows(spark_rows(again.read())[1], spark_rows(want)[1])
    of_kind = lines.where(F.col("file").startswith("incoming/temperature/"))
    assert_same_rows(spark_rows(again.quarantine())[1],
                     spark_rows(deliveries.quarantine_delivery_lines(of_kind))[1])
    compacted = again.compact(files=2)
    assert compacted.endswith("v=1")
    assert_same_rows(spark_rows(again.read())[1], spark_rows(want)[1])


def test_interrupted_commit_is_redone_not_doubled(spark, tiny_dir):
    """Data written for a group whose commit record never landed is ignored
    and its files are applied on the next run."""
    t = WeatherTables(spark, tiny_dir)
    root = tempfile.mkdtemp(prefix="isobar-resume-")
    table = deliveries.ReadingsTable.create(spark, root, table_path(tiny_dir, "temperature_readings"))
    lines = t.delivery_lines
    chunk = lines.join(table.pending_files(lines).orderBy("file").limit(10), "file", "left_semi")
    (deliveries.load_deliveries(chunk, "temperature")
        .write.parquet(f"{root}/batches/batch=interrupted"))
    assert table.read().count() == t.temperature.count()
    table.apply(lines, max_files=10)
    table.apply(lines)
    want = deliveries.merge_deliveries(t.temperature, lines, "temperature")
    assert_same_rows(spark_rows(table.read())[1], spark_rows(want)[1])


@pytest.mark.parametrize("kind", ["temperature", "precipitation"])
def test_load_appends_and_quarantines(spark, odd_dir, tmp_path, kind):
    run = getattr(deliveries, f"run_load_{kind}_deliveries")
    first, second = run(spark, odd_dir, str(tmp_path)), run(spark, odd_dir, str(tmp_path))
    lines = WeatherTables(spark, odd_dir).delivery_lines
    want = spark_rows(deliveries.load_deliveries(lines, kind))[1]
    assert_same_rows(spark_rows(first)[1], want)
    assert_same_rows(spark_rows(second)[1], want)
    assert spark.read.parquet(f"{tmp_path}/readings").count() == 2 * len(want)
    of_kind = lines.where(F.split("file", "/")[1] == kind)
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine").drop("load").distinct()
    assert_same_rows(spark_rows(quarantine)[1], spark_rows(deliveries.quarantine_delivery_lines(of_kind))[1])
    assert quarantine.count() + len(want) == of_kind.count()


def test_merge_runs_again_on_the_same_table(spark, odd_dir, tmp_path):
    first = spark_rows(deliveries.run_merge_temperature_deliveries(spark, odd_dir, str(tmp_path)))[1]
    assert_same_rows(spark_rows(deliveries.run_resume_delivery_load(spark, odd_dir, str(tmp_path)))[1], first)
    lines = WeatherTables(spark, odd_dir).delivery_lines.where(F.split("file", "/")[1] == "temperature")
    table = deliveries.ReadingsTable(spark, str(tmp_path))
    assert_same_rows(spark_rows(table.quarantine())[1], spark_rows(deliveries.quarantine_delivery_lines(lines))[1])
