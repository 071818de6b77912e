"""Readers and writers: delimited text round trips, malformed input, region
lists of any width, compaction into few sorted files."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from isobar import schemas
from isobar.plans import maintenance
from isobar.sources import read_region_stations, read_stations, read_temperature
from isobar.sources.sinks import file_number, read_results, write_results
from isobar.sources.tables import WeatherTables
from tests.compare import assert_same_rows, spark_rows


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="isobar-text-")
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


def test_text_readings_round_trip(spark, tiny_dir):
    temps = WeatherTables(spark, tiny_dir).temperature
    out = os.path.join(tempfile.mkdtemp(prefix="isobar-out-"), "readings")
    write_results(temps, out)
    back = read_temperature(spark, out)
    assert back.schema == schemas.TEMPERATURE
    assert_same_rows(spark_rows(back)[1], spark_rows(temps)[1])


def test_empty_field_reads_as_null(spark):
    path = _write("187430;1987-02-28;18:00:00;;G\n187430;1987-02-28;21:00:00;-3.4;\n")
    rows = read_temperature(spark, path).orderBy("time").collect()
    assert rows[0]["temperature"] is None and rows[1]["quality"] is None
    assert rows[1]["date"] == dt.date(1987, 2, 28)


def test_malformed_line_fails(spark):
    path = _write("187430;1987-02-28;18:00:00;warm;G\n")
    with pytest.raises(Exception):
        read_temperature(spark, path).collect()


@pytest.mark.parametrize("line", ["187430;1987-02-28;18:00:00;warm;G", "187430;1987-02-28"])
def test_malformed_line_fails_whatever_is_selected(spark, line):
    path = _write(f"187430;1987-02-28;15:00:00;1.0;G\n{line}\n")
    with pytest.raises(Exception, match="malformed line"):
        read_temperature(spark, path).groupBy("station").count().collect()


def test_text_values_are_written_unchanged(spark):
    df = spark.createDataFrame([(" 86350 ", 1.5), (None, None)], "station string, value double")
    out = os.path.join(tempfile.mkdtemp(prefix="isobar-out-"), "values")
    write_results(df, out)
    assert sorted(r.value for r in spark.read.text(out).collect()) == [" 86350 ;1.5", ";"]
    with pytest.raises(Exception, match="separator"):
        write_results(spark.createDataFrame([("a;b",)], "station string"), out + "-bad")


@pytest.mark.parametrize("line", ["100001;2014;06:00:00;1.5;G", "100001;2014-01-02;06:00:00;12.5f;G", "100001;2014-01-02;06:00:00; 1e2 ;G",
                                  "100001;2014-01-02;06:00:00;NaN;G", "100001;2014-01-02;noon;1.5;G", "100001;2014-02-30;06:00:00;1.5;G"])
def test_value_written_otherwise_fails(spark, line):
    with pytest.raises(Exception, match="malformed line"):
        read_temperature(spark, _write(f"100001;2014-01-02;06:00:00;;\n{line}\n")).collect()


def test_station_catalogue_text(spark):
    path = _write("187430;norra udden;1.5;63.5;;1987-02-28 00:00:00;;12.0\n")
    row = read_stations(spark, path).collect()[0]
    assert row["latitude"] == 63.5 and row["longitude"] is None
    assert row["readings_from"] == dt.datetime(1987, 2, 28) and row["readings_to"] is None


def test_region_list_keeps_first_field(spark):
    path = _write("86200;a;b;c\n86340;only two\n 86350\n")
    got = sorted(r["station"] for r in read_region_stations(spark, path, region="R").collect())
    assert got == [" 86350", "86200", "86340"]


def test_results_written_sorted(spark):
    df = spark.createDataFrame([(1950, 3, 5), (1950, 4, 9), (1951, 1, 7)],
                               "year int, month int, n_readings bigint")
    out = os.path.join(tempfile.mkdtemp(prefix="isobar-out-"), "counts")
    write_results(df, out, order_by=["n_readings"], descending=True)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    text = "".join(open(os.path.join(out, p), encoding="utf-8").read() for p in parts)
    assert text.splitlines() == ["1950;4;9", "1951;1;7", "1950;3;5"]
    back = read_results(spark, out, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_compaction_few_sorted_files(spark, odd_dir):
    temps = WeatherTables(spark, odd_dir).temperature
    out = os.path.join(tempfile.mkdtemp(prefix="isobar-out-"), "compact")
    result = maintenance.compact_readings(spark, temps, out, files=8)
    files = sorted(p for p in os.listdir(out) if p.endswith(".parquet"))
    assert 1 <= len(files) <= 8
    assert_same_rows(spark_rows(result)[1], spark_rows(temps)[1])
    previous = None
    for name in files:
        rows = spark.read.parquet(os.path.join(out, name)).select("station", "date", "time").collect()
        keys = [(r["station"], r["date"], r["time"]) for r in rows]
        assert keys == sorted(keys)
        if previous is not None and keys:
            assert previous <= keys[0]
        if keys:
            previous = keys[-1]


def test_rows_find_their_sorted_file_without_a_shuffle(spark):
    rows = [(None if i < 10 else f"{i % 7}", i // 3) for i in range(1000)]
    df = spark.createDataFrame(rows, "station string, day int")
    numbered = df.withColumn("file", file_number(df, 4, ["station", "day"]))
    assert "Exchange" not in numbered._jdf.queryExecution().executedPlan().toString()
    files = [r.file for r in numbered.orderBy("station", "day").collect()]
    assert files == sorted(files)
    assert all(abs(files.count(i) - 250) <= 3 for i in range(4))


def test_preview_is_first_rows_in_order(spark, odd_dir):
    temps = WeatherTables(spark, odd_dir).temperature
    got = maintenance.preview_readings(temps).collect()
    assert [r["position"] for r in got] == list(range(1, 11))
    order = [F.col("station"), F.col("date"), F.col("time"), F.col("temperature").asc_nulls_first(),
             F.col("quality").asc_nulls_first()]
    want = temps.orderBy(*order).limit(10).collect()
    assert [tuple(r)[1:] for r in got] == [tuple(r) for r in want]
