"""Merging small data files: no row changes, and large files stay where they are."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from isobar.plans import small_files
from isobar.schemas import TEMPERATURE
from isobar.sources.tables import WeatherTables, table_path
from tests.compare import assert_matches_sql


def test_only_small_files_are_merged(spark, odd_dir, tmp_path, monkeypatch):
    given, lines = table_path(odd_dir, "temperature_readings"), WeatherTables(spark, odd_dir).delivery_lines
    table = small_files.FileList(spark, str(tmp_path))
    table.start(given)
    large = table.paths()
    table.append(lines)
    before = table.paths()
    delivered = small_files.load_deliveries(lines, "temperature").select("file").distinct().count()
    assert len(before) == len(large) + delivered
    size = sum(os.path.getsize(path.removeprefix("file:")) for path in large)

    with monkeypatch.context() as stopped:  # before the new list is written
        stopped.setattr(table, "_list", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.compact(small=size, merged=size)
    assert table.paths() == before

    assert table.compact(small=size, merged=size) == delivered
    after = table.paths()
    assert set(large) < set(after) and len(after) == len(large) + 1
    assert_matches_sql(table.read(), odd_dir, small_files.COMPACT_SMALL_FILES_SQL)
    assert table.compact(small=size, merged=size) == 0 and table.paths() == after


def test_whole_job(spark, tiny_dir):
    assert_matches_sql(small_files.run_compact_small_files(spark, tiny_dir), tiny_dir, small_files.COMPACT_SMALL_FILES_SQL)


def test_small_files_are_merged_whole(spark, tmp_path):
    day = dt.date(2000, 1, 1)
    for station in "1234":
        rows = [(station, day, f"{hour:02}:00:00", 1.0, "G") for hour in range(24)]
        spark.createDataFrame(rows, TEMPERATURE).coalesce(1).write.parquet(str(tmp_path / "given" / f"part={station}"))
    table = small_files.FileList(spark, str(tmp_path / "list"))
    table.start(str(tmp_path / "given"))
    size = max(os.path.getsize(path.removeprefix("file:")) for path in table.paths())
    assert table.compact(small=size + 1, merged=2 * size - 20) == 4
    held = [{r.station for r in spark.read.parquet(path).collect()} for path in table.paths()]
    assert list(map(len, held)) == [2, 2] and set.union(*held) == set("1234")
