"""Table maintenance: compaction, samples, previews and result writing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.operators.ranking import preview
from isobar.operators.sampling import sample_readings
from isobar.session import new_work_dir
from isobar.sources.sinks import compact_parts
from isobar.sources.tables import WeatherTables

READING_ORDER = ("station", "date", "time")


def compact_readings(spark: SparkSession, readings: DataFrame, out_path: str, files: int = 8,
                     order_by: Sequence[str] = READING_ORDER) -> DataFrame:
    """Rewrite readings into at most ``files`` Parquet files sorted by ``order_by``
    across files, and return the rewritten table.

    Range partitioning samples the sort keys to cut the key space into
    ``files`` ranges; since the keys include date and time, a station holding
    a third of the rows is still split over several files.
    """
    compact_parts(readings, out_path, files=files, order_by=order_by)
    return spark.read.schema(readings.schema).parquet(out_path)


def preview_readings(temps: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` readings by station, date, time, temperature, quality (nulls
    first), numbered from 1."""
    return preview(temps, n, ["station", "date", "time", "temperature", "quality"])


def run_compact_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the temperature readings into a fresh folder under the checkpoint root."""
    out = new_work_dir(spark, "compact-readings")
    return compact_readings(spark, WeatherTables(spark, tables_dir).temperature, out)


def run_sample_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_readings(WeatherTables(spark, tables_dir).temperature, 0.1)


def run_preview_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview_readings(WeatherTables(spark, tables_dir).temperature)


def parquet_files(spark: SparkSession, path: str) -> DataFrame:
    """Data files of a written table with their row counts."""
    return (spark.read.parquet(path).select(F.input_file_name().alias("file"))
                 .groupBy("file").agg(F.count(F.lit(1)).alias("n_rows")))


PREVIEW_READINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY station, date, time, temperature NULLS FIRST,
                                        quality NULLS FIRST) AS INTEGER) AS position,
       station, date, time, temperature, quality
FROM temperature_readings
ORDER BY station, date, time, temperature NULLS FIRST, quality NULLS FIRST
LIMIT 10
"""

# Compaction keeps every row: the rewritten table equals the input as a multiset.
COMPACT_READINGS_SQL = "SELECT * FROM temperature_readings"
