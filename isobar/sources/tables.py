"""Readers for the weather tables.

Two physical forms are supported:

* Parquet tables (one folder or file per table, named after the table), the
  form analyses run on: columnar, with filter push-down and column pruning.
* ``;``-delimited text with no header, the form stations deliver: read with an
  explicit schema and ``FAILFAST``, so a malformed line fails the job instead
  of turning silently into nulls. An empty field still reads as null.

Every reader returns the columns of the matching schema in ``isobar.schemas``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar import schemas
from isobar.sources.deliveries import DATE_PATTERN, TIME_PATTERN, VALUE_PATTERN

TABLE_SCHEMAS = {
    "temperature_readings": schemas.TEMPERATURE,
    "precipitation_readings": schemas.PRECIPITATION,
    "stations": schemas.STATIONS,
    "region_stations": schemas.REGION_STATIONS,
    "forecast_targets": schemas.FORECAST_TARGETS,
    "delivery_lines": schemas.DELIVERY_LINES,
    "archive_lines": schemas.DELIVERY_LINES,
    "region_list_lines": schemas.DELIVERY_LINES,
}


# How values must be written in text, by column name or else by type.
PATTERNS = {
    "time": TIME_PATTERN, "date": DATE_PATTERN, "double": VALUE_PATTERN,
    "timestamp_ntz": DATE_PATTERN.replace(r"\z", r"([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"),
}


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside ``tables_dir`` (``<name>.parquet``, else ``<name>``)."""
    base = tables_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    if "://" in base or os.path.exists(candidate):
        return candidate
    return f"{base}/{name}"


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the schema's types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table and conform it to ``schema``."""
    return _conform(spark.read.parquet(path), schema)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return read_parquet_table(spark, table_path(tables_dir, name), TABLE_SCHEMAS[name])


def _read_delimited(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """``;``-delimited lines as typed columns; empty fields are null, blank lines are skipped.

    Every line is checked in full, whatever columns the caller selects: a wrong
    number of fields, or a value that isn't of its column's type, stops the job.
    """
    lines = spark.read.text(path).where(F.trim("value") != "").select("value", F.split("value", ";", -1).alias("raw"))
    columns, wrong = [], F.size("raw") != len(schema)
    for i, field in enumerate(schema):
        text = F.get("raw", F.lit(i))
        written = PATTERNS.get(field.name, PATTERNS.get(field.dataType.typeName()))
        value = F.when(text.rlike(written) if written else text != "", text.try_cast(field.dataType))
        columns.append(value.alias(field.name))
        wrong = wrong | F.coalesce((text != "") & value.isNull(), F.lit(False))
    stop = F.raise_error(F.concat(F.lit("malformed line: "), F.col("value"))).cast("boolean")
    return lines.where(F.when(wrong, stop).otherwise(True)).select(*columns)


def read_temperature(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Temperature readings ``station;date;time;temperature;quality``."""
    if fmt == "parquet":
        return read_parquet_table(spark, path, schemas.TEMPERATURE)
    return _read_delimited(spark, path, schemas.TEMPERATURE)


def read_precipitation(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Precipitation readings ``station;date;time;precipitation;quality``."""
    if fmt == "parquet":
        return read_parquet_table(spark, path, schemas.PRECIPITATION)
    return _read_delimited(spark, path, schemas.PRECIPITATION)


def read_stations(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """The eight-field station catalogue."""
    if fmt == "parquet":
        return read_parquet_table(spark, path, schemas.STATIONS)
    return _read_delimited(spark, path, schemas.STATIONS)


def read_region_stations(spark: SparkSession, path: str, fmt: str = "text",
                         region: str | None = None) -> DataFrame:
    """A region list, keeping only its first field (the station id) and the region.

    Text region lists may have any number of fields; only field 0 is read.
    ``region`` names the region when the file holds a single region's list.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path).select("station", "region")
    else:
        df = (spark.read.text(path)
              .select(F.substring_index("value", ";", 1).alias("station"))
              .where(F.col("station") != ""))
        df = df.withColumn("region", F.lit(region).cast("string"))
    return df.select(F.col("station").cast("string"), F.col("region").cast("string"))


def read_forecast_targets(spark: SparkSession, path: str) -> DataFrame:
    """Forecast targets: ``target_id, latitude, longitude, target_date``."""
    return read_parquet_table(spark, path, schemas.FORECAST_TARGETS)


def read_delivery_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Delivered lines ``file, line_number, line``.

    With ``fmt='text'`` the path is a folder tree of delivered files; each
    line keeps its file path. Line numbers are only available from the
    Parquet form, which records them at ingestion.
    """
    if fmt == "parquet":
        return read_parquet_table(spark, path, schemas.DELIVERY_LINES)
    raise ValueError("delivery lines need line numbers; ingest them as Parquet first")


class WeatherTables:
    """Lazy access to the tables of one folder; each property is a fresh read."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def temperature(self) -> DataFrame:
        return self._read("temperature_readings")

    @property
    def precipitation(self) -> DataFrame:
        return self._read("precipitation_readings")

    @property
    def stations(self) -> DataFrame:
        return self._read("stations")

    @property
    def region_stations(self) -> DataFrame:
        return self._read("region_stations")

    @property
    def targets(self) -> DataFrame:
        return self._read("forecast_targets")

    @property
    def delivery_lines(self) -> DataFrame:
        return self._read("delivery_lines")
