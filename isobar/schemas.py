"""Typed schemas of the inputs.

Station ids are text (5 or 6 digits, compared as text); dates carry no zone;
time of day is ``HH:MM:SS`` text; measures are doubles with one decimal.
"""

from pyspark.sql import types as T

TEMPERATURE = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("time", T.StringType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("quality", T.StringType()),
])

PRECIPITATION = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("time", T.StringType()),
    T.StructField("precipitation", T.DoubleType()),
    T.StructField("quality", T.StringType()),
])

STATIONS = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("measurement_height", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("readings_from", T.TimestampNTZType()),
    T.StructField("readings_to", T.TimestampNTZType()),
    T.StructField("elevation", T.DoubleType()),
])

REGION_STATIONS = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("station_name", T.StringType()),
])

FORECAST_TARGETS = T.StructType([
    T.StructField("target_id", T.LongType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("target_date", T.DateType()),
])

DELIVERY_LINES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()),
])

READING_SCHEMAS = {"temperature": TEMPERATURE, "precipitation": PRECIPITATION}


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL string, for streaming readers and pandas functions."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
