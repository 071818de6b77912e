"""Streaming deduplication and delivery loading.

Both are append-only: each input row leads to at most one output row, which
is written once. Neither keeps state: they rely on the checkpoint's source
offsets plus replay-safe sinks. The deduplication finds every key seen in its
sink (no watermark, so a late repeat is still recognised).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from isobar import schemas
from isobar.session import new_work_dir
from isobar.sources.deliveries import parse_delivery_lines
from isobar.sources.tables import table_path
from isobar.streaming.common import read_stream, run_to_end

READING_KEY = ["station", "date", "time"]


class DedupeReadings:
    """Pass the first row of each (station, date, time) key, drop later repeats.

    What has passed is itself the record of the keys seen, so no second copy of them is
    kept as state. Each micro-batch writes ``batch_id=<n>`` with overwrite, and looks for
    its keys in earlier batches only. Rows are stored by day, so that a batch of recent
    readings skips most of what is older.
    """

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.sink = f"{work_dir}/sink"
        self.checkpoint = f"{work_dir}/checkpoint"

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > 0:
            first, last = batch.agg(F.min("date"), F.max("date")).first()
            passed = (self._passed(batch.sparkSession).where((F.col("batch_id") < batch_id) & F.col("date").between(F.lit(first), F.lit(last)))
                                                      .select(*READING_KEY))
            batch = batch.join(passed, READING_KEY, "left_anti")
        (batch.repartition("station", "date").dropDuplicates(READING_KEY).sortWithinPartitions("date")
              .write.mode("overwrite").parquet(f"{self.sink}/batch_id={batch_id}"))

    def start(self, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = stream.writeStream.option("checkpointLocation", self.checkpoint).foreachBatch(self._write)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def _passed(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(T.StructType([*schemas.TEMPERATURE, T.StructField("batch_id", T.LongType())])).parquet(self.sink)

    def result(self) -> DataFrame:
        return self._passed(self.spark).drop("batch_id")


class DeliveryLoader:
    """Parse delivered lines of both kinds as they arrive: valid rows to the
    readings sink, invalid lines with their reason to the quarantine sink.

    Each micro-batch writes ``valid/batch_id=<n>`` and
    ``quarantine/batch_id=<n>`` with overwrite, so a replayed batch replaces
    its own output; the checkpoint records which lines were consumed.
    """

    def __init__(self, spark: SparkSession, work_dir: str):
        self.spark = spark
        self.valid = f"{work_dir}/valid"
        self.quarantine_path = f"{work_dir}/quarantine"
        self.checkpoint = f"{work_dir}/checkpoint"

    def _write(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_delivery_lines(batch)
        parsed = parsed.persist()
        try:
            (parsed.where(F.col("reason").isNull())
                   .select("kind", "file", "line_number", "station", "date", "time", "value", "quality")
                   .write.mode("overwrite").parquet(f"{self.valid}/batch_id={batch_id}"))
            (parsed.where(F.col("reason").isNotNull())
                   .select("file", "line_number", "line", "reason")
                   .write.mode("overwrite").parquet(f"{self.quarantine_path}/batch_id={batch_id}"))
        finally:
            parsed.unpersist()

    def start(self, stream: DataFrame, available_now: bool = True) -> StreamingQuery:
        writer = stream.writeStream.option("checkpointLocation", self.checkpoint).foreachBatch(self._write)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def result(self) -> DataFrame:
        schema = ("kind string, file string, line_number bigint, station string, date date, "
                  "time string, value double, quality string, batch_id bigint")
        return self.spark.read.schema(schema).parquet(self.valid).drop("batch_id")

    def quarantine(self) -> DataFrame:
        schema = "file string, line_number bigint, line string, reason string, batch_id bigint"
        return self.spark.read.schema(schema).parquet(self.quarantine_path).drop("batch_id")


def run_stream_dedupe_readings(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    job = DedupeReadings(spark, folder or new_work_dir(spark, "stream-dedupe"))
    stream = read_stream(spark, table_path(tables_dir, "temperature_readings"), schemas.TEMPERATURE)
    run_to_end(job.start(stream))
    return job.result()


def run_stream_load_deliveries(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    job = DeliveryLoader(spark, folder or new_work_dir(spark, "stream-deliveries"))
    stream = read_stream(spark, table_path(tables_dir, "delivery_lines"), schemas.DELIVERY_LINES)
    run_to_end(job.start(stream))
    return job.result()


def _kind_rows(kind: str) -> str:
    from isobar.plans.deliveries import LOAD_PRECIPITATION_DELIVERIES_SQL, LOAD_TEMPERATURE_DELIVERIES_SQL

    load = LOAD_TEMPERATURE_DELIVERIES_SQL if kind == "temperature" else LOAD_PRECIPITATION_DELIVERIES_SQL
    return (f"SELECT '{kind}' AS kind, file, line_number, station, date, time, {kind} AS value, quality "
            f"FROM ({load})")


# Reference SQL (DuckDB, over views named after the tables): once every line
# has streamed, the loader's valid rows are the two batch loads together.
STREAM_LOAD_DELIVERIES_SQL = _kind_rows("temperature") + "\nUNION ALL\n" + _kind_rows("precipitation")
