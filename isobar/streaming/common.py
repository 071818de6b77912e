"""Shared pieces of the streaming jobs: sources, a replay-safe changelog sink
and running queries to completion.

Late data. The running aggregates keep a result for every key and accept
rows however late they arrive, so they run without a watermark; their state
lives in the RocksDB state store (see ``isobar.session``), which spills to
local disk and checkpoints to the query's checkpoint folder.

Exactly-once results. Aggregates run in ``update`` mode and each micro-batch's
changed rows are written by ``foreachBatch`` to ``<sink>/batch_id=<n>`` with
overwrite. A replayed batch (after a failure) rewrites the same folder, so
nothing is doubled, and the checkpoint's offsets ensure nothing is skipped.
The current result is the latest version of each key across batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def stream_path(path: str) -> str:
    """A path the file stream source accepts.

    The source watches a folder; a single local file is watched through a
    one-file glob of its folder.
    """
    if "://" not in path and os.path.isfile(path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table folder with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(path))


def changelog_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each batch's rows to ``<sink>/batch_id=<n>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    return write


def start_changelog(updates: DataFrame, sink: str, checkpoint: str,
                    available_now: bool = True, name: str | None = None) -> StreamingQuery:
    """Start an ``update``-mode query writing its changes to a changelog sink."""
    writer = (updates.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(changelog_writer(sink)))
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def latest_per_key(spark: SparkSession, sink: str, keys: Sequence[str],
                   schema: T.StructType) -> DataFrame:
    """Current result of a changelog sink: each key's row from its latest batch.

    Each key has one row per batch that changed it, so the window per key is
    small.
    """
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        log = spark.read.schema(full).parquet(sink)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (log.withColumn("__rn", F.row_number().over(w))
               .where(F.col("__rn") == 1)
               .select(*schema.fieldNames()))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything and stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
