"""Readings tables stored for jobs that go station by station.

A stored table is bucketed by station and day, and sorted within its buckets. Jobs
that group or join by these two read it in place, without a shuffle of the readings.
The day is part of the key because one busy station may hold much of a network's
readings, which would otherwise all stand in one bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

BUCKET_KEYS = ["station", "date"]


def arranged_by_station(readings: DataFrame, path: str, table: str, buckets: int | None = None) -> DataFrame:
    """``readings`` written to the new folder ``path`` as catalogue table ``table``, and read from it.

    There are as many buckets as the session has shuffle partitions, unless
    ``buckets`` says otherwise. Tables that are to be joined need the same number.
    """
    spark = readings.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # dealt like the buckets, so that each of them is one file
    (readings.repartition(buckets, *BUCKET_KEYS).write.bucketBy(buckets, *BUCKET_KEYS)
             .sortBy(*BUCKET_KEYS, "time").option("path", path).saveAsTable(table))
    return spark.table(table)
