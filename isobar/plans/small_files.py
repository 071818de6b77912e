"""Keeping a readings table in few files while deliveries arrive.

Which data files belong to the table is written down as a list, one version after
another. Deliveries add files, and compaction puts a few merged ones in the place of
the small ones. The new list is written last, in one file. So a run that is stopped
leaves the old list, and no row is lost or doubled. Replaced files stay on disk for
readers that still use an older list.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.plans.deliveries import LOAD_TEMPERATURE_DELIVERIES_SQL, load_deliveries
from isobar.schemas import TEMPERATURE
from isobar.session import new_work_dir
from isobar.sources.tables import WeatherTables, table_path

SMALL_BYTES = 64 << 20  # files below this are merged
MERGED_BYTES = 128 << 20  # into files of about this size

FILES = "path string, bytes long"


class FileList:
    """Temperature readings in the data files that the latest list in ``folder`` names."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _found(self, path: str) -> DataFrame:
        """Data files below ``path`` with their sizes; their content isn't read."""
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet")
        return files.load(path).select("path", F.col("length").alias("bytes"))

    def _write(self, rows: DataFrame, by: str | None = None) -> DataFrame:
        path = f"{self.folder}/files/{uuid.uuid4().hex}"
        (rows.write.partitionBy(by) if by else rows.write).parquet(path)
        return self._found(path)

    def _list(self, files: DataFrame, version: int) -> None:
        files.coalesce(1).withColumn("version", F.lit(version)).write.partitionBy("version").mode("append").parquet(f"{self.folder}/lists")

    def _latest(self) -> tuple[DataFrame, int]:
        lists = self.spark.read.schema(f"{FILES}, version int").parquet(f"{self.folder}/lists")
        version = lists.agg(F.max("version")).first()[0]
        return lists.where(F.col("version") == version).drop("version"), version

    def start(self, path: str) -> None:
        """Begin with the data files of the Parquet table at ``path``, where they are."""
        self._list(self._found(path), 0)

    def append(self, lines: DataFrame) -> None:
        """Add the valid lines, each delivered file as a data file of its own."""
        files, version = self._latest()
        rows = load_deliveries(lines, "temperature").withColumn("delivery", F.sha1("file")).select(*TEMPERATURE.names, "delivery")
        self._list(files.unionByName(self._write(rows.repartition("delivery"), "delivery")), version + 1)

    def compact(self, small: int = SMALL_BYTES, merged: int = MERGED_BYTES) -> int:
        """Merge the files below ``small`` bytes, and return how many there were to merge."""
        files, version = self._latest()
        found = files.where(F.col("bytes") < small).collect()
        number = max(1, sum(f.bytes for f in found) // merged)
        if len(found) <= number:
            return 0
        # files are put together as they are: shuffled rows would take far more room than stored ones
        rows = self.spark.read.schema(TEMPERATURE).parquet(*[f.path for f in found])
        self._list(files.where(F.col("bytes") >= small).unionByName(self._write(rows.coalesce(number))), version + 1)
        return len(found)

    def paths(self) -> list[str]:
        return sorted(f.path for f in self._latest()[0].collect())

    def read(self) -> DataFrame:
        return self.spark.read.schema(TEMPERATURE).parquet(*self.paths())


def run_compact_small_files(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Add the delivered files to the temperature readings, then merge the small ones."""
    table = FileList(spark, folder or new_work_dir(spark, "file-list"))
    table.start(table_path(tables_dir, "temperature_readings"))
    table.append(WeatherTables(spark, tables_dir).delivery_lines)
    table.compact()
    return table.read()


COMPACT_SMALL_FILES_SQL = f"""
SELECT station, date, time, temperature, quality FROM temperature_readings
UNION ALL
SELECT station, date, time, temperature, quality FROM ({LOAD_TEMPERATURE_DELIVERIES_SQL})
"""
