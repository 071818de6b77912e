"""Delivery loading: parse with a quarantine, upsert into readings, resume safely.

Upsert rule. Valid delivered readings are keyed by (station, date, time);
per key the line from the greatest file path, then the greatest line number,
wins (file names sort in delivery order). Every existing row with a
delivered key is replaced by exactly that one row; other rows stay as they
are, repeats and nulls included. Applying files one by one in path order
and applying them all at once give the same table, which is what lets the
resumable loader apply all waiting files in one Spark job.

Resumable loading (``ReadingsTable``). The table is kept merge-on-read:

* ``_base/``        log of base snapshots (path and the batches folded into it);
* ``batches/batch=<id>/``    valid rows of one committed group of files;
* ``quarantine/batch=<id>/`` invalid lines of the same group;
* ``_commits/``     one record per applied file and its batch.

A group's rows and quarantine are written first, then its commit records are
appended. Readers only see committed batches, so a file is applied all or
nothing, and what an interrupted attempt left is never read; on restart files
with a commit record are skipped, so none is lost or applied twice.
Applying a file costs work proportional to the file, not to the table;
``compact`` folds the committed batches into a new base snapshot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.operators.joins import BROADCAST_MAX_ROWS, checked_broadcast
from isobar.schemas import READING_SCHEMAS
from isobar.session import new_work_dir
from isobar.sources.deliveries import delivery_kind, invalid_lines, valid_readings
from isobar.sources.tables import WeatherTables, read_parquet_table, table_path

KEY = ["station", "date", "time"]


def load_deliveries(lines: DataFrame, kind: str) -> DataFrame:
    """Typed readings from the valid lines of ``kind``, one row per line:
    ``file, line_number, station, date, time, <kind>, quality``."""
    return valid_readings(lines, kind)


def quarantine_delivery_lines(lines: DataFrame) -> DataFrame:
    """Invalid lines of any kind, kept whole, with the first failing check."""
    return invalid_lines(lines)


def latest_deliveries(delivered: DataFrame, kind: str) -> DataFrame:
    """One row per key: the delivered reading with the greatest (file, line_number)."""
    best = F.max(F.struct("file", "line_number", kind, "quality")).alias("__best")
    return delivered.groupBy(*KEY).agg(best).select(*KEY, "__best.*")


def upsert_readings(readings: DataFrame, delivered: DataFrame, kind: str,
                    broadcast_keys: bool = False) -> DataFrame:
    """Replace every existing row of a delivered key by that key's latest delivery.

    ``delivered`` has ``file, line_number`` and the reading columns. With
    ``broadcast_keys`` (the caller has bounded the number of delivered rows)
    the keys are broadcast and the readings are filtered without a shuffle;
    otherwise the anti join is left to adaptive execution.
    """
    latest = latest_deliveries(delivered, kind)
    keys = latest.select(*KEY)
    if broadcast_keys:
        keys = F.broadcast(keys)
    kept = readings.join(keys, KEY, "left_anti")
    return kept.unionByName(latest.select(kept.columns))


def _bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows."""
    return df.count() <= max_rows


def merge_deliveries(readings: DataFrame, lines: DataFrame, kind: str) -> DataFrame:
    """The readings table after upserting the valid delivered lines of ``kind``.

    Delivered keys are at most the delivered lines, so a count of the
    raw lines decides whether the keys are broadcast.
    """
    return upsert_readings(readings, load_deliveries(lines, kind), kind, _bounded(lines))


def write_load(lines: DataFrame, kind: str, folder: str) -> DataFrame:
    """Append the valid lines of ``kind`` to the table ``folder/readings``, and the
    invalid ones with their reasons to ``folder/quarantine``.

    Returns the rows of this load as they were appended.
    """
    spark, load = lines.sparkSession, uuid.uuid4().hex
    valid = load_deliveries(lines, kind)
    invalid = quarantine_delivery_lines(lines.where(delivery_kind() == kind))
    for rows, name in ((invalid, "quarantine"), (valid, "readings")):
        rows.withColumn("load", F.lit(load)).write.partitionBy("load").mode("append").parquet(f"{folder}/{name}")
    schema = T.StructType([*valid.schema, T.StructField("load", T.StringType())])
    return spark.read.schema(schema).parquet(f"{folder}/readings").where(F.col("load") == load).drop("load")


class ReadingsTable:
    """A merge-on-read readings table that delivered files are applied to."""

    def __init__(self, spark: SparkSession, root: str, kind: str = "temperature"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.kind = kind
        self.schema = READING_SCHEMAS[kind]

    # Layout.
    def _p(self, part: str) -> str:
        return f"{self.root}/{part}"

    def _read_json(self, part: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).json(self._p(part))
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], schema)
            raise

    @classmethod
    def create(cls, spark: SparkSession, root: str, base_path: str,
               kind: str = "temperature") -> "ReadingsTable":
        """Start a table whose base snapshot is the Parquet table at ``base_path``."""
        table = cls(spark, root, kind)
        record = spark.createDataFrame([(0, base_path, [])], "version int, path string, folded array<string>")
        record.coalesce(1).write.mode("append").json(table._p("_base"))
        return table

    def _base(self) -> tuple[str, set[str]]:
        log = self._read_json("_base", "version int, path string, folded array<string>")
        latest = log.orderBy(F.col("version").desc()).limit(1).collect()
        if not latest:
            raise RuntimeError(f"{self.root} is not a readings table")
        return latest[0]["path"], set(latest[0]["folded"] or [])

    def commits(self) -> DataFrame:
        """Applied files and the batch each was committed in."""
        return self._read_json("_commits", "file string, batch string")

    def _committed_batches(self) -> list[str]:
        return sorted(r["batch"] for r in self.commits().select("batch").distinct().collect())

    def _batches(self, part: str, schema) -> DataFrame | None:
        _, folded = self._base()
        live = [b for b in self._committed_batches() if b not in folded]
        if not live:
            return None
        return self.spark.read.schema(schema).parquet(*[self._p(f"{part}/batch={b}") for b in live])

    # Writing.
    def pending_files(self, lines: DataFrame) -> DataFrame:
        """``file`` of this table's kind not yet applied."""
        files = lines.where(delivery_kind() == self.kind).select("file").distinct()
        return files.join(self.commits().select("file"), "file", "left_anti")

    def apply(self, lines: DataFrame, max_files: int | None = None) -> int:
        """Apply all pending files together, and return their number.

        ``max_files`` applies only the first so many in path order; calling
        ``apply`` again goes on with the others.
        """
        batch = uuid.uuid4().hex
        pending = self.pending_files(lines)
        if max_files is not None:
            pending = pending.orderBy("file").limit(max_files)
        # written down first, as more files may arrive while these are applied
        pending.write.parquet(self._p(f"pending/batch={batch}"))
        files = self.spark.read.schema("file string").parquet(self._p(f"pending/batch={batch}"))
        applied = files.count()
        if applied:
            some = lines.join(checked_broadcast(files), "file", "left_semi")
            (load_deliveries(some, self.kind).select("file", "line_number", *self.schema.fieldNames())
                .write.parquet(self._p(f"batches/batch={batch}")))
            quarantine_delivery_lines(some).write.parquet(self._p(f"quarantine/batch={batch}"))
            files.withColumn("batch", F.lit(batch)).coalesce(1).write.mode("append").json(self._p("_commits"))
        return applied

    # Reading.
    def read(self) -> DataFrame:
        """The current table: the base with all committed files upserted."""
        return self._with_origin().select(self.schema.fieldNames())

    def _with_origin(self) -> DataFrame:
        """The current table with the ``file`` and ``line_number`` that each
        delivered row came from, which settle whether a later commit replaces it."""
        schema = f"file string, line_number bigint, station string, date date, time string, " \
                 f"{self.kind} double, quality string"
        base_path, _ = self._base()
        if base_path.startswith(self._p("base/")):
            base = self.spark.read.schema(schema).parquet(base_path)
        else:
            base = read_parquet_table(self.spark, base_path, self.schema).withColumns(
                {"file": F.lit(None).cast("string"), "line_number": F.lit(None).cast("bigint")})
        deltas = self._batches("batches", schema)
        if deltas is None:
            return base
        earlier = base.where("file is not null").join(deltas.select(*KEY), KEY, "left_semi")
        return upsert_readings(base, deltas.unionByName(earlier), self.kind, _bounded(deltas))

    def quarantine(self) -> DataFrame:
        """Invalid lines of all committed files."""
        q = self._batches("quarantine", "file string, line_number bigint, line string, reason string")
        if q is None:
            return self.spark.createDataFrame([], "file string, line_number bigint, line string, reason string")
        return q

    def compact(self, files: int | None = None) -> str:
        """Fold committed batches into a new base snapshot; returns its path."""
        log = self._read_json("_base", "version int, path string, folded array<string>")
        version = (log.agg(F.max("version")).collect()[0][0] or 0) + 1
        folded = self._committed_batches()
        out = self._p(f"base/v={version}")
        snapshot = self._with_origin()
        if files:
            snapshot = snapshot.repartition(files)
        snapshot.write.parquet(out)
        record = self.spark.createDataFrame([(version, out, folded)],
                                            "version int, path string, folded array<string>")
        record.coalesce(1).write.mode("append").json(self._p("_base"))
        return out


def resume_delivery_load(spark: SparkSession, readings_path: str, lines: DataFrame, root: str,
                         kind: str = "temperature") -> DataFrame:
    """Apply every pending delivered file of ``kind`` to the table at ``root``
    (created over ``readings_path`` when new) and return the resulting table."""
    try:
        table = ReadingsTable(spark, root, kind)
        table._base()
    except RuntimeError:
        table = ReadingsTable.create(spark, root, readings_path, kind)
    table.apply(lines)
    return table.read()


def run_load_temperature_deliveries(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    return write_load(WeatherTables(spark, tables_dir).delivery_lines, "temperature", folder or new_work_dir(spark, "load"))


def run_load_precipitation_deliveries(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    return write_load(WeatherTables(spark, tables_dir).delivery_lines, "precipitation", folder or new_work_dir(spark, "load"))


def run_quarantine_delivery_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_delivery_lines(WeatherTables(spark, tables_dir).delivery_lines)


def _apply_to_table(spark: SparkSession, tables_dir: str, kind: str, folder: str | None) -> DataFrame:
    """Apply the deliveries of ``kind`` to the table in ``folder``, which starts from the given readings."""
    return resume_delivery_load(spark, table_path(tables_dir, f"{kind}_readings"), WeatherTables(spark, tables_dir).delivery_lines,
                                folder or new_work_dir(spark, "readings-table"), kind)


def run_merge_temperature_deliveries(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The table as merged in place; invalid lines go to its quarantine."""
    return _apply_to_table(spark, tables_dir, "temperature", folder)


def run_merge_precipitation_deliveries(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The table as merged in place; invalid lines go to its quarantine."""
    return _apply_to_table(spark, tables_dir, "precipitation", folder)


def run_resume_delivery_load(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Started again with the same ``folder``, it goes on where it stopped."""
    return _apply_to_table(spark, tables_dir, "temperature", folder)


# Reference SQL (DuckDB, over views named after the tables).

_PARSED_LINES = r"""
WITH l AS (
  SELECT file, line_number, line, split_part(file, '/', 2) AS kind,
         CASE WHEN line_number = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2)
              ELSE line END AS nb
  FROM delivery_lines),
c AS (SELECT *, CASE WHEN ends_with(nb, chr(13)) THEN substr(nb, 1, length(nb) - 1) ELSE nb END AS clean
      FROM l),
f AS (SELECT *, string_split(clean, ';') AS parts FROM c),
ok AS (
  SELECT * FROM f
  WHERE len(parts) = 5
    AND regexp_full_match(parts[1], '[0-9]{5,6}')
    AND regexp_full_match(parts[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(parts[2], '%Y-%m-%d') IS NOT NULL
    AND regexp_full_match(parts[3], '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    AND regexp_full_match(parts[4], '-?[0-9]+(\.[0-9]+)?')
    AND parts[5] IN ('G', 'Y'))
"""

_LOAD = _PARSED_LINES + """
SELECT file, line_number, parts[1] AS station, CAST(parts[2] AS DATE) AS date, parts[3] AS time,
       CAST(parts[4] AS DOUBLE) AS {kind}, parts[5] AS quality
FROM ok WHERE kind = '{kind}'
"""

LOAD_TEMPERATURE_DELIVERIES_SQL = _LOAD.replace("{kind}", "temperature")
LOAD_PRECIPITATION_DELIVERIES_SQL = _LOAD.replace("{kind}", "precipitation")

_MERGE = """
WITH v AS ({load}),
latest AS (
  SELECT station, date, time, {kind}, quality FROM (
    SELECT *, row_number() OVER (PARTITION BY station, date, time
                                 ORDER BY file DESC, line_number DESC) AS rn FROM v)
  WHERE rn = 1)
SELECT station, date, time, {kind}, quality FROM {kind}_readings r
WHERE NOT EXISTS (SELECT 1 FROM latest x
                  WHERE x.station = r.station AND x.date = r.date AND x.time = r.time)
UNION ALL
SELECT station, date, time, {kind}, quality FROM latest
"""

MERGE_TEMPERATURE_DELIVERIES_SQL = (
    _MERGE.replace("{kind}", "temperature").replace("{load}", LOAD_TEMPERATURE_DELIVERIES_SQL))
MERGE_PRECIPITATION_DELIVERIES_SQL = (
    _MERGE.replace("{kind}", "precipitation").replace("{load}", LOAD_PRECIPITATION_DELIVERIES_SQL))
