"""Keeping a published table of monthly station means up to date.

The table is a folder of revisions. Revision 0 holds every station-month. Each
refresh adds one revision with the station-months that deliveries touched, as they
were before and as they are now; the files of all others stay as they are. The
current value of a station-month is that of its latest revision, so a refresh that
was stopped and is run again changes nothing for readers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.calendar import month_col, year_col
from isobar.operators.joins import BROADCAST_MAX_ROWS, checked_broadcast
from isobar.plans.deliveries import KEY, LOAD_TEMPERATURE_DELIVERIES_SQL, MERGE_TEMPERATURE_DELIVERIES_SQL, latest_deliveries, load_deliveries
from isobar.session import new_work_dir
from isobar.sources.tables import WeatherTables

STATION_MONTH = ["station", "year", "month"]
CHANGES = "station string, year int, month int, n_before bigint, mean_before double, n_after bigint, mean_after double"


def changed_means(readings: DataFrame, lines: DataFrame) -> DataFrame:
    """Every station-month with a valid delivered temperature, before and after the deliveries are merged.

    Only readings of these station-months are shuffled and aggregated. A delivered key
    takes the place of all readings with that key, and the last delivery wins.
    """
    latest = latest_deliveries(load_deliveries(lines, "temperature"), "temperature").select(*KEY, "temperature")
    spark, path = lines.sparkSession, new_work_dir(lines.sparkSession, "latest-deliveries")
    latest.write.parquet(path)  # read four times below
    latest = spark.read.schema(latest.schema).parquet(path)
    months = checked_broadcast(latest.select("station", year_col().alias("year"), month_col().alias("month")).distinct(), BROADCAST_MAX_ROWS)
    keys = checked_broadcast(latest.select(*KEY, F.lit(True).alias("replaced")), BROADCAST_MAX_ROWS)
    before = (readings.select(*KEY, "temperature", year_col().alias("year"), month_col().alias("month"))
                      .join(months, STATION_MONTH, "left_semi").join(keys, KEY, "left")
                      .select(*STATION_MONTH, F.col("temperature").alias("before"),
                              F.when(F.col("replaced").isNull(), F.col("temperature")).alias("after")))
    delivered = latest.select("station", year_col().alias("year"), month_col().alias("month"),
                              F.lit(None).cast("double").alias("before"), F.col("temperature").alias("after"))
    return (before.unionByName(delivered).groupBy(*STATION_MONTH)
                  .agg(F.count("before").alias("n_before"), F.avg("before").alias("mean_before"),
                       F.count("after").alias("n_after"), F.avg("after").alias("mean_after")))


class PublishedMeans:
    """The published monthly means in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _revisions(self) -> DataFrame:
        return self.spark.read.schema(f"{CHANGES}, revision int").parquet(self.path)

    def _add(self, changes: DataFrame, revision: int) -> None:
        changes.withColumn("revision", F.lit(revision)).write.partitionBy("revision").mode("append").parquet(self.path)

    def publish(self, readings: DataFrame) -> None:
        """Start the table with the means of all station-months."""
        means = (readings.where(F.col("temperature").isNotNull())
                         .groupBy("station", year_col().alias("year"), month_col().alias("month"))
                         .agg(F.count(F.lit(1)).alias("n_after"), F.avg("temperature").alias("mean_after")))
        self._add(means.withColumns({"n_before": F.lit(0).cast("long"), "mean_before": F.lit(None).cast("double")}), 0)

    def refresh(self, readings: DataFrame, lines: DataFrame) -> DataFrame:
        """Publish the means that ``lines`` change, and return these station-months before and after.

        ``readings`` is the table before the lines are merged into it.
        """
        revision = self._revisions().agg(F.max("revision")).first()[0] + 1
        self._add(changed_means(readings, lines), revision)
        return self._revisions().where(F.col("revision") == revision).drop("revision")

    def current(self) -> DataFrame:
        """``station, year, month, n_readings, mean_temperature`` as last published."""
        last = F.max_by(F.struct(F.col("n_after").alias("n_readings"), F.col("mean_after").alias("mean_temperature")), "revision")
        return self._revisions().groupBy(*STATION_MONTH).agg(last.alias("last")).select(*STATION_MONTH, "last.*")


def run_refresh_monthly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the means of the readings, then bring them up to date with the delivered lines."""
    t = WeatherTables(spark, tables_dir)
    published = PublishedMeans(spark, new_work_dir(spark, "monthly-means"))
    published.publish(t.temperature)
    return published.refresh(t.temperature, t.delivery_lines)


REFRESH_MONTHLY_MEANS_SQL = f"""
WITH delivered AS ({LOAD_TEMPERATURE_DELIVERIES_SQL}),
merged AS ({MERGE_TEMPERATURE_DELIVERIES_SQL}),
touched AS (SELECT DISTINCT station, year(date) AS y, month(date) AS m FROM delivered),
before AS (SELECT station, year(date) AS y, month(date) AS m, count(temperature) AS n, avg(temperature) AS mean
           FROM temperature_readings GROUP BY ALL),
after AS (SELECT station, year(date) AS y, month(date) AS m, count(temperature) AS n, avg(temperature) AS mean
          FROM merged GROUP BY ALL)
SELECT station, CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, coalesce(before.n, 0) AS n_before,
       before.mean AS mean_before, after.n AS n_after, after.mean AS mean_after
FROM touched LEFT JOIN before USING (station, y, m) LEFT JOIN after USING (station, y, m)
"""
