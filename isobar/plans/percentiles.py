"""The exact spread of temperatures in every month.

Readings are first counted per month and temperature. Running totals of these
counts are ranks, so each temperature knows which percentiles fall on it, and no
reading is ever sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.functions.calendar import month_col, year_col
from isobar.sources.tables import WeatherTables


def monthly_temperature_percentiles(temps: DataFrame, last: int = 99) -> DataFrame:
    """``year, month, percentile, temperature`` for the percentiles from 1 to ``last``.

    The p-th percentile is the lowest temperature of the month with at least p percent
    of its readings at or below it. Repeated readings count each time.
    """
    month = Window.partitionBy("year", "month")
    counts = (temps.where(F.col("temperature").isNotNull())
                   .groupBy(year_col().alias("year"), month_col().alias("month"), "temperature").agg(F.count(F.lit(1)).alias("n"))
                   .withColumns({"below": F.sum("n").over(month.orderBy("temperature")) - F.col("n"), "total": F.sum("n").over(month)}))
    return (counts.withColumns({"low": F.expr("int(100 * below div total + 1)"), "high": F.expr(f"int(least(100 * (below + n) div total, {last}))")})
                  .where("low <= high")
                  .select("year", "month", F.explode(F.sequence("low", "high")).alias("percentile"), "temperature"))


def run_monthly_temperature_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_temperature_percentiles(WeatherTables(spark, tables_dir).temperature)


MONTHLY_TEMPERATURE_PERCENTILES_SQL = """
WITH r AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, temperature,
         rank() OVER (PARTITION BY year(date), month(date) ORDER BY temperature DESC) AS above,
         count(*) OVER (PARTITION BY year(date), month(date)) AS total
  FROM temperature_readings WHERE temperature IS NOT NULL)
SELECT year, month, CAST(p AS INTEGER) AS percentile, min(temperature) AS temperature
FROM (SELECT *, total - above + 1 AS at_or_below FROM r), range(1, 100) AS ps(p)
WHERE 100 * at_or_below >= p * total
GROUP BY year, month, p
"""
