"""How temperatures of wet and dry days differ.

Both readings tables are stored arranged by station and day. Daily summaries and
their join then work bucket by bucket, and only one row per station and calendar
month of each bucket is shuffled.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.calendar import month_col
from isobar.operators.aggregates import EXACT_TYPE
from isobar.session import new_work_dir
from isobar.sources.arranged import arranged_by_station
from isobar.sources.tables import WeatherTables


def wet_and_dry_day_temperatures(temps: DataFrame, precip: DataFrame) -> DataFrame:
    """``station, month, n_wet_days, n_dry_days, wet_temperature, dry_temperature``, all years together.

    Days with both a temperature and an amount count, each the same. A day is wet if
    its amounts add up to more than 0.
    """
    warmth = temps.where("temperature is not null").groupBy("station", "date").agg(F.avg("temperature").alias("temperature"))
    rain = (precip.where("precipitation is not null").groupBy("station", "date")
                  .agg((F.sum(F.col("precipitation").cast(EXACT_TYPE)) > 0).alias("wet")))
    of_wet, of_dry = F.when(F.col("wet"), F.col("temperature")), F.when(~F.col("wet"), F.col("temperature"))
    return (warmth.join(rain, ["station", "date"]).groupBy("station", month_col().alias("month"))
                  .agg(F.count(of_wet).alias("n_wet_days"), F.count(of_dry).alias("n_dry_days"),
                       F.avg(of_wet).alias("wet_temperature"), F.avg(of_dry).alias("dry_temperature")))


def run_wet_and_dry_day_temperatures(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Arrange both readings tables by station in ``folder``, and compare wet and dry days from there."""
    t = WeatherTables(spark, tables_dir)
    folder = folder or new_work_dir(spark, "by-station")
    prefix = os.path.basename(folder).replace("-", "_")
    return wet_and_dry_day_temperatures(
        arranged_by_station(t.temperature, f"{folder}/temperature", f"{prefix}_temperature"),
        arranged_by_station(t.precipitation, f"{folder}/precipitation", f"{prefix}_precipitation"))


WET_AND_DRY_DAY_TEMPERATURES_SQL = """
WITH t AS (SELECT station, date, avg(temperature) AS temperature FROM temperature_readings
           WHERE temperature IS NOT NULL GROUP BY ALL),
p AS (SELECT station, date, sum(CAST(precipitation AS DECIMAL(18, 6))) > 0 AS wet FROM precipitation_readings
      WHERE precipitation IS NOT NULL GROUP BY ALL)
SELECT station, CAST(month(date) AS INTEGER) AS month, count(*) FILTER (wet) AS n_wet_days, count(*) FILTER (NOT wet) AS n_dry_days,
       avg(temperature) FILTER (wet) AS wet_temperature, avg(temperature) FILTER (NOT wet) AS dry_temperature
FROM t JOIN p USING (station, date) GROUP BY station, month(date)
"""
