"""Monthly precipitation split into snow and rain.

Each amount is told apart by the latest temperature before it. The search runs within
one station and month, so a busy station is spread over many tasks. Temperatures of a
month's last day that can still matter after midnight also join the next month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.functions.calendar import month_col, time_seconds, year_col
from isobar.operators.aggregates import EXACT_TYPE
from isobar.sources.tables import WeatherTables

DAY = 86_400
MAX_AGE = 43_200  # seconds by which a temperature may be older than the amount
FREEZING = 0.0


def snow_and_rain_totals(temps: DataFrame, precip: DataFrame, max_age: int = MAX_AGE) -> DataFrame:
    """``station, year, month, snow, rain, unknown``: exact sums of the amounts measured.

    An amount is snow if its station's latest temperature, at most ``max_age`` seconds
    old (up to a day), is 0 degrees or lower. Of several temperatures of one moment the
    lowest counts. Without such a temperature the kind is unknown.
    """
    def moments(readings: DataFrame, value: str) -> DataFrame:
        second = F.dayofmonth("date") * DAY + time_seconds()
        return (readings.where(F.col(value).isNotNull())
                        .select("station", F.trunc("date", "month").alias("month"), second.alias("second"), value, "date"))

    warmth = moments(temps, "temperature")
    carried = (warmth.where((F.col("date") == F.last_day("date")) & (F.col("second") >= (F.dayofmonth("date") + 1) * DAY - max_age))
                     .withColumns({"month": F.date_add("date", 1), "second": F.col("second") - F.dayofmonth("date") * DAY}))
    rows = (warmth.unionByName(carried).unionByName(moments(precip, "precipitation"), allowMissingColumns=True).drop("date")
                  .repartition("station", "month"))  # serves the search and the totals
    # at one moment the lowest temperature comes last, and amounts after it
    so_far = (Window.partitionBy("month", "station").orderBy("second", F.col("temperature").desc_nulls_last())
                    .rowsBetween(Window.unboundedPreceding, 0))
    taken = F.last(F.when(F.col("temperature").isNotNull(), F.col("second")), ignorenulls=True).over(so_far)
    latest = (rows.withColumns({"latest": F.last("temperature", ignorenulls=True).over(so_far), "taken": taken})
                  .where("precipitation is not null")
                  .withColumns({"latest": F.when(F.col("second") - F.col("taken") <= max_age, F.col("latest")),
                                "amount": F.col("precipitation").cast(EXACT_TYPE)}))

    def total(kind: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(kind, F.col("amount"))).cast("double"), F.lit(0.0))

    return (latest.groupBy("station", "month")
                  .agg(total(F.col("latest") <= FREEZING).alias("snow"), total(F.col("latest") > FREEZING).alias("rain"),
                       total(F.col("latest").isNull()).alias("unknown"))
                  .select("station", year_col("month").alias("year"), month_col("month").alias("month"), "snow", "rain", "unknown"))


def run_snow_and_rain_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = WeatherTables(spark, tables_dir)
    return snow_and_rain_totals(t.temperature, t.precipitation)


SNOW_AND_RAIN_TOTALS_SQL = """
WITH t AS (SELECT station, date + CAST(time AS TIME) AS moment, min(temperature) AS temperature
           FROM temperature_readings WHERE temperature IS NOT NULL GROUP BY ALL),
p AS (SELECT station, date + CAST(time AS TIME) AS moment, CAST(precipitation AS DECIMAL(18, 6)) AS amount
      FROM precipitation_readings WHERE precipitation IS NOT NULL),
j AS (SELECT p.station, p.moment, amount, CASE WHEN p.moment - t.moment <= INTERVAL 12 HOURS THEN temperature END AS temperature
      FROM p ASOF LEFT JOIN t ON p.station = t.station AND p.moment >= t.moment)
SELECT station, CAST(year(moment) AS INTEGER) AS year, CAST(month(moment) AS INTEGER) AS month,
       CAST(coalesce(sum(amount) FILTER (temperature <= 0), 0) AS DOUBLE) AS snow,
       CAST(coalesce(sum(amount) FILTER (temperature > 0), 0) AS DOUBLE) AS rain,
       CAST(coalesce(sum(amount) FILTER (temperature IS NULL), 0) AS DOUBLE) AS unknown
FROM j GROUP BY station, year(moment), month(moment)
"""
