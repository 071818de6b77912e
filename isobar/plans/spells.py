"""Each station's wettest days in a row of every year.

Daily totals are summed over a window of days. A window runs within a station and
year, so no task holds a whole station. The last days of a year also join the next
one, as the spells of early January reach back to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.operators.aggregates import EXACT_TYPE
from isobar.functions.calendar import year_col
from isobar.sources.tables import WeatherTables

SPELL_DAYS = 5


def yearly_wettest_spells(precip: DataFrame, days: int = SPELL_DAYS) -> DataFrame:
    """``station, year, last_date, total_precipitation, n_days`` of each year's wettest spell.

    A spell is a date with a total and the ``days - 1`` calendar days before it. Of equal
    spells the earliest counts. ``n_days`` of its days have a total.
    """
    daily = (precip.where(F.col("precipitation").isNotNull()).groupBy("station", "date")
                   .agg(F.sum(F.col("precipitation").cast(EXACT_TYPE)).alias("total")))
    # a date also belongs to the year of the last spell that it is part of
    years = F.array_distinct(F.array(year_col(), F.year(F.date_add("date", days - 1))))
    spell = Window.partitionBy("station", "year").orderBy("day").rangeBetween(1 - days, 0)
    spells = (daily.select("*", F.unix_date("date").alias("day"), F.explode(years).alias("year"))
                   .withColumns({"spell": F.sum("total").over(spell), "n_days": F.count(F.lit(1)).over(spell)})
                   .where(year_col() == F.col("year")))
    best = F.max(F.struct("spell", (-F.col("day")).alias("earliest"), "date", "n_days")).alias("best")
    return (spells.groupBy("station", "year").agg(best)
                  .select("station", "year", F.col("best.date").alias("last_date"),
                          F.col("best.spell").cast("double").alias("total_precipitation"), F.col("best.n_days").cast("int").alias("n_days")))


def run_yearly_wettest_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_wettest_spells(WeatherTables(spark, tables_dir).precipitation)


YEARLY_WETTEST_SPELLS_SQL = """
WITH d AS (SELECT station, date, sum(CAST(precipitation AS DECIMAL(18, 6))) AS total
           FROM precipitation_readings WHERE precipitation IS NOT NULL GROUP BY ALL),
s AS (SELECT a.station, a.date, sum(b.total) AS total, count(*) AS n
      FROM d a JOIN d b ON a.station = b.station AND b.date BETWEEN a.date - 4 AND a.date GROUP BY ALL)
SELECT station, CAST(year(date) AS INTEGER) AS year, date AS last_date, CAST(total AS DOUBLE) AS total_precipitation,
       CAST(n AS INTEGER) AS n_days
FROM s QUALIFY row_number() OVER (PARTITION BY station, year(date) ORDER BY total DESC, date) = 1
"""
