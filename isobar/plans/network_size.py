"""How many stations the network had over any span of months.

Each month and each year get a summary: a sketch of the stations that reported.
Sketches of parts merge into that of the whole, in which a station counts once. So
a span is answered from its whole years and the months at its ends, and the
readings aren't read again. Estimates are within 5% as a rule.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.calendar import month_col, year_col
from isobar.session import new_work_dir
from isobar.sources.tables import WeatherTables

SPANS = (1, 12, 120, 360)
PRECISION = 12  # a sketch has up to 2 ** 12 registers, for a standard error of 1.6%


def station_summaries(temps: DataFrame) -> DataFrame:
    """``months, number, stations``: a sketch for each month (``months`` 1) and year (12) with readings.

    Months are numbered from January of year 0, and years by themselves.
    """
    number = 12 * year_col() + month_col() - 1
    monthly = (temps.where(F.col("temperature").isNotNull()).groupBy(number.alias("number"))
                    .agg(F.hll_sketch_agg("station", PRECISION).alias("stations")))
    spread = F.explode(F.array(F.struct(F.lit(1).alias("months"), F.col("number")),
                               F.struct(F.lit(12).alias("months"), F.floor(F.col("number") / 12).cast("int").alias("number"))))
    return (monthly.select(spread.alias("part"), "stations").groupBy("part.months", "part.number")
                   .agg(F.hll_union_agg("stations").alias("stations")))


def stations_over_periods(summaries: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """``year, month, n_months, approx_stations`` for the spans of months that end in each month with readings."""
    ends = (summaries.where("months = 1")
                     .select(F.col("number").alias("last"), F.explode(F.array(*map(F.lit, spans))).alias("n_months"))
                     .withColumn("first", F.col("last") - F.col("n_months") + 1)
                     .withColumns({"year_from": F.ceil(F.col("first") / 12).cast("int"), "year_to": F.floor((F.col("last") + 1) / 12).cast("int") - 1}))

    def parts(months: int, low: str, high: str):
        every = F.when(F.expr(f"{low} <= {high}"), F.sequence(F.expr(low), F.expr(high))).otherwise(F.array().cast("array<int>"))
        return F.transform(every, lambda n: F.struct(F.lit(months).alias("months"), n.alias("number")))

    covered = F.when(F.col("year_from") <= F.col("year_to"), F.concat(
        parts(1, "first", "12 * year_from - 1"), parts(12, "year_from", "year_to"), parts(1, "12 * year_to + 12", "last")))
    pieces = ends.select("last", "n_months", F.explode(F.coalesce(covered, parts(1, "first", "last"))).alias("part"))
    return (pieces.select("last", "n_months", "part.*").join(summaries, ["months", "number"]).groupBy("last", "n_months")
                  .agg(F.hll_sketch_estimate(F.hll_union_agg("stations")).alias("approx_stations"))
                  .select(F.floor(F.col("last") / 12).cast("int").alias("year"), (F.col("last") % 12 + 1).cast("int").alias("month"),
                          "n_months", "approx_stations"))


def run_stations_over_periods(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Store the summaries in ``folder/summaries``, and answer from there."""
    path = f"{folder or new_work_dir(spark, 'network-size')}/summaries"
    station_summaries(WeatherTables(spark, tables_dir).temperature).write.parquet(path)
    return stations_over_periods(spark.read.parquet(path))
