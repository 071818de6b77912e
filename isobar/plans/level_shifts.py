"""When each station's temperature level shifted most against the rest of the network.

A station that moved or got a new sensor reads higher or lower from then on, while its
neighbours go on as before. Its monthly anomalies are compared with the mean of all
others, and the series is cut where the levels before and after differ most (the
standard normal homogeneity test). Readings are reduced to station-months first, so
windows only run over a station's months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.plans.anomaly import STATION_MONTHLY_ANOMALY_SQL, station_monthly_anomaly
from isobar.sources.tables import WeatherTables

MIN_MONTHS = 12  # on either side of a shift


def against_others(anomalies: DataFrame) -> DataFrame:
    """``station, year, month, d``: each anomaly minus the mean of all other stations' in that month."""
    months = anomalies.groupBy("year", "month").agg(F.sum("anomaly").alias("all"), F.count(F.lit(1)).alias("n"))
    return (anomalies.join(months.where("n > 1"), ["year", "month"])
                     .select("station", "year", "month", (F.col("anomaly") - (F.col("all") - F.col("anomaly")) / (F.col("n") - 1)).alias("d")))


def station_level_shifts(temps: DataFrame, min_months: int = MIN_MONTHS) -> DataFrame:
    """``station, n_months, year, month, shift, statistic`` of each station's greatest shift.

    ``year`` and ``month`` are the first of the new level, and ``shift`` is how much higher
    it is. ``statistic`` grows with the evidence, up to ``n_months``. Stations with less than
    twice ``min_months`` months, or without any variation, are left out.
    """
    station = Window.partitionBy("station")
    in_order = station.orderBy("year", "month")
    series = (against_others(station_monthly_anomaly(temps))
              .withColumns({"n": F.count(F.lit(1)).over(station), "mean": F.avg("d").over(station), "s": F.stddev_pop("d").over(station)})
              .where((F.col("n") >= 2 * min_months) & (F.col("s") > 1e-9)).withColumn("z", (F.col("d") - F.col("mean")) / F.col("s"))
              .withColumns({"k": F.row_number().over(in_order) - 1, "before": F.sum("z").over(in_order) - F.col("z")}))
    # z adds up to 0, so what comes after a cut is what comes before it, negated
    k, n, before = F.col("k"), F.col("n"), F.col("before")
    cuts = (series.where(k.between(min_months, n - min_months))
                  .withColumns({"statistic": before * before / k + before * before / (n - k),
                                "shift": -F.col("s") * (before / (n - k) + before / k)}))
    # rounded, so that equal cuts are told apart by their time
    best = F.max_by(F.struct("year", "month", "shift", "statistic"), F.struct(F.round("statistic", 9), -k))
    return (cuts.groupBy("station", F.col("n").alias("n_months")).agg(best.alias("best"))
                .select("station", "n_months", "best.*"))


def run_station_level_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_level_shifts(WeatherTables(spark, tables_dir).temperature)


STATION_LEVEL_SHIFTS_SQL = f"""
WITH a AS ({STATION_MONTHLY_ANOMALY_SQL}),
d AS (SELECT a.station, a.year, a.month, any_value(a.anomaly) - avg(o.anomaly) AS d
      FROM a JOIN a o ON a.year = o.year AND a.month = o.month AND a.station != o.station GROUP BY ALL),
z AS (SELECT *, (d - avg(d) OVER s) / nullif(stddev_pop(d) OVER s, 0) AS z, stddev_pop(d) OVER s AS sd, count(*) OVER s AS n,
             row_number() OVER (PARTITION BY station ORDER BY year, month) AS i
      FROM d WINDOW s AS (PARTITION BY station)),
t AS (SELECT c.station, c.n AS n_months, c.year, c.month,
             avg(o.d) FILTER (o.i >= c.i) - avg(o.d) FILTER (o.i < c.i) AS shift,
             (c.i - 1) * avg(o.z) FILTER (o.i < c.i) ** 2 + (c.n - c.i + 1) * avg(o.z) FILTER (o.i >= c.i) ** 2 AS statistic
      FROM z c JOIN z o USING (station)
      WHERE c.sd > 1e-9 AND c.i - 1 BETWEEN 12 AND c.n - 12 GROUP BY c.station, c.n, c.i, c.year, c.month)
SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY station ORDER BY round(statistic, 9) DESC, year, month) = 1
"""
