"""Sampling and approximate statistics stay within their stated error."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from isobar.functions.calendar import month_col, year_col
from isobar.operators.sampling import sample_readings
from isobar.plans import approximate
from isobar.sources.tables import WeatherTables


def test_sample_fraction_and_sub_multiset(spark, small_dir):
    temps = WeatherTables(spark, small_dir).temperature
    n = temps.count()
    sample = sample_readings(temps, 0.1, seed=11)
    k = sample.count()
    assert abs(k - 0.1 * n) <= 5 * math.sqrt(0.09 * n) + 1
    assert sample.exceptAll(temps).count() == 0
    per_station = (temps.groupBy("station").count().withColumnRenamed("count", "n")
                   .join(sample.groupBy("station").count().withColumnRenamed("count", "k"), "station", "left")
                   .fillna(0, ["k"]).collect())
    for r in per_station:
        assert abs(r["k"] - 0.1 * r["n"]) <= 5 * math.sqrt(0.09 * r["n"]) + 1


def test_keyed_sample_is_repeatable(spark, tiny_dir):
    temps = WeatherTables(spark, tiny_dir).temperature
    a = sample_readings(temps, 0.2, seed=3, keys=["station", "date", "time"])
    b = sample_readings(temps.repartition(5), 0.2, seed=3, keys=["station", "date", "time"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approx_station_count_error(spark, small_dir):
    temps = WeatherTables(spark, small_dir).temperature
    approx = approximate.approx_monthly_station_count(temps)
    exact = (temps.where(F.col("temperature").isNotNull())
                  .groupBy(year_col().alias("year"), month_col().alias("month"))
                  .agg(F.count_distinct("station").alias("exact")))
    both = exact.join(approx, ["year", "month"], "full_outer").collect()
    assert all(r["exact"] is not None and r["approx_stations"] is not None for r in both)
    err = [abs(r["approx_stations"] - r["exact"]) for r in both]
    close = sum(1 for e, r in zip(err, both) if e <= max(1, 0.05 * r["exact"]))
    assert close >= 0.95 * len(both)
    assert all(e <= 0.15 * r["exact"] + 1 for e, r in zip(err, both))


def test_approx_quantile_rank_error(spark, small_dir):
    temps = WeatherTables(spark, small_dir).temperature
    q = approximate.approx_monthly_temperature_quantiles(temps)
    vals = (temps.where(F.col("temperature").isNotNull())
                 .select(year_col().alias("year"), month_col().alias("month"), "temperature"))
    w = Window.partitionBy("year", "month")
    ranks = (vals.groupBy("year", "month", "temperature").agg(F.count(F.lit(1)).alias("c"))
                 .withColumn("hi", F.sum("c").over(w.orderBy("temperature")))
                 .withColumn("lo", F.col("hi") - F.col("c"))
                 .withColumn("n", F.sum("c").over(w)))
    checks = 0
    for p, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
        joined = q.join(ranks, (q["year"] == ranks["year"]) & (q["month"] == ranks["month"])
                        & (q[col] == ranks["temperature"]), "left").collect()
        for r in joined:
            assert r["n"] is not None, "estimate must be a value of that month"
            target = p * r["n"]
            slack = 0.01 * r["n"] + 1
            assert r["lo"] - slack <= target <= r["hi"] + slack
            checks += 1
    assert checks > 0
    assert q.where((F.col("p10") > F.col("p50")) | (F.col("p50") > F.col("p90"))).count() == 0
