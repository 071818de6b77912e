"""Stations grouped into zones of like climate.

A station's climate is its course, the mean temperatures of the twelve calendar months.
Readings are reduced to courses once, and k-means works on the different courses, each
weighing as many stations as have it.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.calendar import month_col
from isobar.session import new_work_dir
from isobar.sources.tables import WeatherTables

ZONES = 8
TOLERANCE = 1e-6
ATTEMPTS = 20


def station_courses(temps: DataFrame) -> DataFrame:
    """``station, course``: twelve monthly means over all years; stations that lack a month are left out."""
    months = (temps.where("temperature is not null").groupBy("station", month_col().alias("month"))
                   .agg(F.avg("temperature").alias("mean")))
    return (months.groupBy("station").agg(F.sort_array(F.collect_list(F.struct("month", "mean"))).alias("months"))
                  .where(F.size("months") == 12).select("station", F.col("months.mean").alias("course")))


def distance(a: str, b: str) -> Column:
    """Euclidean distance of two courses."""
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, square: total + square))


def zone_centres(grouped: DataFrame) -> DataFrame:
    """``zone, centre`` of ``course, n_stations, group``: mean courses, numbered from the coldest."""
    means = [(F.sum(F.col("course")[m] * F.col("n_stations")) / F.sum("n_stations")) for m in range(12)]
    centres = grouped.groupBy("group").agg(F.array(*means).alias("centre")).collect()  # one row per zone
    coldest_first = sorted(centres, key=lambda c: (sum(c.centre), c.centre))
    return grouped.sparkSession.createDataFrame([(c.group, i, c.centre) for i, c in enumerate(coldest_first, 1)],
                                                "group int, zone int, centre array<double>")


def nearest_zone(courses: DataFrame, centres: DataFrame) -> DataFrame:
    """``courses`` with the ``zone`` whose centre is nearest, and its distance ``off``.

    Also finds the zone of a new station, from stored ``centres`` (one row per zone).
    """
    listed = F.broadcast(centres.agg(F.collect_list(F.struct("zone", "centre")).alias("__zones")))
    offs = F.transform("__zones", lambda z: F.struct(distance("course", z.centre).alias("off"), z.zone.alias("zone")))
    return courses.join(listed).withColumn("__nearest", F.array_min(offs)).select(*courses.columns, "__nearest.*")


def is_settled(grouped: DataFrame, centres: DataFrame) -> bool:
    """Whether no course is nearer to another zone's centre than to its own."""
    own = grouped.join(F.broadcast(centres.select("group", "centre")), "group").withColumn("own", distance("course", "centre"))
    return nearest_zone(own.select("course", "own"), centres).where(F.col("own") > F.col("off") + TOLERANCE).isEmpty()


def group_courses(courses: DataFrame, zones: int = ZONES) -> tuple[DataFrame, DataFrame]:
    """The different courses with their ``group``, and the centre of each group.

    With fewer different courses than ``zones``, each is a group of its own.
    """
    different = courses.groupBy("course").agg(F.count(F.lit(1)).cast("double").alias("n_stations"))
    few = different.limit(zones + 1).collect()
    if len(few) <= zones:
        grouped = courses.sparkSession.createDataFrame([(*row, i) for i, row in enumerate(few)],
                                                       "course array<double>, n_stations double, group int")
        return grouped, zone_centres(grouped)
    points = different.withColumn("features", array_to_vector("course"))
    for seed in range(ATTEMPTS):
        model = KMeans(k=zones, seed=seed, maxIter=1_000, tol=1e-12, initSteps=10, weightCol="n_stations",
                       predictionCol="group").fit(points)
        grouped = model.transform(points).drop("features")
        centres = zone_centres(grouped)
        if centres.count() == zones and is_settled(grouped, centres):
            return grouped, centres
    raise RuntimeError(f"no settled grouping into {zones} zones in {ATTEMPTS} attempts")


def run_climate_zones(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The climate zone of every station with readings in all calendar months.

    Leaves the stations' courses and the zones' centres in ``folder``.
    """
    folder = folder or new_work_dir(spark, "climate-zones")
    station_courses(WeatherTables(spark, tables_dir).temperature).write.parquet(f"{folder}/courses")
    courses = spark.read.schema("station string, course array<double>").parquet(f"{folder}/courses")
    grouped, centres = group_courses(courses)
    centres.select("zone", "centre").write.parquet(f"{folder}/centres")
    zones = grouped.join(F.broadcast(centres), "group").select("course", "zone")
    return courses.join(zones, "course").select("station", "zone")
