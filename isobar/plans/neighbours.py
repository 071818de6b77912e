"""Nearest stations of every station, and how far a station strays from them.

Stations are placed on the unit sphere and put into cubic cells, so that the poles
and the date line need no care. All stations within one cell's width of a station
lie in its own cell or the 26 around it. The search begins with cells that hold few
stations. Those that find enough neighbours within one width are done, and the
others search again with wider cells. So no list of all pairs is ever made.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.functions.geo import EARTH_RADIUS_KM, haversine_km
from isobar.operators.joins import checked_broadcast
from isobar.plans.monthly import station_monthly_mean
from isobar.session import checkpoint_root
from isobar.sources.tables import WeatherTables

NEIGHBOURS = 5
WIDTHS = [2 / 4 ** i for i in range(10)]  # of cells, in Earth radii: from the whole globe to 50 metres
CELL_STATIONS = 64  # that a station may share its cell with on average when the search begins


def cell(width: float | Column, shift: Column | None = None) -> Column:
    """The cubic cell that holds a place on the unit sphere."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    at = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return F.struct(*[(F.floor(value / width) + (shift[axis] if shift is not None else 0)).alias(axis) for axis, value in at.items()])


def first_width(places: DataFrame) -> int:
    """Number of the largest width whose cells don't crowd the average station."""
    widths = F.posexplode(F.array(*map(F.lit, WIDTHS))).alias("level", "width")
    cells = places.select("latitude", "longitude", widths).groupBy("level", cell(F.col("width")).alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    crowds = cells.groupBy("level").agg((F.sum(F.col("n") * F.col("n")) / F.sum("n")).alias("crowd")).collect()
    return min((row.level for row in crowds if row.crowd <= CELL_STATIONS), default=len(WIDTHS) - 1)


def nearest_neighbours(stations: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``station, neighbour, distance_km, rank``: the ``k`` other stations nearest to each.

    Equal distances are ranked by station id. Stations without both coordinates take
    no part. Fewer than ``k`` come back only if there are no more stations.
    """
    checkpoint_root(stations.sparkSession)
    located = (stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
                       .select("station", "latitude", "longitude"))
    # of many stations at one place, only the first by id can be anyone's neighbours
    alike = Window.partitionBy("latitude", "longitude").orderBy("station")
    others = (located.withColumn("n", F.row_number().over(alike)).where(F.col("n") <= k + 1)
                     .select(F.col("station").alias("neighbour"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                             "latitude", "longitude"))
    steps = F.array(*[F.lit(step).cast("long") for step in (-1, 0, 1)])
    shifts = F.flatten(F.transform(steps, lambda x: F.flatten(F.transform(steps, lambda y: F.transform(
        steps, lambda z: F.struct(x.alias("x"), y.alias("y"), z.alias("z")))))))
    ranking = Window.partitionBy("station").orderBy("distance_km", "neighbour")

    waiting, found = located, None
    for level in range(first_width(others), -1, -1):
        width = WIDTHS[level]
        asked = waiting.withColumn("shift", F.explode(shifts)).select("*", cell(width, F.col("shift")).alias("cell"))
        near = (asked.join(others.select("neighbour", "lat", "lon", cell(width).alias("cell")), "cell")
                     .where("station != neighbour")
                     .withColumn("distance_km", haversine_km("latitude", "longitude", "lat", "lon"))
                     .withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k)
                     .select("station", "neighbour", "distance_km", "rank").checkpoint())
        if level:
            within = 2 * EARTH_RADIUS_KM * math.asin(width / 2) * (1 - 1e-9)
            done = near.where((F.col("rank") == k) & (F.col("distance_km") < within)).select("station")
            near = near.join(done, "station", "left_semi")
            waiting = waiting.join(done, "station", "left_anti").checkpoint()
        found = near if found is None else found.unionByName(near)
        if level and waiting.isEmpty():
            break
    return found


def station_neighbour_check(temps: DataFrame, stations: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """Each station's monthly mean temperature against the mean of its ``k`` nearest stations' means.

    One row per station-month in which the station and at least one neighbour have a
    mean. A mean is worked out once and sent to the station itself and to those whose
    neighbour it is.
    """
    near = nearest_neighbours(stations, k).select(F.col("neighbour").alias("station"), F.col("station").alias("target"), F.lit(False).alias("own"))
    itself = (stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
                      .select("station", F.col("station").alias("target"), F.lit(True).alias("own")))
    mean, own = F.col("mean_temperature"), F.col("own")
    compared = (station_monthly_mean(temps, years=None).join(checked_broadcast(near.unionByName(itself)), "station")
                .groupBy(F.col("target").alias("station"), "year", "month")
                .agg(F.max(F.when(own, mean)).alias("mean_temperature"), F.count_if(~own).alias("n_neighbours"),
                     F.avg(F.when(~own, mean)).alias("neighbour_mean")))
    return (compared.where("mean_temperature is not null and n_neighbours > 0")
                    .withColumn("deviation", F.col("mean_temperature") - F.col("neighbour_mean")))


def run_station_neighbour_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = WeatherTables(spark, tables_dir)
    return station_neighbour_check(t.temperature, t.stations)


STATION_NEIGHBOUR_CHECK_SQL = """
WITH s AS (SELECT station, latitude, longitude FROM stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
d AS (SELECT a.station, b.station AS neighbour,
             2 * 6367.0 * asin(sqrt(least(1.0, pow(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)))) AS km
      FROM s a JOIN s b ON a.station <> b.station),
near AS (SELECT station, neighbour FROM d QUALIFY row_number() OVER (PARTITION BY station ORDER BY km, neighbour) <= 5),
m AS (SELECT station, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, avg(temperature) AS mean
      FROM temperature_readings WHERE temperature IS NOT NULL GROUP BY ALL)
SELECT own.station, own.year, own.month, own.mean AS mean_temperature, count(*) AS n_neighbours,
       avg(other.mean) AS neighbour_mean, own.mean - avg(other.mean) AS deviation
FROM m own JOIN near USING (station)
JOIN m other ON other.station = near.neighbour AND other.year = own.year AND other.month = own.month
GROUP BY own.station, own.year, own.month, own.mean
"""
