"""A map of normal temperatures, between the stations too.

Readings are reduced to one row per station with its twelve normals. Each such row meets
the points of the map where it stands, and partial sums leave one row per point, month
and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.calendar import month_col
from isobar.functions.geo import H_DISTANCE, gaussian, haversine_km
from isobar.operators.filters import filter_years
from isobar.operators.joins import attach_coordinates
from isobar.plans.anomaly import BASELINE
from isobar.sources.tables import WeatherTables

LATITUDES, LONGITUDES = (55.0, 69.0), (11.0, 25.0)
STEP = 0.5


def steps(bounds: tuple[float, float], step: float) -> F.Column:
    """Array column of the values from one bound to the other."""
    count = round((bounds[1] - bounds[0]) / step)
    return F.transform(F.sequence(F.lit(0), F.lit(count)), lambda i: bounds[0] + i * step)


def temperature_normals_map(temps: DataFrame, stations: DataFrame, years: tuple[int, int] = BASELINE,
                            latitudes: tuple[float, float] = LATITUDES, longitudes: tuple[float, float] = LONGITUDES,
                            step: float = STEP) -> DataFrame:
    """``latitude, longitude, month, temperature, nearest_km`` for the points of a grid.

    ``temperature`` is the mean of all stations' normals, weighted by a kernel of their
    distance; null where all are too far to weigh anything. ``nearest_km`` is the distance
    of the nearest station with a normal for the month.
    """
    normals = (filter_years(temps, *years).where("temperature is not null")
               .groupBy("station", month_col().alias("month")).agg(F.avg("temperature").alias("normal"))
               .groupBy("station").agg(F.collect_list(F.struct("month", "normal")).alias("normals")))
    placed = (attach_coordinates(normals, stations.where("latitude is not null and longitude is not null"))
              .select("normals", F.col("latitude").alias("lat"), F.col("longitude").alias("lon")))
    points = (placed.withColumn("latitude", F.explode(steps(latitudes, step)))
                    .withColumn("longitude", F.explode(steps(longitudes, step)))
                    .withColumn("km", haversine_km("lat", "lon", "latitude", "longitude"))
                    .withColumn("weight", gaussian("km", H_DISTANCE)))
    return (points.select("latitude", "longitude", "km", "weight", F.inline("normals"))
                  .groupBy("latitude", "longitude", "month")
                  .agg(F.try_divide(F.sum(F.col("weight") * F.col("normal")), F.sum("weight")).alias("temperature"),
                       F.min("km").alias("nearest_km")))


def run_temperature_normals_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = WeatherTables(spark, tables_dir)
    return temperature_normals_map(t.temperature, t.stations)


TEMPERATURE_NORMALS_MAP_SQL = """
WITH n AS (SELECT station, month(date) AS month, avg(temperature) AS normal FROM temperature_readings
           WHERE temperature IS NOT NULL AND year(date) BETWEEN 1950 AND 1980 GROUP BY ALL),
g AS (SELECT 55 + a.i / 2 AS latitude, 11 + b.i / 2 AS longitude FROM range(29) a(i), range(29) b(i)),
d AS (SELECT g.latitude, g.longitude, month, normal,
             2 * 6367 * asin(sqrt(sin(radians(g.latitude - s.latitude) / 2) ** 2
               + cos(radians(g.latitude)) * cos(radians(s.latitude)) * sin(radians(g.longitude - s.longitude) / 2) ** 2)) AS km
      FROM n JOIN stations s USING (station), g WHERE s.latitude IS NOT NULL AND s.longitude IS NOT NULL)
SELECT latitude, longitude, CAST(month AS INTEGER) AS month,
       sum(exp(-km * km / 10000) * normal) / nullif(sum(exp(-km * km / 10000)), 0) AS temperature, min(km) AS nearest_km
FROM d GROUP BY ALL
"""
