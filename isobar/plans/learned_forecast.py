"""A learned forecast of the temperature at any place, day and time.

A linear model of waves: the yearly and the daily course, each with its first two
harmonics. The yearly course depends on place and height, the daily one on the season.
Fitting takes one pass over the readings, which every task sums up into one small
matrix, so the model can learn from all of them.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.calendar import time_seconds
from isobar.functions.geo import FORECAST_TIMES
from isobar.operators.joins import checked_broadcast
from isobar.session import new_work_dir
from isobar.sources.tables import WeatherTables

FORECAST_FROM = dt.date(2011, 1, 1)
PLACE = ["latitude", "longitude", "elevation"]


def waves(part: Column) -> list[Column]:
    """The first two harmonics of a course of which ``part`` (0 to 1) has passed."""
    return [wave(2 * math.pi * k * part) for k in (1, 2) for wave in (F.cos, F.sin)]


def with_features(df: DataFrame) -> DataFrame:
    """Adds the model's ``features`` of columns ``latitude, longitude, elevation, date, time``."""
    # about 0 and of like size, wherever in the country
    place = [F.lit(1.0), (F.col("latitude") - 60) / 5, (F.col("longitude") - 16) / 5,
             F.coalesce(F.col("elevation") / 500, F.lit(0.0)), F.col("elevation").isNull().cast("double")]
    year, day = waves(F.dayofyear("date") / 365.25), waves(time_seconds() / 86_400)
    terms = place[1:] + [p * y for p in place for y in year] + day + [y * d for y in year[:2] for d in day]
    return df.withColumn("features", array_to_vector(F.array(*terms)))


def placed_readings(temps: DataFrame, stations: DataFrame) -> DataFrame:
    """``station, date, time, temperature`` with the station's place; none where it is unknown."""
    places = stations.where("latitude is not null and longitude is not null").select("station", *PLACE)
    return (temps.where("temperature is not null").select("station", "date", "time", "temperature")
                 .join(checked_broadcast(places), "station"))


def fit_forecast(readings: DataFrame) -> LinearRegressionModel:
    """Learn from readings with their places."""
    learner = LinearRegression(labelCol="temperature", solver="normal", regParam=1e-6)
    return learner.fit(with_features(readings).select("features", "temperature"))


def forecast(model: LinearRegressionModel, at: DataFrame) -> DataFrame:
    """``at`` with the ``prediction`` for its place, date and time."""
    return model.transform(with_features(at)).drop("features")


def target_times(targets: DataFrame) -> DataFrame:
    """The forecast targets at every time of day; their height is unknown."""
    return targets.select("target_id", "latitude", "longitude", F.lit(None).cast("double").alias("elevation"),
                          F.col("target_date").alias("date"), F.explode(F.array(*map(F.lit, FORECAST_TIMES))).alias("time"))


def run_learned_temperature_forecast(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Learn from the readings before 2011, and forecast all later ones next to what was measured.

    Leaves the model in ``folder`` (``model``), with its forecasts for the targets
    (``targets``). Without readings to learn from there is neither, and no row.
    """
    t = WeatherTables(spark, tables_dir)
    folder = folder or new_work_dir(spark, "learned-forecast")
    readings = placed_readings(t.temperature, t.stations)
    past, later = readings.where(F.col("date") < FORECAST_FROM), readings.where(F.col("date") >= FORECAST_FROM)
    shown = ["station", "date", "time", "temperature"]
    if past.isEmpty():
        return later.select(*shown, F.lit(None).cast("double").alias("prediction")).where(F.lit(False))
    model = fit_forecast(past)
    model.save(f"{folder}/model")
    forecast(model, target_times(t.targets)).drop("elevation").write.parquet(f"{folder}/targets")
    return forecast(model, later).select(*shown, "prediction")
