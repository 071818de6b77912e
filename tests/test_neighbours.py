"""Nearest stations through cells against all pairs."""

from __future__ import annotations

import math
import random

import pytest
from isobar.plans import neighbours


def network(name: str) -> dict[str, tuple]:
    rng = random.Random(7)
    if name == "few":
        return {"a": (60.0, 15.0), "b": (-60.0, -165.0), "c": (0.0, 0.0)}
    if name == "none":
        return {}
    places = [(rng.uniform(55, 69), rng.uniform(11, 24)) for _ in range(250)]  # a country
    places += [(59.3 + rng.gauss(0, 0.01), 18.0 + rng.gauss(0, 0.01)) for _ in range(150)]  # a town
    places += [(rng.uniform(-20, 20), 180 - rng.uniform(0, 3)) for _ in range(20)] + [(rng.uniform(-20, 20), -180 + rng.uniform(0, 3)) for _ in range(20)]
    places += [(rng.choice([-1, 1]) * (90 - rng.uniform(0, 2)), rng.uniform(-180, 180)) for _ in range(40)] + [(90.0, 0.0), (-90.0, 77.0)]
    places += [(10.0, 20.0)] * 60  # many at one place
    return {f"{i:04}": place for i, place in enumerate(places)}


def test_same_shift_everywhere_changes_no_deviation(spark, tiny_dir):
    t = neighbours.WeatherTables(spark, tiny_dir)
    shifted = t.temperature.withColumn("temperature", neighbours.F.col("temperature") + 7)
    first, second = ({(r.station, r.year, r.month): r.deviation for r in neighbours.station_neighbour_check(temps, t.stations).collect()}
                     for temps in (t.temperature, shifted))
    assert first.keys() == second.keys() and all(abs(first[key] - second[key]) < 1e-9 for key in first)
