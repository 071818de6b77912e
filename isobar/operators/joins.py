"""Joins: region membership, summaries, coordinates, baselines, join-backs.

Broadcast policy. A side is broadcast explicitly only when its size is
bounded: either by construction (one row per calendar year or month), or by a
cheap count of a dimension table (``checked_broadcast``). Derived
sides of unknown size are left to adaptive execution, which measures the
shuffled side at run time and switches to a broadcast join only when it is
small; otherwise the sort-merge join remains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions.text import trim_space

# Largest dimension side (rows) that is broadcast after a bounded count.
BROADCAST_MAX_ROWS = 2_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The count runs in all tasks and sends one number from each. Use it on
    dimension tables (stations, region lists, targets), whose count is cheap, not
    on derived aggregates of fact tables. A larger side is returned unmarked and
    joins by shuffle.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def region_members(region_stations: DataFrame, region: str | None = None) -> DataFrame:
    """Distinct ``(region, station)`` memberships with ids trimmed.

    A region is the set of its listed stations: a station listed twice counts
    once, and a station may belong to several regions. With ``region`` given,
    only that region's members (exact name) are kept.
    """
    df = region_stations
    if region is not None:
        df = df.where(F.col("region") == F.lit(region))
    return (df.select(F.col("region"), trim_space("station").alias("station"))
              .where(F.col("station").isNotNull())
              .distinct())


def restrict_to_region(df: DataFrame, members: DataFrame, station: str = "station") -> DataFrame:
    """Keep rows whose station is listed (a semi join, so a duplicate listing
    never weighs a station twice)."""
    ids = checked_broadcast(members.select(F.col("station").alias("__member")).distinct())
    return df.join(ids, F.col(station) == F.col("__member"), "left_semi")


def join_station_summaries(left: DataFrame, right: DataFrame, on: str = "station") -> DataFrame:
    """Inner join of two per-station aggregates."""
    return left.join(right, on, "inner")


def attach_coordinates(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Look up each row's station latitude and longitude.

    Rows whose station is missing from the catalogue are dropped (inner join).
    """
    coords = checked_broadcast(stations.select("station", "latitude", "longitude"))
    return df.join(coords, "station", "inner")


def subtract_baseline(series: DataFrame, baseline: DataFrame, on: Sequence[str] = ("month",),
                      value: str = "mean_temperature", base: str = "baseline") -> DataFrame:
    """Join each period to its baseline and add ``anomaly = value - baseline``.

    Periods without a baseline are dropped (inner join).
    """
    return (series.join(baseline, list(on), "inner")
                  .withColumn("anomaly", F.col(value) - F.col(base)))


def rows_at_extreme(df: DataFrame, keys: Sequence[str], measure: str, kind: str = "max",
                    bounded_groups: bool = False) -> DataFrame:
    """Rows of ``df`` whose ``measure`` equals its group's max (or min), ties all kept.

    The extreme is computed by a hash aggregate with map-side partial
    aggregation, then joined back on the keys and the value. No window is
    used, so a group holding a large share of the rows never lands in one
    task. With ``bounded_groups=True`` the caller guarantees few groups
    (for example one per calendar year) and the extremes are broadcast.
    """
    agg = F.max(measure) if kind == "max" else F.min(measure)
    ext = (df.where(F.col(measure).isNotNull())
             .groupBy(*[F.col(k).alias(f"__key_{i}") for i, k in enumerate(keys)])
             .agg(agg.alias("__extreme")))
    if bounded_groups:
        ext = F.broadcast(ext)
    cond = [F.col(k).eqNullSafe(F.col(f"__key_{i}")) for i, k in enumerate(keys)]
    cond.append(F.col(measure) == F.col("__extreme"))
    cond_all = cond[0]
    for c in cond[1:]:
        cond_all = cond_all & c
    return df.join(ext, cond_all, "left_semi")
