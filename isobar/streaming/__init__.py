"""Structured Streaming versions of the running aggregates, deduplication and
delivery loading."""

from isobar.streaming.aggregates import (
    DailyPrecipitationTotals,
    HeatAlerts,
    MonthlyReadingsAbove,
    RegionalMonthlyPrecipitation,
    StationDailyExtremes,
)
from isobar.streaming.common import latest_per_key, read_stream, run_to_end, stream_path
from isobar.streaming.pipelines import DedupeReadings, DeliveryLoader

__all__ = [
    "DailyPrecipitationTotals", "DedupeReadings", "DeliveryLoader", "HeatAlerts",
    "MonthlyReadingsAbove", "RegionalMonthlyPrecipitation", "StationDailyExtremes",
    "latest_per_key", "read_stream", "run_to_end", "stream_path",
]
