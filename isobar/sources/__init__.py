"""Readers, delivery parsing and writers."""

from isobar.sources.tables import (
    WeatherTables,
    read_delivery_lines,
    read_forecast_targets,
    read_precipitation,
    read_region_stations,
    read_stations,
    read_table,
    read_temperature,
    table_path,
)

__all__ = [
    "WeatherTables",
    "read_delivery_lines",
    "read_forecast_targets",
    "read_precipitation",
    "read_region_stations",
    "read_stations",
    "read_table",
    "read_temperature",
    "table_path",
]
