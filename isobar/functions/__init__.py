"""Column expressions: calendar parts, geometry, kernels and text."""

from isobar.functions.calendar import in_years, month_col, time_seconds, with_calendar_parts, year_col
from isobar.functions.text import has_edge_space, trim_space

__all__ = [
    
     "has_edge_space",
    "in_years", "month_col", "time_seconds", "trim_space", "with_calendar_parts",
     "year_col",
]
