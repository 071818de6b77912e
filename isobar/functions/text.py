"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware; \z anchors at the very end.
_EDGE_SPACE = r"(?U)^\s+|\s+\z"


def trim_space(col) -> Column:
    """Remove surrounding white space (spaces, tabs, no-break spaces, ...)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_SPACE, "")


def has_edge_space(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c != trim_space(c)
