"""Result comparison helpers: Spark DataFrames against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["stations", "temperature_readings", "precipitation_readings", "region_stations",
          "forecast_targets", "delivery_lines", "archive_lines", "region_list_lines"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _sort_key(row):
    out = []
    for v in row:
        v = _norm(v)
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, round(v, 6) if math.isfinite(v) else v))
        elif isinstance(v, bool):
            out.append((2, int(v)))
        elif isinstance(v, (int,)):
            out.append((1, float(v)))
        else:
            out.append((3, str(v)))
    return out


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(left: list[tuple], right: list[tuple], label: str = "") -> None:
    """Multiset equality with float tolerance."""
    assert len(left) == len(right), f"{label}: {len(left)} rows vs {len(right)}"
    ls, rs = sorted(left, key=_sort_key), sorted(right, key=_sort_key)
    for i, (a, b) in enumerate(zip(ls, rs)):
        assert len(a) == len(b), f"{label}: row widths differ at {i}: {a} vs {b}"
        for x, y in zip(a, b):
            assert _close(x, y), f"{label}: row {i} differs: {a} vs {b}"


def assert_matches_sql(df, tables_dir: str, sql: str, label: str = "") -> None:
    """Spark result equals the DuckDB reference result: same columns, same rows."""
    scols, srows = spark_rows(df)
    dcols, drows = duck_rows(tables_dir, sql)
    assert scols == dcols, f"{label}: columns {scols} vs {dcols}"
    assert_same_rows(srows, drows, label)
