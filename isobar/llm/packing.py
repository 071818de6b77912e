"""Keys of many documents as packed numbers, dealt into buckets.

A part of the documents sends its keys as one row per bucket, and a bucket sends
back what it found out about them. So no row is needed for each key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def bucketed(part: int, keys: np.ndarray, values: np.ndarray, buckets: int) -> pa.Table:
    """``bucket, part, keys, found``: unsigned ``keys`` with their ``values``, in the order given within a bucket."""
    bucket = (keys % keys.dtype.type(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    numbers, starts = np.unique(bucket[order], return_index=True)
    ends = [*starts[1:], len(order)]
    keys, values = keys[order], values[order]
    return pa.table({"bucket": numbers, "part": np.full(len(numbers), part, np.int64),
                     "keys": pack(keys, starts, ends), "found": pack(values, starts, ends)})


def pack(numbers: np.ndarray, starts: list[int], ends: list[int]) -> pa.Array:
    return pa.array([numbers[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())


def unpack(column: pa.ChunkedArray, kind: type) -> tuple[np.ndarray, list[int], list[int]]:
    """``numbers, starts, ends``: those of all rows together, and where each row's lie."""
    rows = [np.frombuffer(row, kind) for row in column.to_pylist()]
    ends = np.cumsum([len(row) for row in rows]).tolist()
    return np.concatenate([np.empty(0, kind), *rows]), [0, *ends[:-1]][:len(ends)], ends
