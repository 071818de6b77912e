"""Words of many texts at once, without a Python object for each word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PORTION_BYTES = 4_000_000  # of text that a task works on at once; a longer text is a portion by itself


def portions(batches: Iterator[pa.RecordBatch], size: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in parts of about ``size`` bytes of ``text``."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """``bounds, words``: text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``.

    Words are parted by the white space of ASCII alone. A null has none.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)  # white space at either end gives an empty word
    before = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    offsets = lists.offsets.to_numpy()
    return before[offsets - offsets[0]], words.filter(filled)


def join_words(bounds: np.ndarray, words: pa.Array, kept: np.ndarray) -> pa.Array:
    """The texts that ``split_words`` took apart, of their ``kept`` words joined by one space."""
    before = np.concatenate([[0], np.cumsum(kept)])
    lists = pa.ListArray.from_arrays(pa.array(before[bounds], pa.int32()), words.filter(pa.array(kept)))
    return pc.binary_join(lists, " ")
