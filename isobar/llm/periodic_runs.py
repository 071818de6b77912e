"""Finding stretches of a text that repeat one phrase over and over.

A run is a stretch of words whose smallest period fits into it at least
``MIN_REPEATS`` times, and that no neighbouring word prolongs. For a period p,
a run holds many words in a row that equal the word p places on. So it is enough
to look at every third multiple of p or so, which for all periods together takes
n log n looks at a text of n words. Where the two words agree, the run's ends
follow from how far the text agrees with itself p places on, in both directions.

Such questions are answered at once, whatever the length. The suffixes that
begin at the places of a difference cover are sorted, with the lengths that
neighbours in this order have in common. Of any two places, both lie in the cover
a few words further on. From there the shared length is the smallest between
the two in sorted order, which a sparse table holds.

The texts of a portion are worked on together, parted by numbers found only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.llm.words import join_words, portions, split_words

MIN_REPEATS = 4
MIN_WORDS = 6
COVER, COVER_PERIOD = np.array([0, 1, 3, 9]), 13  # every difference modulo 13 lies between two of the four
LOOKS = 2_000_000  # places compared at once

RUN = "array<struct<start:long,length:long,period:long>>"


class CommonLengths:
    """How many items from two places on are the same.

    The last of ``items`` must occur nowhere else.
    """

    def __init__(self, items: np.ndarray):
        self.items = np.concatenate([items, np.zeros(2 * COVER_PERIOD, items.dtype)])
        n = len(items)
        classes = [np.arange(r, n, COVER_PERIOD) for r in COVER]
        sizes = np.array([len(c) for c in classes])
        self.first = np.full(COVER_PERIOD, -1)
        self.first[COVER] = np.cumsum(sizes) - sizes
        sampled = (self.first >= 0)[(np.arange(COVER_PERIOD)[:, None] + np.arange(COVER_PERIOD)) % COVER_PERIOD]
        # how far on two places, given modulo the period, first lie in the cover both
        self.shift = (sampled[:, None] & sampled[None]).argmax(axis=2)

        levels = self.ranked(np.concatenate(classes), np.repeat(np.cumsum(sizes), sizes))
        self.rank = levels[-1]
        order = np.argsort(self.rank)
        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int32)
        for depth in range(len(levels) - 1, -1, -1):
            same = (levels[depth][a] == levels[depth][b]).astype(np.int32) << depth
            a, b, common = a + same, b + same, common + same
        self.lowest = [common]
        while 2 << (len(self.lowest) - 1) <= len(common):
            last, width = self.lowest[-1], 1 << (len(self.lowest) - 1)
            self.lowest.append(np.minimum(last[:-width], last[width:]))

    def ranked(self, places: np.ndarray, class_end: np.ndarray) -> list[np.ndarray]:
        """Ranks of the sampled suffixes by their first 1, 2, 4 ... blocks, until all differ."""
        blocks = self.items[places[:, None] + np.arange(COVER_PERIOD)].astype(">u4")
        rank = np.unique(blocks.view(f"S{4 * COVER_PERIOD}").ravel(), return_inverse=True)[1]
        levels, at = [rank], np.arange(len(places))
        while rank.max(initial=0) < len(places) - 1:
            later = at + (1 << (len(levels) - 1))
            follows = np.where(later < class_end, rank[np.minimum(later, len(places) - 1)] + 1, 0)
            rank = np.unique(rank * (len(places) + 1) + follows, return_inverse=True)[1]
            levels.append(rank)
        return levels

    def matched(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Number of equal items from ``a`` and ``b`` on, counted one by one up to ``most``."""
        found = np.zeros(len(a), np.int64)
        left = np.flatnonzero(most > 0)
        while len(left):
            left = left[self.items[a[left] + found[left]] == self.items[b[left] + found[left]]]
            found[left] += 1
            left = left[found[left] < most[left]]
        return found

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each two different places, the number of items they have in common."""
        shift = self.shift[a % COVER_PERIOD, b % COVER_PERIOD]
        found = self.matched(a, b, shift)
        far = np.flatnonzero(found == shift)
        x, y = a[far] + shift[far], b[far] + shift[far]
        x, y = (self.rank[self.first[p % COVER_PERIOD] + p // COVER_PERIOD] for p in (x, y))
        low, high = np.minimum(x, y), np.maximum(x, y)
        depth = np.frexp(high - low)[1] - 1
        blocks = np.empty(len(far), np.int64)
        for level in np.unique(depth):
            at = depth == level
            table = self.lowest[level]
            blocks[at] = np.minimum(table[low[at]], table[high[at] - (1 << level)])
        found[far] += blocks * COVER_PERIOD
        found[far] += self.matched(a[far] + found[far], b[far] + found[far], np.full(len(far), COVER_PERIOD))
        return found


def looks(starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``place, period`` for all places to look at, in ascending order of periods within a text."""
    longest = lengths // MIN_REPEATS
    text = np.repeat(np.arange(len(lengths)), longest)
    period = np.arange(len(text)) - np.repeat(np.cumsum(longest) - longest, longest) + 1
    step = np.maximum(MIN_WORDS, MIN_REPEATS * period) - period
    number = -(-(lengths[text] - period) // step)
    ends = np.cumsum(number)
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + LOOKS, "right")))
        some = slice(at, stop)
        grid = np.arange(before, ends[stop - 1]) - np.repeat(ends[some] - number[some], number[some])
        yield (np.repeat(starts[text[some]], number[some]) + grid * np.repeat(step[some], number[some]),
               np.repeat(period[some], number[some]))
        at = stop


def find_runs(bounds: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, end, period`` of all runs in texts of numbered ``words``, by start, then period.

    Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``.
    """
    lengths = np.diff(bounds)
    texts = np.flatnonzero(lengths >= MIN_WORDS)
    if not len(texts):
        return (np.empty(0, np.int64),) * 3
    # a border before, between and after the texts
    own = np.arange(len(words)) + np.repeat(np.arange(len(lengths)), lengths) + 1
    items = np.empty(len(words) + len(bounds), np.int64)
    items[bounds + np.arange(len(bounds))] = np.arange(len(bounds)) + 1
    items[own] = words + len(bounds) + 1
    forward, backward, last = None, None, len(items) - 1
    found = [np.empty((3, 0), np.int64)]
    for place, period in looks((bounds[:-1] + np.arange(len(lengths)) + 1)[texts], lengths[texts]):
        same = items[place] == items[place + period]
        place, period = place[same], period[same]
        if not len(place):
            continue
        forward = forward or CommonLengths(items)
        end = place + forward(place, place + period) + period
        backward = backward or CommonLengths(items[::-1])
        start = place + 1 - backward(last - place, last - place - period)
        long = end - start >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
        found.append(smallest(np.stack([start[long], end[long], period[long]])))
    start, end, period = smallest(np.concatenate(found, axis=1))
    order = np.lexsort([period, start])
    text = np.searchsorted(bounds[1:] + np.arange(len(lengths)) + 1, start, "right")
    return tuple(x[order] for x in (start - text - 1, end - text - 1, period))


def smallest(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with its first period, which is its smallest."""
    return runs[:, np.sort(np.unique(runs[0] << 32 | runs[1], return_index=True)[1])]


def collapsed(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Runs of a portion's texts, and the texts without repeats."""
    bounds, words = split_words(batch["text"])
    start, end, period = find_runs(bounds, words.dictionary_encode().indices.to_numpy().astype(np.int64))
    # each word after a run's first period lies within the run's repeats
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    texts = np.searchsorted(start, bounds).astype(np.int32)
    own = np.repeat(bounds[:-1], np.diff(texts))
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - own, end - start, period)], ["start", "length", "period"])
    return pa.RecordBatch.from_arrays([
        batch["doc_id"], pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(texts), runs),
        join_words(bounds, words, np.cumsum(change[:-1]) == 0)], names=["doc_id", "n_words", "runs", "text"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, text`` of every row: its runs, and what is left when each keeps one period.

    ``runs`` holds ``start`` (number of a word), ``length`` and ``period`` in words,
    by start, then period. ``text`` has the words left, joined by one space. A null or
    empty text has no words and no runs. Repeated rows stay; other columns are ignored.
    """
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL(f"n_words long, runs {RUN}, text string")])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            yield collapsed(batch)

    return docs.select("doc_id", "text").mapInArrow(work, schema)


def run_digests(docs: DataFrame) -> DataFrame:
    """For every row, its number of runs, the run with most repeats, and digests of all runs and of the text left."""
    order = F.transform("runs", lambda r: F.struct(
        (-r.length / r.period).alias("repeats"), r.start.alias("start"), r.period.alias("period"), r.length.alias("length")))
    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r.start, r.length, r.period))
    return (collapse_runs(docs).withColumn("best", F.array_min(order)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256")))
