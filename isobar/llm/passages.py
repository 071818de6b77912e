"""Removing passages that a document with a smaller id already holds.

A window is ``WINDOW`` words in a row. Its words go if a smaller id has the same
window anywhere. Hashing every window would move more data than the texts
themselves, so the search starts from anchors: shorter windows at the places of a
difference cover, counted modulo its period from the start of the text. Wherever
two texts share a window, both have an anchor at the same place within it. Anchors
that several documents hold are then extended: of the windows around them, each
finds its smallest document.

Documents are dealt into shards of bounded size. A shard sends each key once or
twice, with its smallest and its largest document, however many copies it holds.
Keys travel packed, and meet in buckets that bound the work of a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.llm.common import table
from isobar.llm.packing import bucketed, pack, unpack
from isobar.llm.words import join_words, split_words

WINDOW = 13
COVER, COVER_PERIOD = (0, 1, 3), 7  # every difference modulo 7 lies between two of the three
ANCHOR = WINDOW - COVER_PERIOD + 1  # so that a window holds an anchor at every shift
SHARD_BYTES = 4_000_000  # of text
BUCKET_BYTES = 16_000_000  # of text whose keys meet in one bucket

LAST = 2 ** 63 - 1  # documents without an id come after all others
MIX = np.uint64(0x9E3779B97F4A7C15)

KEYS = "bucket long, part long, keys binary, found binary"  # ``found``: documents
MARKS = "part long, keys binary, found binary"


class Shard:
    """The words of some documents, one after another."""

    def __init__(self, rows: pa.Table):
        self.bounds, self.words = split_words(rows["text"].combine_chunks())
        encoded = self.words.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.binary()).to_pylist()
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct))
        self.hashes = hashes[encoded.indices.to_numpy()] if len(distinct) else hashes
        sizes = np.diff(self.bounds)
        self.doc = np.repeat(rows["doc"].to_numpy(), sizes)
        self.place = np.arange(len(self.words)) - np.repeat(self.bounds[:-1], sizes)  # within the text
        self.left = np.repeat(sizes, sizes) - self.place

    def keys(self, size: int) -> np.ndarray:
        """For each word, a number for the ``size`` words from there on; meaningless near a text's end."""
        words = np.concatenate([self.hashes, np.zeros(size, np.uint64)])
        mixed = self.hashes.copy()
        for k in range(1, size):
            mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX + words[k:len(mixed) + k]
        return mixed ^ (mixed >> np.uint64(32))

    def anchors(self) -> np.ndarray:
        """Words at which an anchor starts."""
        return np.flatnonzero(np.isin(self.place % COVER_PERIOD, COVER) & (self.left >= ANCHOR))

    def around(self, anchors: np.ndarray) -> np.ndarray:
        """Words at which a window around one of ``anchors`` starts."""
        starts = np.zeros(len(self.words), bool)
        for back in range(WINDOW - ANCHOR + 1):
            starts[anchors[self.place[anchors] >= back] - back] = True
        return np.flatnonzero(starts & (self.left >= WINDOW))


def grouped(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``order, first, last``: entries by key, then document, and where in that order each key begins and ends."""
    order = np.lexsort([docs, keys])
    new = np.flatnonzero(np.diff(keys[order])) + 1 if len(order) else order
    return order, np.concatenate([[0], new])[:len(order)], np.concatenate([new, [len(order)]])[:len(order)] - 1


def packed(shard: int, keys: np.ndarray, docs: np.ndarray, buckets: int) -> pa.Table:
    """Each key with its smallest and its largest document, by bucket.

    Entries stay in the order of the text, in which a document's id repeats and so takes no room.
    """
    order, first, last = grouped(keys, docs)
    several = docs[order[first]] != docs[order[last]]
    kept = np.sort(np.concatenate([order[first], order[last[several]]]))
    return bucketed(shard, keys[kept], docs[kept], buckets)


def shared(rows: pa.Table) -> pa.Table:
    """The keys of a bucket that several documents hold, with the smallest, for each shard that has them."""
    keys, starts, ends = unpack(rows["keys"], np.uint64)
    docs = unpack(rows["found"], np.int64)[0]
    order, first, last = grouped(keys, docs)
    owner, several = np.empty_like(docs), np.empty(len(docs), bool)
    owner[order] = np.repeat(docs[order[first]], last - first + 1)
    several[order] = np.repeat(docs[order[first]] < docs[order[last]], last - first + 1)
    before = np.concatenate([[0], np.cumsum(several)])
    starts, ends = before[starts], before[ends]
    return pa.table({"part": rows["part"], "keys": pack(keys[several], starts, ends), "found": pack(owner[several], starts, ends)})


def marked(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A shard's shared keys in ascending order, with the smallest document of each."""
    keys, owners = unpack(rows["keys"], np.uint64)[0], unpack(rows["found"], np.int64)[0]
    order = np.argsort(keys, kind="stable")
    return keys[order], owners[order]


def found_in(keys: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``there, at``: which of ``keys`` the sorted ``among`` holds, and where."""
    at = np.searchsorted(among, keys)
    there = at < len(among)
    there[there] = among[at[there]] == keys[there]
    return there, at


def without_repeats(rows: pa.Table, marks: pa.Table) -> pa.Table:
    """Texts of a shard less the words of windows that a smaller document holds."""
    shard, (known, owners) = Shard(rows), marked(marks)
    start = np.flatnonzero(shard.left >= WINDOW)
    there, at = found_in(shard.keys(WINDOW)[start], known)
    start, owner = start[there], owners[at[there]]
    start = start[owner < shard.doc[start]]
    change = np.zeros(len(shard.words) + 1, np.int64)
    change[start] += 1
    change[start + WINDOW] -= 1
    kept = np.cumsum(change[:-1]) == 0
    before = np.concatenate([[0], np.cumsum(~kept)])
    return pa.table([rows["doc_id"], pa.array(np.diff(shard.bounds)), pa.array(np.diff(before[shard.bounds])),
                     join_words(shard.bounds, shard.words, kept)], names=["doc_id", "n_words", "n_removed", "text"])


def drop_passages(docs: DataFrame, shard_bytes: int = SHARD_BYTES, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` of every row, without passages that a smaller ``doc_id`` holds.

    ``text`` has the words left, joined by one space. Windows are those of the input,
    not of what is left. A null or empty text has no words. Rows of one id count as one
    document, and rows without an id as the last one. Other columns are ignored.
    Keys have 64 bits: two different windows are taken for one with odds of 1 in 2 ** 64.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards, buckets = size // shard_bytes + 1, size // bucket_bytes + 1
    texts = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).alias("shard"), "doc_id",
                        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"), "text")

    def anchor_keys(rows: pa.Table) -> pa.Table:
        shard = Shard(rows)
        at = shard.anchors()
        return packed(rows["shard"][0].as_py(), shard.keys(ANCHOR)[at], shard.doc[at], buckets)

    def window_keys(rows: pa.Table, marks: pa.Table) -> pa.Table:
        if not len(rows):
            return packed(0, np.empty(0, np.uint64), np.empty(0, np.int64), buckets)
        shard = Shard(rows)
        anchors = shard.anchors()
        there, _ = found_in(shard.keys(ANCHOR)[anchors], marked(marks)[0])
        at = shard.around(anchors[there])
        return packed(rows["shard"][0].as_py(), shard.keys(WINDOW)[at], shard.doc[at], buckets)

    by_shard = texts.groupBy("shard")
    anchors = by_shard.applyInArrow(anchor_keys, KEYS).groupBy("bucket").applyInArrow(shared, MARKS)
    windows = (by_shard.cogroup(anchors.groupBy("part")).applyInArrow(window_keys, KEYS)
                       .groupBy("bucket").applyInArrow(shared, MARKS))
    schema = T.StructType([docs.schema["doc_id"], *T.StructType.fromDDL("n_words long, n_removed long, text string")])
    return by_shard.cogroup(windows.groupBy("part")).applyInArrow(without_repeats, schema)


def run_drop_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and the hash of what is left, for every document."""
    return drop_passages(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
