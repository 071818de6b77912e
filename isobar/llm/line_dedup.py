"""Removing lines that earlier documents already hold.

Documents arrive in batches by ascending id. The keys of all lines seen so far
are kept as sorted runs of hashes. A batch's keys are merge-joined against the
runs: a key found there belongs to an earlier document, and a new key belongs
to the smallest id of the batch that has it. The batch's new keys become a run
of level 0; ``FAN_IN`` runs of a level are merged into one of the next, so that
a later batch joins few runs however many came before.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.common import stored, table

MIN_KEY_CHARS = 10
BATCHES = 4
FAN_IN = 3
KEY_BYTES = 12  # of the 128-bit hash; ties between different lines stay out of reach

LAST = 2 ** 63 - 1  # documents without an id come after all others


def line_key(line: str) -> bytes | None:
    """Hash of a line without outer white space and with A-Z lower-cased; none if short."""
    text = line.strip(" \t\n\x0b\f\r")
    return xxhash.xxh3_128_digest(text.encode().lower())[:KEY_BYTES] if len(text) >= MIN_KEY_CHARS else None


def line_keys(docs: DataFrame) -> DataFrame:
    """``key, doc``: the distinct line keys of each row."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = [(key, doc) for doc, text in zip(batch.doc, batch.text) if text
                     for key in {line_key(line) for line in text.split("\n")} if key]
            yield pd.DataFrame(pairs, columns=["key", "doc"])

    return (docs.select(F.coalesce("doc_id", F.lit(LAST)).alias("doc"), "text")
                .mapInPandas(keys, "key binary, doc long"))


def batch_bounds(docs: DataFrame, batches: int) -> list[int]:
    """The largest id of each batch but the last, for batches of about equal size."""
    shares = [(i + 1) / batches for i in range(batches - 1)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 10_000)).first()[0] if shares else None
    return sorted(set(found or []))


class Runs:
    """Sorted runs of the line keys seen so far, by level."""

    def __init__(self, fan_in: int):
        self.fan_in, self.levels = fan_in, [[]]

    def seen(self, keys: DataFrame) -> DataFrame:
        """``keys`` with a column ``old``: whether a run holds the key."""
        runs = [run for level in self.levels for run in level]
        if not runs:
            return keys.withColumn("old", F.lit(False))
        known = runs[0]
        for run in runs[1:]:
            known = known.unionByName(run)
        return keys.join(known.withColumn("there", F.lit(True)), "key", "left").select(
            *keys.columns, F.col("there").isNotNull().alias("old"))

    def add(self, keys: DataFrame, level: int = 0) -> None:
        """Write ``keys`` as a sorted run, and merge the level when it is full."""
        run = stored(keys.repartition("key").sortWithinPartitions("key"), f"line-run-{level}")
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fan_in:
            first, *others = self.levels[level]
            for other in others:
                first = first.unionByName(other)
            self.levels[level] = []
            self.add(first, level + 1)


def repeated_lines(docs: DataFrame, batches: int = BATCHES, fan_in: int = FAN_IN) -> DataFrame:
    """``doc, keys``: for each document, the keys of lines that a smaller id holds."""
    bounds = batch_bounds(docs, batches)
    runs, found = Runs(fan_in), None
    for i, (low, high) in enumerate(zip([None, *bounds], [*bounds, None])):
        part = docs
        if low is not None:
            part = part.where((F.col("doc_id") > low) | F.col("doc_id").isNull())
        if high is not None:
            part = part.where(F.col("doc_id") <= high)
        lines = line_keys(part)
        keys = stored(runs.seen(lines.groupBy("key").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))),
                      "line-keys")
        # only keys of several documents go on to meet the lines again
        shared = keys.where("old or first < last")
        dropped = (lines.join(shared, "key").where("old or doc > first").select("doc", "key"))
        found = dropped if found is None else found.unionByName(dropped)
        if high is not None:
            runs.add(keys.where("not old").select("key"))
    return found.groupBy("doc").agg(F.collect_set("key").alias("keys"))


def drop_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with ``text`` less the repeated lines, and ``lines``, their number
    before and how many went.

    A line of at least ``MIN_KEY_CHARS`` characters stays only in the smallest
    ``doc_id`` that holds it, there as often as it occurs; short lines always
    stay. A null or empty text is one empty line. Rows of one id count as one
    document, and rows without an id as the last one.
    """

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def kept(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        rows = []
        for text, gone in zip(texts, keys):
            lines = (text or "").split("\n")
            gone = frozenset(map(bytes, gone)) if gone is not None else ()
            stay = [line for line in lines if line_key(line) not in gone] if gone else lines
            rows.append(("\n".join(stay), len(lines), len(lines) - len(stay)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    repeated = repeated_lines(docs, **options).withColumnsRenamed({"doc": "__doc", "keys": "__keys"})
    joined = docs.join(repeated, F.coalesce("doc_id", F.lit(LAST)) == F.col("__doc"), "left")
    columns = [F.col("__kept.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "lines"]
    return (joined.withColumn("__kept", kept("text", "__keys"))
                  .select(*columns, F.struct("__kept.n_lines", "__kept.n_dropped").alias("lines")))


def run_drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and the hash of the text that stays, for every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_lines(docs).select("doc_id", "lines.*", F.sha2("text", 256).alias("kept_sha256"))
