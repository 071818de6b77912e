"""Joining near copies by the Jaccard similarity of their word shingles.

Texts with equal shingle sets form one class, and only classes are compared.
Classes are put into groups of similar ones, those that agree in a band of
minimum hashes. A pair at the threshold shares a group with a probability of
1 - (1 - 0.8 ** 4) ** 32, which is all but one in 20 million.

Within a group, each class is first compared with a leader, the class that
shares groups with most others and so lies closest to their common origin. What
that leaves apart is settled by token-group blocks. A block holds members with
the union of their shingles and a matrix of which member has which. A class
meets every block of its group, and opens only those whose union holds enough
of its own shingles to allow a link. Blocks and the classes that meet them have
a bounded number of shingles, so no task holds a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.common import CACHE_WORDS, stored, table

SHINGLE = 5
PERCENT = 80  # of the union that two sets must share
BANDS, BAND_ROWS = 32, 4
BLOCK_SHINGLES = 1_000_000  # of a block's members, and of the classes that meet it at once

NO_ID = 2 ** 63 - 1  # rows without an id come last
SEEDS = np.random.default_rng(20_240_501).integers(1, 2 ** 63, (2, BANDS * BAND_ROWS), dtype=np.uint64) | np.uint64(1)
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


HASHES = WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct shingles of a text, hashed; its one sequence if it is short."""
    words = text.encode().lower().split() if text else []  # ASCII case and white space only
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < SHINGLE:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))], np.uint64)
    hashes = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    n = len(words) - SHINGLE + 1
    mixed = hashes[:n].copy()
    for k in range(1, SHINGLE):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX + hashes[k:n + k]
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def bands(items: np.ndarray) -> list[int]:
    """One number per band of minimum hashes."""
    low = np.full(BANDS * BAND_ROWS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(items), 2_000):
        part = items[start:start + 2_000, None] * SEEDS[0]
        part ^= part >> np.uint64(31)
        part *= SEEDS[1]
        np.minimum(low, part.min(axis=0), out=low)
    return [xxhash.xxh3_64_intdigest(band.tobytes(), seed=i) - 2 ** 63 for i, band in enumerate(low.reshape(BANDS, BAND_ROWS))]


def linked(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets share ``PERCENT`` of their union."""
    if 100 * min(len(a), len(b)) < PERCENT * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= PERCENT * (len(a) + len(b) - both)


def sketches(docs: DataFrame) -> DataFrame:
    """``doc, class, n_shingles, bands`` per row; no class without words."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.doc, batch.text):
                items = shingles(text)
                rows.append((doc, xxhash.xxh3_128_digest(items.tobytes()), len(items), bands(items)) if len(items)
                            else (doc, None, 0, None))
            yield pd.DataFrame(rows, columns=["doc", "class", "n_shingles", "bands"])

    return (docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), "text")
                .mapInPandas(sketch, "doc long, class binary, n_shingles long, bands array<long>"))


def class_sets(docs: DataFrame, owners: DataFrame) -> DataFrame:
    """``class, items``: the shingle sets of the classes that ``owners`` names by document.

    Owners grow with the documents, so they are never sent to all tasks.
    """

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            items = [shingles(text).tobytes() for text in batch.text]
            yield pd.DataFrame({"class": [xxhash.xxh3_128_digest(x) for x in items], "items": items})

    found = (docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), "text").where("text is not null")
                 .join(owners.hint("merge"), "doc", "left_semi").mapInPandas(sets, "class binary, items binary"))
    return found.dropDuplicates(["class"])


def components(links: DataFrame) -> DataFrame:
    """``class, root``: for every class that ``a, b`` links, the smallest it reaches.

    Alternates between hanging all larger neighbours and all smaller ones on the
    smallest, which halves distances, until every class stands in the edges once
    as a root, or once as hanging on one.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = stored(edges, "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        edges = stored(small.select("e.*").where("a != b").distinct(), "components")
        places = edges.select("a").unionByName(edges.select(F.col("b").alias("a")).distinct())
        if places.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty():
            return edges.select(F.col("a").alias("class"), F.col("b").alias("root"))


def crowded_groups(classes: DataFrame) -> DataFrame:
    """``band, class, doc, n_shingles, near`` of all groups with several classes.

    ``near`` is the number of members over all groups of the class.
    """
    # most groups have one class, so a class travels as a short key until those are gone
    key = F.xxhash64("class").alias("key")
    members = classes.select(key, F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    crowded = (members.join(sizes, "band").groupBy("key")
                      .agg(F.sum("n").alias("near"), F.collect_list("band").alias("bands")))
    return (classes.select(key, "class", "doc", "n_shingles").join(crowded, "key")
                   .select("class", "doc", "n_shingles", "near", F.explode("bands").alias("band")))


def leader_links(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the classes of a group and its leader."""
    leaders = members.groupBy("band").agg(F.max(F.struct("near", "class", "n_shingles")).alias("leader"))
    smaller, larger = (f("n_shingles", "leader.n_shingles") for f in (F.least, F.greatest))
    pairs = (members.join(leaders, "band").where(100 * smaller >= PERCENT * larger)  # others can't share enough
                    .select(F.col("class").alias("a"), F.col("leader.class").alias("b")).where("a != b").distinct())

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([linked(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(a, b)])

    return (pairs.join(sets.select(F.col("class").alias("a"), F.col("items").alias("x")).hint("merge"), "a")
                 .join(sets.select(F.col("class").alias("b"), F.col("items").alias("y")).hint("merge"), "b")
                 .where(similar("x", "y")).select("a", "b"))


def open_groups(members: DataFrame, roots: DataFrame) -> DataFrame:
    """``members`` with ``root``, of the groups that still hold several components.

    A group of two is settled: one of them was the other's leader.
    """
    rooted = members.join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    several = (rooted.groupBy("band").agg(F.min("root").alias("x"), F.max("root").alias("y"), F.count(F.lit(1)).alias("n"))
                     .where("x != y and n > 2").select("band"))
    return rooted.join(several, "band", "left_semi")


class Block:
    """Which of some sets hold which item, as a sparse matrix over their union."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        items = np.concatenate(sets)
        order = np.argsort(items, kind="stable")
        self.union, starts = np.unique(items[order], return_index=True)
        self.holders = np.split(np.repeat(np.arange(len(sets)), self.sizes)[order], starts[1:])

    def linked(self, items: np.ndarray) -> np.ndarray:
        """Numbers of the sets that share ``PERCENT`` of their union with ``items``."""
        at = np.minimum(np.searchsorted(self.union, items), len(self.union) - 1)
        at = at[self.union[at] == items]
        if 100 * len(at) < PERCENT * len(items):
            return at[:0]  # no member can share enough
        shared = np.bincount(np.concatenate([self.holders[i] for i in at]), minlength=len(self.sizes))
        return np.flatnonzero(100 * shared >= PERCENT * (self.sizes + len(items) - shared))


def open_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of components that the classes meeting a block link."""
    rows = rows.assign(items=[np.frombuffer(x, np.uint64) for x in rows["items"]])
    members, queries = rows[~rows["query"]], rows[rows["query"]]
    links = set()
    if len(members) and len(queries):
        block, roots = Block(list(members["items"])), list(members.root)
        for root, items in zip(queries.root, queries["items"]):
            links.update((root, roots[i]) for i in block.linked(items) if roots[i] != root)
    return pd.DataFrame(list(links), columns=["a", "b"])


def block_links(members: DataFrame, sets: DataFrame, block_shingles: int) -> DataFrame:
    """All links left between the components of each group, as pairs of roots.

    The members of all components but a group's largest meet the blocks of the
    group; two members of the largest are connected already.
    """
    sizes = members.groupBy("band", "root").agg(F.sum("n_shingles").alias("n"))
    groups = sizes.groupBy("band").agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("n"))
    placed = members.join(groups.select(
        "band", F.col("main.root").alias("main"), F.ceil(F.col("n") / block_shingles).cast("int").alias("blocks"),
        F.ceil((F.col("n") - F.col("main.n")) / block_shingles).cast("int").alias("turns")), "band")

    def dealt(among: str) -> Column:
        return F.array(F.pmod(F.xxhash64("class"), F.col(among)).cast("int"))

    def every(among: str) -> Column:
        return F.sequence(F.lit(0), F.col(among) - 1)

    own = placed.select("band", "class", "root", F.lit(False).alias("query"), dealt("blocks").alias("block"), every("turns").alias("turn"))
    asked = placed.where("root != main").select(
        "band", "class", "root", F.lit(True).alias("query"), every("blocks").alias("block"), dealt("turns").alias("turn"))
    return (own.unionByName(asked).withColumn("block", F.explode("block")).withColumn("turn", F.explode("turn"))
               .join(sets.hint("merge"), "class").groupBy("band", "block", "turn").applyInPandas(open_block, "a binary, b binary"))


def near_copies(docs: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row.

    ``component_id`` is the smallest ``doc_id`` that links reach, the row's own
    included. Two texts link when their sets share 80% or more of their union.
    Texts without words link with nothing. Rows without an id take part, and
    stay without a component unless they reach a row with one.
    """
    drawn = stored(sketches(docs), "sketches")
    classes = (drawn.where("class is not null").groupBy("class")
                    .agg(F.min("doc").alias("doc"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")))
    groups = stored(crowded_groups(classes), "groups")
    sets = stored(class_sets(docs, groups.select("doc").distinct()), "sets")
    roots = components(leader_links(groups, sets))
    left = stored(open_groups(groups, roots), "open-groups")
    joined = components(block_links(left, sets, block_shingles)).select(F.col("class").alias("root"), F.col("root").alias("last"))
    rooted = (classes.select("class", "doc").join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
                     .join(joined, "root", "left").withColumn("root", F.coalesce("last", "root")))
    smallest = rooted.groupBy("root").agg(F.min("doc").alias("component"))
    named = rooted.join(smallest, "root").select("class", "component")

    def shown(column: str) -> Column:
        return F.when(F.col(column) != NO_ID, F.col(column))

    return drawn.join(named, "class", "left").select(
        shown("doc").alias("doc_id"), "n_shingles", F.coalesce(shown("component"), shown("doc")).alias("component_id"))


def first_of_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near copies, that with the smallest id.

    Rows without an id are kept. If one id holds several texts, each of them stays once.
    """
    first = (near_copies(docs).where("doc_id = component_id").select(F.col("doc_id").alias("__first")).distinct())
    with_id = docs.join(first, F.col("doc_id") == F.col("__first"), "left_semi")
    with_id = with_id.withColumn("__text", F.xxhash64("text")).dropDuplicates(["doc_id", "__text"]).drop("__text")
    return with_id.unionByName(docs.where("doc_id is null"))


def run_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_copies(table(spark, tables_dir, "documents"))
