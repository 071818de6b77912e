"""Mixing sources to target weights by Pareto order sampling.

Each source has a target number of words, which its documents share by length: a
document with twice the words of another is wanted a little more often. It gets the
whole part of the number of times it is wanted as certain copies, and one more copy
with the remaining probability, its inclusion chance. Which documents get one is an
order sample: every document draws a random number, its rank is the odds of that
number over the odds of inclusion, and the lowest ranks are taken until their words
fill what the certain copies leave of the target.

Ranks are cut into buckets of about ``BUCKET_ROWS`` documents per source. A
running total over the buckets shows which are taken whole. Only the bucket in
which a source's target falls, and the next one, are walked document by document,
so no task holds a whole source.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from isobar.llm.common import WORD, table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
BUCKET_ROWS = 5_000
NO_ID = -2 ** 63


def word_count(text: str) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def row_tie() -> Column:
    """Tells rows of one id apart, and is the same in every run."""
    return F.xxhash64("source", "text")


def shared_out(rows: DataFrame, total: Column, tie: str, *group: str) -> DataFrame:
    """Adds ``target`` to rows with ``weight`` and ``limit``: their share of ``total`` by weight, up to the limit.

    What a full row can't use goes to the others of its group by weight. A row is full
    when its limit per weight is below the level at which the others share the rest, so
    one pass over the rows in order of that limit settles all.
    """
    everything = Window.partitionBy(*group)
    by_level = everything.orderBy(F.try_divide("limit", "weight"), tie)
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    level = F.try_divide(total - F.coalesce(F.sum("limit").over(before), F.lit(0.0)),
                         F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    # the level is highest at the first row that is not full, which settles it
    return (rows.withColumn("level", level)
                .withColumn("open", F.col("level") * F.col("weight") < F.col("limit"))
                .withColumn("level", F.max(F.when(F.col("open"), F.col("level"))).over(everything))
                .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")))
                .drop("limit", "level", "open"))


def source_targets(sources: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Adds ``target`` to ``source, source_size, weight``: the share of all words
    by weight, at most ``max_copies`` times the source's own."""
    limited = sources.withColumn("limit", F.col("source_size") * float(max_copies))
    return shared_out(limited, F.sum("source_size").over(Window.partitionBy()), "source")


def weighted_sources(sized: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """One row per source; ``weights`` go round the sources by name, null last."""
    cycle = F.array(*map(F.lit, weights))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
                 .withColumn("weight", F.get(cycle, place % len(weights))))


def inclusion(classes: DataFrame, weights: tuple[float, ...], max_copies: int) -> DataFrame:
    """How often documents of each ``source`` and ``length`` class (with ``size, n_docs``) are wanted.

    Adds ``whole`` copies and the ``chance`` of one more. A class weighs as much as its
    number. Texts without words, class 0, are taken once. ``drawn_from`` lists number and
    odds of all documents of the source that may get one more.
    """
    sources = source_targets(weighted_sources(classes, weights), max_copies).select(
        F.col("source").alias("of"), "source_size", F.col("target").alias("source_target"))
    wanted = shared_out(classes.join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("of")
                               .withColumns({"weight": F.col("length") * F.col("size").cast("double"),
                                             "limit": F.col("size") * float(max_copies)}),
                        F.col("source_target"), "length", "source")
    ratio = F.when(F.col("length") > 0, F.try_divide("target", "size")).otherwise(1.0)
    source = Window.partitionBy("source")
    some = F.col("chance") > 0
    return (wanted.withColumn("ratio", ratio).withColumn("whole", F.floor(F.col("ratio") + 1e-9).cast("int"))
                  .withColumn("chance", F.when(F.col("ratio") - F.col("whole") > 1e-9, F.col("ratio") - F.col("whole")).otherwise(0.0))
                  .withColumn("odds", F.col("chance") / (1 - F.col("chance")))
                  .withColumns({"drawn_from": F.collect_list(F.when(some, F.struct("n_docs", "odds"))).over(source),
                                "n_drawn": F.sum(F.when(some, F.col("n_docs")).otherwise(0)).over(source),
                                "n_settled": F.sum(F.when(some, 0).otherwise(F.col("n_docs"))).over(source),
                                "to_draw": F.sum(F.col("chance") * F.col("size")).over(source)}))


def place_of_rank() -> Column:
    """The share of a source's drawn documents that are expected at or below ``rank``.

    Grows with the rank, and is spread evenly from 0 to 1 whatever the chances are.
    """
    def below(c: Column) -> Column:
        return c.n_docs * (1 - 1 / (1 + F.col("rank") * c.odds))

    def count(c: Column) -> Column:
        return c.n_docs.cast("double")

    def total(of) -> Column:
        return F.aggregate(F.transform("drawn_from", of), F.lit(0.0), lambda a, b: a + b)

    return F.try_divide(total(below), total(count))


def take_in_order(bucket: pd.DataFrame) -> pd.DataFrame:
    """Walk the last buckets of a source by rank, taking each document that still fits.

    One more, the smallest left out, is taken if that ends nearer to the target.
    """
    bucket = bucket.sort_values(["rank", "tie", "size"], kind="stable")
    left, extra = bucket.room.iloc[0], []
    for size in bucket["size"]:
        extra.append(int(size <= left))
        left -= size * extra[-1]
    out = bucket["size"].where([not e for e in extra])
    if out.min() < 2 * left:
        extra[int(out.argmin())] = 1
    return bucket.assign(extra=pd.Series(extra, index=bucket.index, dtype="int32"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
        bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """``doc_id, tie, size, source_size, target, copies``: how often each row is taken.

    ``tie`` tells rows of one id apart. Random numbers come from hashes of the
    rows, so every run gives the same mix. A source's words end within half the
    smallest document that its last buckets leave out. Null texts have no words, and
    texts without words are taken once; null sources are one source.
    """
    # binary digits: one more for texts twice as long, none without words
    length = F.when(F.col("size") > 0, F.length(F.bin("size"))).otherwise(0)
    sized = docs.select("doc_id", "source", word_count("text").alias("size"), row_tie().alias("tie")).withColumn("length", length)
    classes = sized.groupBy("source", "length").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n_docs"))
    plan = inclusion(classes, weights, max_copies).select(
        F.col("source").alias("of"), F.col("length").alias("long"), "source_size", F.col("source_target").alias("target"),
        "whole", "odds", "drawn_from", "to_draw",
        F.ceil(F.when(F.col("odds") > 0, F.col("n_drawn")).otherwise(F.col("n_settled")) / bucket_rows).alias("buckets"))
    draw = (F.pmod(F.xxhash64("doc_id", "tie"), F.lit(2 ** 52)) + 0.5) / float(2 ** 52)
    even = F.floor(F.least(F.coalesce("place", "draw"), F.lit(1 - 1e-12)) * F.col("buckets"))
    drawn = (sized.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("length") == F.col("long"))).drop("of", "long", "length")
                  .withColumn("draw", draw)
                  .withColumn("rank", F.try_divide(F.col("draw") / (1 - F.col("draw")), F.col("odds")))
                  .withColumn("place", F.when(F.col("odds") > 0, place_of_rank()))
                  # documents that draw for nothing are in buckets below 0
                  .withColumn("bucket", F.when(F.col("odds") > 0, even).otherwise(-1 - even))
                  .drop("draw", "place", "drawn_from", "buckets", "odds"))
    filled = Window.partitionBy("source").orderBy("bucket")
    buckets = (drawn.groupBy("source", "bucket", "to_draw").agg(F.sum(F.when(F.col("bucket") >= 0, F.col("size")).otherwise(0)).alias("words"))
                    .withColumn("room", F.col("to_draw") - (F.sum("words").over(filled) - F.col("words")))
                    .withColumn("cut", (F.col("bucket") >= 0) & (F.col("room") > 0) & (F.col("words") > F.col("room")))
                    .withColumn("next", F.lag("cut", 1, False).over(filled))
                    .select(F.col("source").alias("of"), F.col("bucket").alias("at"), (F.col("cut") | F.col("next")).alias("walk"),
                            F.when(F.col("next"), F.lag("room").over(filled)).otherwise(F.col("room")).alias("room")))
    placed = drawn.join(buckets, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at"))).drop("of", "at")
    keep = ["doc_id", "source", "tie", "size", "source_size", "target", "whole", "rank", "bucket", "room"]
    settled = placed.where("not walk").select(*keep, ((F.col("bucket") >= 0) & (F.col("room") > 0)).cast("int").alias("extra"))
    border = placed.where("walk").select(*keep)
    walked = border.groupBy("source").applyInPandas(take_in_order, StructType([*border.schema, StructField("extra", IntegerType())]))
    return settled.unionByName(walked).select(
        "doc_id", "tie", "size", "source_size", "target", (F.col("whole") + F.col("extra")).alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of the mix: each row of ``docs`` as often as it is taken.

    Rows that share id, source and text are given back as copies of one of them.
    """
    keys = ["__id", "__tie"]
    copies = (mix(docs, **options).groupBy(F.coalesce("doc_id", F.lit(NO_ID)).alias("__id"), F.col("tie").alias("__tie"))
                                  .agg(F.sum("copies").cast("int").alias("__copies")).where("__copies > 0"))
    return (docs.withColumns({"__id": F.coalesce("doc_id", F.lit(NO_ID)), "__tie": row_tie()})
                .join(copies, keys).dropDuplicates(keys)
                .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
                .select(*[F.col(f"`{c}`") for c in docs.columns]))


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document."""
    docs = table(spark, tables_dir, "documents")
    return mix(docs).select("doc_id", "size", "source_size", "target",
                            (F.col("size") * F.col("copies")).cast("long").alias("taken"))
