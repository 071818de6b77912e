"""Exact search for the nearest vectors by inner product.

Vectors are dealt into shards and queries into blocks. Each pair of a block and
a shard is one matrix product, from which every query keeps its best few; the
short lists are then merged in a tree, ``FAN_IN`` at a time. Components are
integers, so products are exact and ties are real.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.llm.common import table

SCALE = 256
TOP = 5
SHARD_ROWS = 8_192
BLOCK_ROWS = 2_048
FAN_IN = 32
QUERY_EVERY = 50

EXACT_FLOAT = 2.0 ** 53  # whole numbers up to here are exact in double precision

PARTIAL = "query_id long, vec_id long, score long, shard int"


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, v, dim``: components times ``scale``, rounded down.

    Vectors that are null, or hold a null or a component that isn't finite, are
    left out, and so are vectors without an id.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False)))
                   .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"),
                           F.size("embedding").alias("dim")))


def products(queries: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows; in double precision where that is exact."""
    if queries.shape[1] == 0:
        return np.zeros((len(queries), len(shard)), np.int64)
    most = float(np.abs(queries).max()) * float(np.abs(shard).max()) * queries.shape[1]
    if most < EXACT_FLOAT:
        return (queries.astype(np.float64) @ shard.astype(np.float64).T).astype(np.int64)
    return queries @ shard.T


def best_of_tile(queries: pd.DataFrame, shard: pd.DataFrame, top: int) -> pd.DataFrame:
    """The ``top`` rows of ``shard`` for each query, itself left out; ties to smaller ids."""
    rows = []
    if len(queries) and len(shard):
        shard = shard.sort_values("vec_id")
        ids = shard.vec_id.to_numpy()
        scores = products(np.stack(queries.q.to_numpy()), np.stack(shard.v.to_numpy()))
        for query, row in zip(queries.query_id, scores):
            # all that reach the score of the last place, then in order
            others = np.flatnonzero(ids != query)
            mine = row[others]
            if len(mine) > top:
                others = others[mine >= np.partition(mine, -top)[-top]]
            order = np.argsort(-row[others], kind="stable")[:top]
            rows += [(query, ids[i], row[i]) for i in others[order]]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype("int64")


def nearest_vectors(queries: DataFrame, vectors: DataFrame, top: int = TOP, shard_rows: int = SHARD_ROWS,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``top`` highest products per query.

    Both tables are as ``whole_vectors`` returns them. Only vectors of the
    query's own length are compared, and never its own id. Rows repeated under
    one id count as one.
    """
    queries = queries.dropDuplicates(["vec_id"]).select(
        F.col("vec_id").alias("query_id"), F.col("v").alias("q"), F.col("dim").alias("dim"))
    vectors = vectors.dropDuplicates(["vec_id"])
    shards = max(1, math.ceil(vectors.count() / shard_rows))
    blocks = max(1, math.ceil(queries.count() / block_rows))

    def dealt(df: DataFrame, by: str, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64(by), F.lit(n_own)).cast("int"))
                  .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))))

    def search(key: tuple, block: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        return best_of_tile(block, shard, top).assign(shard=int(key[1]))

    keys = ["dim", "shard", "block"]
    lists = (dealt(queries, "query_id", "block", blocks, "shard", shards).groupBy(*keys)
             .cogroup(dealt(vectors, "vec_id", "shard", shards, "block", blocks).groupBy(*keys)).applyInPandas(search, PARTIAL))
    while True:
        lists = lists.withColumn("shard", F.floor(F.col("shard") / FAN_IN).cast("int"))
        order = Window.partitionBy("query_id", "shard").orderBy(F.desc("score"), "vec_id")
        lists = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        shards = math.ceil(shards / FAN_IN)
        if shards <= 1:
            return lists.select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best matches of every fiftieth vector among all vectors."""
    vectors = whole_vectors(table(spark, tables_dir, "embeddings"))
    return nearest_vectors(vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors)
