"""Vector search against sorting all products."""

from __future__ import annotations

import math

from isobar.llm import vector_search as vs


def test_equals_sorting_everything(spark, tiny_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tiny_dir}/embeddings.parquet").collect()]
    rows += [(1000, rows[0][1]), (1001, None), (1050, [None, *rows[0][1][1:]]), (1100, [math.nan, *rows[0][1][1:]]),
             (1150, [1.0, 2.0]), (1151, [3.0, -1.0]), (1200, []), (1250, [math.inf, 0.0]), (None, rows[1][1]),
             (1300, [3e38, 1.0, 1.0])]
    vectors = vs.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    got = vs.nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors, shard_rows=11, block_rows=4)
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q, a in whole.items():
        if q % 50 == 0:
            scores = sorted((-sum(map(int.__mul__, a, b)), i) for i, b in whole.items() if i != q and len(a) == len(b))
            want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert vs.nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0
