"""The mix comes near its targets, which a plain loop works out too."""

from __future__ import annotations

import re
from collections import defaultdict

from isobar.llm import mixing


def targets(sizes: dict, weights: tuple = mixing.WEIGHTS) -> dict:
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: set = set()
    while True:
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        share = {s: 3 * sizes[s] if s in full else rest * weight[s] / sum(weight[t] for t in names if t not in full) for s in names}
        over = {s for s in names if share[s] > 3 * sizes[s] * (1 + 1e-12)}
        if not over:
            return share
        full |= over


def test_mix_of_a_table(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    odd = spark.createDataFrame([(-1, None, None), (-2, "", "src1"), (-3, "some words", None), (-4, "x " * 20, "tiny"),
                                 (-4, "x " * 20, "tiny")], "doc_id long, text string, source string")
    docs = docs.unionByName(odd, allowMissingColumns=True).withColumn("target", mixing.F.lit("clash"))
    rows = mixing.mix(docs, bucket_rows=20).collect()
    assert len(rows) == docs.count()
    source = {r.doc_id: r.source for r in docs.collect()}
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert 0 <= r.copies <= 3
        size[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r["size"] * r.copies
        target[source[r.doc_id]] = r.target
    assert sum(size.values()) == sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect())
    for name, words in targets(size).items():
        assert abs(target[name] - words) < 1e-6 * max(1, words)
        assert abs(taken[name] - words) <= 0.05 * words + 20, name
    again = mixing.mix(docs.repartition(5), bucket_rows=20).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    mixed = mixing.mixed_documents(docs, bucket_rows=20)
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(r.copies for r in rows)


def test_inclusion_follows_the_chances(spark):
    rows = [(i, "w " * (8 if i % 2 else 1000), "a" if i % 20 else "b") for i in range(8_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    classes = spark.createDataFrame([("a", 4, 8 * 4_000, 4_000), ("a", 10, 1000 * 3_600, 3_600), ("b", 10, 1000 * 400, 400)],
                                    "source string, length int, size long, n_docs long")
    weights = (1.0, 1.0)
    plan = {(r.source, r.length): r for r in mixing.inclusion(classes, weights, 3).collect()}
    short, long = plan["a", 4], plan["a", 10]
    assert abs(short.ratio / long.ratio - 4 / 10) < 1e-9 and 0 < short.chance < long.chance < 1
    copies = defaultdict(list)
    for r in mixing.mix(docs, weights, bucket_rows=100).collect():
        copies[r.doc_id % 20 == 0, r["size"]].append(r.copies)
    for wanted, got in ((short, copies[False, 8]), (long, copies[False, 1000])):
        spread = (wanted.chance * (1 - wanted.chance) / len(got)) ** 0.5
        assert abs(sum(got) / len(got) - wanted.ratio) < 5 * spread
        assert set(got) == {wanted.whole, wanted.whole + 1}
    assert set(copies[True, 1000]) == {3}  # the small source is full


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix(docs).count() == mixing.mixed_documents(docs).count() == 0
