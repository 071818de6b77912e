"""Near-copy groups against comparing all pairs."""

from __future__ import annotations

import random
import re

from isobar.llm import ngram_join as nj


def plain(rows: list[tuple]) -> list[tuple]:
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(rows)))

    def find(i: int) -> int:
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc), doc)
    return sorted((doc, len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows))


def test_equals_comparing_all_pairs(spark, odd_dir):
    rng = random.Random(5)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").limit(300).collect()]
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(300)]
    for i in range(120):  # many copies, each with a few words changed: most pairs lie near the threshold
        copy = base.copy()
        for at in rng.sample(range(300), rng.randint(0, 9)):
            copy[at] = f"x{rng.randrange(10 ** 6)}"
        docs.append((10_000 + i, " ".join(copy)))
    docs += [(1, "A b"), (2, "a  B\n"), (3, "b a"), (4, None), (5, " "), (6, "É b c d e"), (7, "é b c d e"), (8, ""), (6, "É b c d e")]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("class", nj.F.lit("clash"))
    assert sorted(map(tuple, nj.near_copies(df, block_shingles=2_000).collect())) == plain(docs)
    kept = nj.first_of_copies(df)
    assert kept.columns == df.columns


def test_no_text_of_a_repeated_id_is_lost(spark):
    docs = spark.createDataFrame([(1, "one text"), (1, "one text"), (1, "another one"), (2, "another one"), (None, "one text")],
                                 "doc_id long, text string")
    kept = sorted((r.doc_id or 0, r.text) for r in nj.first_of_copies(docs).collect())
    assert kept == [(0, "one text"), (1, "another one"), (1, "one text")]


def test_every_class_has_one_root(spark):
    rng = random.Random(3)
    links, least = [(4, 1), (4, 3), (5, 3), (5, 2)], dict.fromkeys((1, 2, 3, 4, 5), 1)
    for start in range(10, 2_000, 10):  # paths that visit their numbers in random order
        path = rng.sample(range(start, start + 10), rng.randint(2, 10))
        links += zip(path, path[1:])
        least |= dict.fromkeys(path, min(path))
    for part in (links[:4], links):
        found = nj.components(spark.createDataFrame(part, "a long, b long")).collect()
        names = {name for link in part for name in link}
        assert sorted(map(tuple, found)) == sorted((name, least[name]) for name in names if least[name] != name)


def test_no_documents(spark):
    assert nj.near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
