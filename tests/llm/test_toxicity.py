"""Toxicity: the automaton against edit distances, and held-out accuracy."""

from __future__ import annotations

import random

from isobar.llm import toxicity as tx


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_equals_edit_distance():
    words, rng = ["abcabc", "abcdabc", "ccbbaa", "abc", "dbca"], random.Random(2)
    lexicon = tx.FuzzyLexicon([*words, "dda*"])
    for _ in range(3000):
        word = "".join(rng.choices("abcd", k=rng.randint(1, 9)))
        near = any(distance(word, w) <= 1 for w in words if len(w) >= tx.FUZZY_LETTERS)
        short = any(distance(word, w) <= 1 and w[0] == word[0] for w in words if len(w) >= tx.NEAR_LETTERS)
        want = tx.EXACT if word in words or word.startswith("dda") else tx.FUZZY if near else tx.NEAR if short else 0
        assert lexicon[word] == want, word


def test_quotation_is_told_from_abuse():
    lexicon = tx.FuzzyLexicon(["worthless"])
    assert tx.hits(lexicon, "You are worthless, and worthles too") == (1, 1, 0, 0)
    assert tx.hits(lexicon, 'They wrote "worthless" on the wall') == (0, 0, 1, 0)
    assert tx.hits(lexicon, 'a sign with "a worthless word." on it') == (0, 0, 1, 0)
    assert tx.hits(lexicon, 'first "one", you worthless thing, then "two"') == (1, 0, 0, 0)


def test_entries_need_evidence(spark):
    # made-up texts: one word marks toxic rows, and three rows each share a word whatever their labels
    rng, rows = random.Random(5), []
    for i in range(9_000):
        toxic = rng.random() < 0.1
        own = "".join(chr(97 + int(digit)) for digit in f"{i % 3_000:04}")
        rows.append((f"plain own{own} {'vile' if toxic else 'mild'}", int(toxic)))
    assert tx.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int")) == ["vile"]


def test_short_and_masked_terms_are_found():
    lexicon = tx.FuzzyLexicon(["moron", "idiot", "idiot*", "stupid", "scum"])
    # misspellings made up for the test
    assert tx.hits(lexicon, "m0ron, stup1d id*ot! $cum m0r0n") == (5, 0, 0, 0)
    assert tx.hits(lexicon, "you morron, you idot") == (0, 0, 0, 2)
    assert tx.hits(lexicon, "oron 2nd 1940s h2o 12:30 a1b2 covid19") == (0, 0, 0, 0)
    assert tx.hits(lexicon, "idiot!really, moron2") == (2, 0, 0, 0)


def test_held_out_accuracy(spark, small_dir):
    docs, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "labels"))
    docs = docs.unionByName(spark.createDataFrame([(-1, None), (-2, ""), (None, "x")], "doc_id long, text string"), True)
    scores = tx.score_toxicity(docs.withColumn("score", tx.F.lit("clash")), labels)
    assert scores.count() == docs.count()
    rows = scores.where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in rows) >= 0.9 * len(rows)
    assert tx.score_toxicity(docs.limit(0), labels.limit(0)).count() == 0


def test_labels_beyond_the_bound_are_drawn(spark):
    labels = spark.range(20_000).selectExpr("id AS doc_id", "cast(id % 2 AS int) AS toxic")
    assert tx.known_labels(labels, (1, 2), most=20_000).count() == labels.where(tx.fold().isin(1, 2)).count()
    assert 1_800 < tx.known_labels(labels, (1, 2), most=2_000).count() < 2_200
