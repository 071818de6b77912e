"""Runs against a search that tries every start and period."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from isobar.llm import periodic_runs as pr


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """``start, length, period`` of all runs, by trying every period at every place."""
    n, found = len(words), {}
    for period in range(1, n // pr.MIN_REPEATS + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(pr.MIN_WORDS, pr.MIN_REPEATS * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def plain(text: str | None) -> tuple[list, str]:
    words = (text or "").encode().split()
    runs = plain_runs(words)
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def random_text(rng: random.Random) -> list[str]:
    words = [rng.choice("abc") for _ in range(rng.randrange(60))]
    for _ in range(rng.randrange(4)):
        phrase = [rng.choice("abcdefgh") for _ in range(rng.randrange(1, 12))]
        at = rng.randrange(len(words) + 1)
        words[at:at] = (phrase * 9)[:rng.randrange(1, 9 * len(phrase))]
    return words


@pytest.mark.parametrize("looks", [500, 2_000_000])
def test_runs_of_random_texts(monkeypatch, looks):
    monkeypatch.setattr(pr, "LOOKS", looks)
    rng = random.Random(5)
    texts = [random_text(rng) for _ in range(3000)] + [["a"] * 500, ["a", "b"] * 300, []]
    bounds = np.cumsum([0, *map(len, texts)])
    numbers = np.array([ord(w) for text in texts for w in text])
    start, end, period = pr.find_runs(bounds, numbers)
    of = np.searchsorted(bounds[1:], start, "right")
    got = [[] for _ in texts]
    for text, *run in zip(of.tolist(), (start - bounds[of]).tolist(), (end - start).tolist(), period.tolist()):
        got[text].append(tuple(run))
    assert got == [plain_runs(text) for text in texts]


def test_common_lengths():
    rng = np.random.default_rng(3)
    items = np.append(np.tile(rng.integers(2, 4, 40), 9) + (rng.random(360) < 0.01), 1)
    a, b = rng.integers(0, len(items), (2, 4000))
    a, b = a[a != b], b[a != b]
    wanted = [next(k for k in range(len(items)) if max(x, y) + k == len(items) or items[x + k] != items[y + k]) for x, y in zip(a, b)]
    assert pr.CommonLengths(items)(a, b).tolist() == wanted


def test_collapsed_texts(spark, odd_dir):
    rng = random.Random(9)
    odd = [(-1, None), (-1, ""), (None, " \t\n"), (-2, "na " * 40), (-2, "na " * 40), (-3, "x\x1cy z " * 5 + "É é É é É é É é"),
           *((-10 - i, " \n".join(random_text(rng))) for i in range(60))]
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").where("length(text) < 2000")
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema)).withColumn("runs", pr.F.lit("clash"))
    got = sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in pr.collapse_runs(docs).collect()), key=str)
    wanted = [(r.doc_id, len((r.text or "").encode().split()), *plain(r.text)) for r in docs.collect()]
    assert got == sorted(wanted, key=str)


def test_digests(spark):
    rows = [(1, "a b " * 4 + "c " * 6), (2, "one two three"), (3, None), (4, "x " * 6 + "- " + "y " * 6)]
    got = {r.doc_id: r for r in pr.run_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert tuple(got[1])[1:6] == (2, 8, 6, 1, 6000)
    assert got[1].runs_sha256 == hashlib.sha256(b"0,8,2\n8,6,1\n").hexdigest()
    assert got[1].collapsed_sha256 == hashlib.sha256(b"a b c").hexdigest()
    assert tuple(got[4])[1:6] == (2, 0, 6, 1, 6000)
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(got[2])[1:7] == (0, None, None, None, None, nothing)
    assert tuple(got[3])[1:] == (0, None, None, None, None, nothing, nothing)


def test_no_documents(spark):
    assert pr.run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
