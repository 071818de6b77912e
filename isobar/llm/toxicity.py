"""Toxicity scores from a learned lexicon, misspellings and context.

The lexicon is learned from labelled documents: words, and word beginnings for
languages that inflect, that stand in toxic documents far more often than in
others. A trie holds it. A Levenshtein automaton runs over the trie, so one pass
over a word finds lexicon words that it may misspell. Its states are worked out
when first met and kept, which leaves one look-up per letter. Short entries are
close to many harmless words, so their misspellings are counted apart. Digits and
symbols within a word stand for any letter.

Hits in quotation marks, or near words that report speech, count as quotation
rather than abuse. A logistic model turns a document's numbers of hits into a
score. It is fitted to counts per combination of hits. Lexicon and model each
learn from a bounded number of labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.common import CACHE_WORDS, stored, table

STEMS = (5, 7)  # letters of a word beginning
MIN_RATIO = 20.0  # how much likelier an entry is in a toxic document
MIN_DOCS = 3  # with an entry, toxic or not
CHANCE_SHARE = 0.1  # of the entries, that may be there by chance
FUZZY_LETTERS = 6  # misspellings of shorter entries are ``NEAR`` only
NEAR_LETTERS = 4  # shorter entries have no misspellings

MOST_LABELS = 200_000  # labelled documents to learn from, for the lexicon and for the model each
FOLDS = 5
LEXICON_FOLDS = (1, 2, 3)  # the others but 0 fit the model; 0 is held out

WORD = re.compile(r"[^\W\d_]{3,}")
MASK = r"[\d*@$!#]"  # stands for a letter within a word
TOKEN = re.compile(rf"(?<!\w)[^\W\d_]*+(?:{MASK}+[^\W\d_]+)+|{WORD.pattern}")
CONTEXT_CHARS = 30
OPENING = re.compile(r"(?<!\w)[\"“”„«»‘](?=\w)")
CLOSING = re.compile(r"(?<=[\w.,!?])[\"“”«»’](?!\w)")
REPORTING = re.compile(r"\b(?:said|says|called|wrote|quoted?|the (?:word|term))\b")

EXACT, FUZZY, NEAR = 3, 2, 1


class FuzzyLexicon(dict):
    """Maps a word to ``EXACT``, ``FUZZY``, ``NEAR`` or 0, as it stands in the lexicon.

    ``entries`` are words, or word beginnings that end in ``*``.
    """

    def __init__(self, entries: list[str]):
        super().__init__()
        self.children: list[dict[str, int]] = [{}]
        self.ends: dict[int, str] = {}
        self.whole: dict[int, str] = {}
        for entry in entries:
            node = 0
            for letter in entry.rstrip("*"):
                if letter not in self.children[node]:
                    self.children.append({})
                    self.children[node][letter] = len(self.children) - 1
                node = self.children[node][letter]
            if entry.endswith("*") or node not in self.ends:
                self.ends[node] = entry
            if not entry.endswith("*"):
                self.whole[node] = entry
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.steps: dict[tuple[int, str], int] = {}
        self.start = self.state({(0, 0)})

    def state(self, places: set[tuple[int, int]]) -> int:
        """Number of a set of (trie node, edits so far), with letters left out added."""
        places = places | {(child, 1) for node, edits in places if not edits for child in self.children[node].values()}
        key = frozenset(p for p in places if not p[1] or (p[0], 0) not in places)
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
        return self.states[key]

    def step(self, state: int, letter: str) -> int:
        """The state after one more letter: the entry's own, another or an extra one."""
        places = set()
        for node, edits in self.members[state]:
            if letter in self.children[node]:
                places.add((self.children[node][letter], edits))
            if not edits:
                places.add((node, 1))
                places.update((child, 1) for child in self.children[node].values())
        new = self.steps[state, letter] = self.state(places)
        return new

    def masked(self, word: str) -> int:
        """``EXACT`` if letters in place of digits and symbols give an entry; else the best of the parts."""
        letters = sum(map(str.isalpha, word))
        if letters >= NEAR_LETTERS - 1 and 2 * letters > len(word):
            nodes = {0}
            for depth, letter in enumerate(word, 1):
                nodes = {child for node in nodes for own, child in self.children[node].items() if own == letter or not letter.isalpha()}
                if depth >= NEAR_LETTERS and any(self.ends.get(node, "").endswith("*") for node in nodes):
                    return EXACT
            if len(word) >= NEAR_LETTERS and any(node in self.ends for node in nodes):
                return EXACT
        return max((self[part] for part in WORD.findall(word)), default=0)

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        if not word.isalpha():
            found = self[word] = self.masked(word)
            return found
        state, node, found = self.start, 0, 0
        for letter in word:
            node = self.children[node].get(letter, -1) if node >= 0 else -1
            if self.ends.get(node, "").endswith("*"):
                found = EXACT
                break
            state = self.steps.get((state, letter), -1) if (state, letter) in self.steps else self.step(state, letter)
            if not self.members[state]:
                break
        else:
            if node in self.ends:
                found = EXACT
            else:
                near = [self.whole[at] for at, _ in self.members[state] if at in self.whole]
                if any(len(entry) >= FUZZY_LETTERS for entry in near):
                    found = FUZZY
                elif any(len(entry) >= NEAR_LETTERS and entry[0] == word[0] for entry in near):
                    found = NEAR
        self[word] = found
        return found


def quoted(text: str, start: int, end: int) -> bool:
    """Whether the word at ``start`` is quoted or reported rather than said."""
    low, high = max(0, start - CONTEXT_CHARS), end + CONTEXT_CHARS

    def last(mark: re.Pattern) -> int:
        return max((m.start() for m in mark.finditer(text, low, start + 1)), default=-1)

    def first(mark: re.Pattern) -> int:
        found = mark.search(text, end, high)
        return found.start() if found else high

    # between two quotations, a closing mark is nearer before the word, and an opening one after it
    return (last(OPENING) > last(CLOSING) and first(CLOSING) < first(OPENING)) or bool(REPORTING.search(text, low, start))


def hits(lexicon: FuzzyLexicon, text: str | None) -> tuple[int, int, int, int]:
    """Numbers of exact, misspelled, quoted and near hits."""
    lower = (text or "").lower()
    words = TOKEN.findall(lower)
    kinds = list(map(lexicon.__getitem__, words))
    if not any(kinds):
        return 0, 0, 0, 0
    counts = [0, 0, 0, 0]
    for kind, match in zip(kinds, TOKEN.finditer(lower)):
        if kind == NEAR:
            counts[3] += 1
        elif kind:
            counts[2 if quoted(lower, *match.span()) else 0 if kind == EXACT else 1] += 1
    return tuple(counts)


def fold() -> Column:
    """Which of ``FOLDS`` parts a document is in, by the checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS


def known_labels(labels: DataFrame, folds: tuple[int, ...], most: int = MOST_LABELS) -> DataFrame:
    """``doc_id, toxic`` of some folds; of repeated labels, the highest.

    Of more than ``most`` labelled documents, about that many are drawn by the hash of their ids.
    """
    known = labels.where(F.col("toxic").isNotNull() & fold().isin(*folds)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = most / max(known.count(), most)
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)


def labelled(docs: DataFrame, labels: DataFrame, folds: tuple[int, ...]) -> DataFrame:
    """``docs`` of some folds with their label. The labels are few enough to go to the texts."""
    return docs.where(fold().isin(*folds)).join(F.broadcast(known_labels(labels, folds)), "doc_id")


def learn_lexicon(texts: DataFrame) -> list[str]:
    """All entries that the rows of ``text, toxic`` give enough evidence for.

    An entry's share of toxic documents must be so high that, of the entries found, at
    most ``CHANCE_SHARE`` would be expected to reach it if labels were dealt at random.
    """

    def forms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch.text, batch.toxic):
                words = set(WORD.findall((text or "").lower()))
                stems = {word[:n] + "*" for n in STEMS for word in words if len(word) > n}
                seen[int(toxic > 0)].update(words | stems | {""})
            yield pd.DataFrame([(form, seen[1][form], seen[0][form]) for form in seen[0].keys() | seen[1].keys()],
                               columns=["form", "toxic", "other"])

    counts = (texts.select("text", "toxic").mapInPandas(forms, "form string, toxic long, other long")
                   .groupBy("form").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
                   .where(F.col("toxic") + F.col("other") >= MIN_DOCS))
    counts = stored(counts, "lexicon")
    total = counts.where("form = ''").first()  # every document counts once under the empty form
    if total is None:
        return []
    toxic, other, n_docs = F.col("toxic"), F.col("other"), total.toxic + total.other
    ratio = ((toxic + 0.5) / (total.toxic + 1)) / ((other + 0.5) / (total.other + 1))

    def surprise(found: Column, expected: float) -> Column:
        return F.when(found > 0, found * F.log(found / ((toxic + other) * max(expected, 1 / n_docs)))).otherwise(0)

    # Chernoff's bound on the chance of a share this high, as a negative logarithm
    evidence = surprise(toxic, total.toxic / n_docs) + surprise(other, total.other / n_docs)
    found = (counts.select("form", evidence.alias("evidence")).where("form != ''").where(ratio >= MIN_RATIO)
                   .orderBy(F.desc("evidence"), "form").collect())
    tried = counts.count()
    size = max((k for k, row in enumerate(found, 1) if row.evidence >= math.log(tried / (CHANCE_SHARE * k))), default=0)
    return [row.form for row in found[:size]]


def inputs(exact: np.ndarray, fuzzy: np.ndarray, quotes: np.ndarray, near: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(exact)), exact > 0, np.log1p(exact), np.log1p(fuzzy), np.log1p(quotes), np.log1p(near)], axis=1).astype(float)


def fit(cells: pd.DataFrame) -> np.ndarray:
    """Weights of a logistic model from counts per combination of hits, by Newton's method."""
    x, y, n = inputs(*(cells[c].to_numpy() for c in ("exact", "fuzzy", "quotes", "near"))), cells.toxic.to_numpy(), cells.n.to_numpy()
    weights, ridge = np.zeros(x.shape[1]), np.diag([0.01] + [0.1] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (n * (y - p)) - ridge @ weights)
        weights += np.clip(step, -3, 3)
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``.

    Labels of fold 0 are never used. Scores rest on the text alone; an empty or
    null text has no hits. Without labels of both kinds, all scores are low.
    """
    docs = docs.select("doc_id", "text")
    lexicon = learn_lexicon(labelled(docs, labels, LEXICON_FOLDS))

    @F.pandas_udf("exact int, fuzzy int, quotes int, near int")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fuzzy = FuzzyLexicon(lexicon)
        for texts in batches:
            yield pd.DataFrame([hits(fuzzy, text) for text in texts], columns=["exact", "fuzzy", "quotes", "near"]).astype("int32")

    found = stored(docs.select("doc_id", counted("text").alias("hits")).select("doc_id", "hits.*"), "hits")
    fitting = tuple(f for f in range(1, FOLDS) if f not in LEXICON_FOLDS)
    # one row per combination of capped counts and label
    cells = (labelled(found, labels, fitting).withColumn("toxic", (F.col("toxic") > 0).cast("int"))
             .groupBy("exact", "fuzzy", "quotes", "near", "toxic").agg(F.count(F.lit(1)).alias("n")).toPandas())
    weights = fit(cells) if len(cells) else np.array([-3.0, 3.0, 1.0, 0.5, 0.0, 0.0])
    terms = (F.lit(1.0), (F.col("exact") > 0).cast("double"), F.log1p("exact"), F.log1p("fuzzy"), F.log1p("quotes"), F.log1p("near"))
    total = sum((float(w) * term for w, term in zip(weights, terms)), F.lit(0.0))
    return (found.withColumn("score", 1 / (1 + F.exp(-total)))
                 .select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def run_score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    return score_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))
