"""Token counts under a byte-level BPE vocabulary, without making the tokens.

A text is cut into pre-tokens by the vocabulary's split pattern. Within one,
the adjacent pair of lowest rank merges first, the leftmost among equals. A
heap holds the pairs and a linked list the symbols, so a pre-token of n bytes
takes O(n log n) steps however long it is. Its token count is its bytes less
its merges; identifiers are never emitted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.common import CACHE_WORDS, table, vocabulary_path

VOCABULARY = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
SHIFT = 32  # symbols are numbered below 2 ** SHIFT

# The split pattern of byte-level vocabularies whose file asks for the default one.
PRE_TOKEN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
             r"| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# A space before a word begins a pre-token whatever stands before it, so a text
# may be cut there and each word counted by itself.
WORD_START = re.compile(r" (?=\S)")


def byte_letters() -> list[str]:
    """The character that stands for each byte in a byte-level vocabulary file.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class MergeCounts(dict):
    """Maps a pre-token to its number of tokens, worked out on first use."""

    def __init__(self, merges: list):
        super().__init__()
        symbols = {c: i for i, c in enumerate(byte_letters())}
        self.merged: list[int] = []  # by rank
        self.ranks: dict[int, int] = {}  # by left symbol << SHIFT | right symbol
        for rank, pair in enumerate(merges):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merged.append(symbols.setdefault(left + right, len(symbols)))
            self.ranks.setdefault(symbols[left] << SHIFT | symbols[right], rank)

    def __missing__(self, pre_token: str) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        data = pre_token.encode()
        n = self[pre_token] = len(data) - self.merges(data)
        return n

    def merges(self, data: bytes) -> int:
        """How many pairs merge in ``data`` before none is left."""
        rank_of, n = self.ranks.get, len(data)
        symbol, after, before = [*data, -1], [*range(1, n + 1), n], [*range(-1, n)]
        # rank and position in one number, so that the heap compares plain integers
        heap = [rank * n + i for i in range(n - 1)
                if (rank := rank_of(symbol[i] << SHIFT | symbol[i + 1])) is not None]
        heapify(heap)
        merged = 0
        while heap:
            rank, i = divmod(heappop(heap), n)
            j, left = after[i], symbol[i]
            if left < 0 or rank_of(left << SHIFT | symbol[j]) != rank:
                continue  # one of the two has merged since this pair was pushed
            merged += 1
            symbol[i] = new = self.merged[rank]
            symbol[j] = -1
            after[i] = k = after[j]
            before[k] = i
            if k < n and (found := rank_of(new << SHIFT | symbol[k])) is not None:
                heappush(heap, found * n + i)
            if i and (found := rank_of(symbol[h := before[i]] << SHIFT | new)) is not None:
                heappush(heap, found * n + h)
        return merged


class WordCounts(dict):
    """Maps a word to the number of tokens of a space and that word."""

    def __init__(self, merges: list):
        super().__init__()
        self.pre_tokens = regex.compile(PRE_TOKEN).findall
        self.counts = MergeCounts(merges)

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHE_WORDS:
            self.clear()
        n = self[word] = self.tokens(f" {word}")
        return n

    def tokens(self, text: str) -> int:
        return sum(map(self.counts.__getitem__, self.pre_tokens(text)))


class TokenCounter:
    """Counts a text's tokens as the vocabulary's own library does by default:
    a special token's string inside a text is that one token."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.words = WordCounts(spec["model"]["merges"])
        special = [regex.escape(t["content"]) for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(special)) if special else None

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        total = -1
        for part in self.special.split(text) if self.special else [text]:
            first, *words = WORD_START.split(part)
            total += 1 + self.words.tokens(first) + sum(map(self.words.__getitem__, words))
        return total


@lru_cache(maxsize=2)
def token_counter(path: str) -> TokenCounter:
    """One counter per worker process and vocabulary."""
    return TokenCounter(path)


def token_count(text: Column | str, vocabulary: str = VOCABULARY,
                folder: str | None = None) -> Column:
    """Column expression: the number of tokens of ``text``; 0 for null or empty."""

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = token_counter(vocabulary_path(vocabulary, folder))
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return counted(text)


def document_token_counts(docs: DataFrame, vocabulary: str = VOCABULARY,
                          context: int = CONTEXT_TOKENS, folder: str | None = None) -> DataFrame:
    """Size of every document: UTF-8 bytes, tokens, and whether it overruns ``context``.

    One row per input row, repeated rows included; a null text counts as empty.
    Other columns of ``docs`` are ignored.
    """
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        token_count("text", vocabulary, folder).alias("n_tokens"))
                .withColumn("over_limit", F.col("n_tokens") > context))


def run_document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document under the 50k byte-level vocabulary."""
    return document_token_counts(table(spark, tables_dir, "documents"))
