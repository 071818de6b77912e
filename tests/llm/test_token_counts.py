"""Token counts against the tokenizers library."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

from isobar.llm import token_counts as tc
from isobar.llm.common import vocabulary_path

ALPHABET = "abZé ß\t\n\r\x0b\x1c\x1f\x85\xa0​ 'st12²٣_-,.中文😀́\x00"


def test_counts_equal_the_library():
    path = vocabulary_path(tc.VOCABULARY)
    library, counter, rng = Tokenizer.from_file(path), tc.TokenCounter(path), random.Random(3)
    texts = ["".join(rng.choices(ALPHABET, k=rng.randint(0, 40))) for _ in range(3000)]
    texts += ["", "x" * 5000, "ab" * 3000, "<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "  a  \n  b  "]
    for text in texts:
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False).ids), repr(text)


def test_documents_with_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "é a" * 2, 5), (3, "é a" * 2, 5), (None, "word " * 2000, None)],
                                 "doc_id long, text string, n_tokens int")
    rows = sorted(map(tuple, tc.document_token_counts(docs).collect()), key=str)
    assert rows[:2] == [(1, 0, 0, False), (2, 0, 0, False)]
    assert rows[2] == rows[3] and rows[2][:2] == (3, 8)
    assert rows[4][:2] == (None, 10_000) and rows[4][3]
    assert tc.document_token_counts(docs.limit(0)).count() == 0
