"""SentencePiece encoding against the sentencepiece library."""

from __future__ import annotations

import random
from functools import reduce

import pytest
import sentencepiece as library

from isobar.llm import sentencepiece as sp
from isobar.llm.common import vocabulary_path

ALPHABET = "abZé  ▁ß\t\n\r12²٣_-,.中文😀́</s>\x00theinger"


@pytest.fixture(scope="module")
def expected():
    return library.SentencePieceProcessor(model_file=vocabulary_path(sp.MODEL)).encode


def texts(n: int, longest: int) -> list[str]:
    rng = random.Random(7)
    return ["".join(rng.choices(ALPHABET, k=rng.randint(0, longest))) for _ in range(n)]


def test_ids_equal_the_library(expected):
    model = sp.piece_model(vocabulary_path(sp.MODEL))
    for text in [*texts(2000, 40), *texts(200, 400), "", "x" * 300, "a" + " " * 50 + "b", " " * 40]:
        ids = model.encode(text)
        assert ids.tolist() == expected(text), repr(text)
        assert model.decode(ids) == text.replace("▁", " ")


@pytest.mark.parametrize("size", [3, 17, 64])
def test_chunks_join_to_the_whole_encoding(expected, size):
    model = sp.piece_model(vocabulary_path(sp.MODEL))
    for text in [*texts(60, 200), "theingeringthe" * 20, "a" + " " * 60 + "b"]:
        parts = list(sp.chunks(text.replace("▁", " "), size, model.longest + 1))
        links = sp.best_path([set(sp.transfer_matrix(model, *part)) for part in parts])
        ids = b"".join(model.traced(piece, low, high, sp.moved(link[:2], low), sp.moved(link[2:], high), i == 0)
                       for (i, low, high, piece), link in zip(parts, links))
        assert sp.np.frombuffer(ids, "<i4").tolist() == (expected(text) if text else [])


def test_matrices_combine_in_any_grouping():
    model = sp.piece_model(vocabulary_path(sp.MODEL))
    for text in [*texts(20, 200), "theingeringthe" * 20, "a" + " " * 60 + "b"]:
        matrices = [set(sp.transfer_matrix(model, *part)) for part in sp.chunks(text, 17, model.longest + 1)]
        from_left, from_right = reduce(sp.product, matrices), reduce(lambda a, b: sp.product(b, a), reversed(matrices))
        assert from_left == from_right and len({entry for entry in from_left if entry[:2] == sp.START}) == 1


def test_documents_with_odd_rows(spark, expected):
    giant = "unbroken" * 40 + " and then words " * 30
    rows = [(1, "a plain text", "x"), (2, None, "x"), (3, "", None), (4, giant, "x"), (4, giant, "x"), (None, "b", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = sp.encode_and_restore(docs, chunk_chars=100).collect()
    want = sorted((i or 0, expected(t) if t else []) for i, t, _ in rows)
    assert sorted((r.doc_id or 0, list(r.token_ids)) for r in got) == want
    assert all(r.restored and r.n_tokens == len(r.token_ids) for r in got)
    assert sp.encode_and_restore(docs.limit(0)).count() == 0
