"""Alignment against whole texts encoded by the vocabularies' own libraries."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from isobar.llm import alignment as al
from isobar.llm.token_counts import byte_letters


@pytest.fixture(scope="module")
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, al.VOCABULARY_A))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, al.VOCABULARY_B))


def token_bytes(libraries, text: str) -> tuple[list, list]:
    """Ids with their bytes, under A and B."""
    first, second = libraries
    byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
    a = [(i, bytes(byte_of[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
         for i in second.encode(text)]
    return a, b


def plain(libraries, rows: list[tuple]) -> list[tuple]:
    found, counts = [], Counter()
    for doc, text in rows:
        a, b = token_bytes(libraries, text) if text else ([], [])
        if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + (text or "")).encode():
            a, b = [], []
        ends_a, ends_b = (np.cumsum([len(x) for _, x in side]).tolist() for side in (a, b))
        groups, links, i, j = [([], [])], [], 0, 0
        while i < len(a):
            links.append((a[i][0], b[j][0]))
            x, y = ends_a[i], ends_b[j]
            if x <= y:
                groups[-1][0].append(a[i][0])
                i += 1
            if y <= x:
                groups[-1][1].append(b[j][0])
                j += 1
            if x == y:
                groups.append(([], []))
        counts.update(set(links))
        found.append((doc, len(a), len(b), groups[:-1], links))
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    return sorted(((doc, a, b, len(groups), len(links), ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups),
                    sum(counts[link] == best[link[0]] for link in links), sum(counts[link] for link in links))
                   for doc, a, b, groups, links in found), key=str)


@pytest.mark.parametrize("portion, bucket", [(50_000, 100_000), (4_000_000, 16_000_000)])
def test_equals_the_plain_version(spark, odd_dir, libraries, portion, bucket):
    odd = [None, "", " ", "   ", "\n", " a", "  two  spaces   here ", "tab\tand \n line\r\n end", "under▁score", "<|endoftext|> <s> </s><unk>",
           "é́ ü 漢字 😀👍🏽 ‍", "a\xa0b \x1c c\x85d", "\x00 \x07", "'s 're it's don't", "x" * 500, "1234567 12 3.14", "a a a a a", "a a a a a"]
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.unionByName(spark.createDataFrame([*((-i, t) for i, t in enumerate(odd)), (None, "no id")], docs.schema))
    got = al.Aligner().with_counts(docs.withColumn("part", al.F.lit("clash")), portion_bytes=portion, bucket_bytes=bucket).collect()
    assert sorted(map(tuple, got), key=str) == plain(libraries, [(r.doc_id, r.text) for r in docs.collect()])


def test_inner_links():
    a, b = np.array([1, 2, 5, 6, 7, 8, 12]), np.array([1, 2, 3, 4, 5, 6, 7, 8, 9, 12])
    x, y, side = al.inner_links(a, b)
    assert list(zip(x, y, side)) == [(2, 2, 1), (2, 3, 1), (6, 8, 1)]
    assert [len(part) for part in al.inner_links(a[:0], b[:0])] == [0, 0, 0]


def test_no_documents(spark):
    assert al.Aligner().with_counts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert tuple(al.Aligner().with_counts(spark.createDataFrame([(1, "")], "doc_id long, text string")).first()) == (1, 0, 0, 0, 0, "", 0, 0)
