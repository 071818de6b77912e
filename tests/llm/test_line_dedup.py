"""Line deduplication against a plain pass over the documents in order."""

from __future__ import annotations

import pytest

from isobar.llm import line_dedup as ld

STRIP = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    text = line.strip(STRIP)
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text) if len(text) >= 10 else ""


def plain(rows: list[tuple]) -> list[tuple]:
    owner: dict[str, int] = {}
    place = [ld.LAST if doc is None else doc for doc, _ in rows]
    for doc, (_, text) in zip(place, rows):
        for line in (text or "").split("\n"):
            owner[key(line)] = min(owner.get(key(line), ld.LAST), doc)
    out = []
    for doc, (shown, text) in zip(place, rows):
        lines = (text or "").split("\n")
        stay = [line for line in lines if not key(line) or owner[key(line)] == doc]
        out.append((shown, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return sorted(out, key=str)


@pytest.mark.parametrize("batches, fan_in", [(1, 3), (7, 2)])
def test_equals_the_plain_version(spark, odd_dir, batches, fan_in):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text")
    odd = [(5000, "  A Shared Line here\nown line of 5000"), (5001, "a shared line HERE \n\nshort"), (5002, None),
           (5003, ""), (5004, "a shared line here\na shared line here"), (5004, "a shared line here"), (None, "a shared line here"),
           (6000, "É shared accents"), (6001, "é shared accents")]
    docs = docs.unionByName(spark.createDataFrame(odd, docs.schema)).withColumn("lines", ld.F.lit("clash"))
    got = ld.drop_lines(docs, batches=batches, fan_in=fan_in).select("doc_id", "text", "lines.*").collect()
    assert sorted(map(tuple, got), key=str) == plain([(r.doc_id, r.text) for r in docs.collect()])


def test_no_documents(spark):
    assert ld.drop_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
