"""Archives: exact round trip, whatever the splits."""

from __future__ import annotations

import gzip
import io
import random

import pytest

from isobar.llm import warc
from isobar.session import new_work_dir

PAGES = [(1, "http://a.example/x y\n", "<p>one</p>"), (2, None, None), (3, "", "é" * 70_000), (4, "http://b", "<p>one</p>"),
         (5, "http://b", "<p>one</p>"), (6, "http://c", ""), (None, "http://d", "no id"), (7, "http://e", "\r\n\r\nWARC/1.1 \x1f"),
         (8, "http://f", "".join(map(chr, random.Random(1).choices(range(32, 60_000 - 5_000), k=40_000))))]


@pytest.mark.parametrize("split", [700, 1 << 25])
def test_round_trip(spark, split):
    folder = f"file://{new_work_dir(spark, 'warc').removeprefix('file:')}"
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("latest", warc.F.lit("clash"))
    archives = warc.write_archives(pages.repartition(3), folder)
    got = {r.page_id: r for r in warc.read_archives(archives, folder, split).collect()}
    assert len(got) == len(PAGES)
    last = {(html or ""): page for page, _, html in sorted(PAGES, key=lambda p: p[0] or 0)}
    for page, _, html in PAGES:
        data, row = (html or "").encode(), got[page]
        assert (row.payload_bytes, row.payload_digest) == (len(data), warc.payload_digest(data))
        revisit = last[html or ""] != page
        assert (row.record_type, row.refers_to) == (("revisit", last[html or ""]) if revisit else ("response", None))
        assert row.payload == (None if revisit else data)


def test_every_split_owns_its_records_once():
    members = [warc.record_member(i, "u", bytes(random.Random(i).randbytes(i * 37)), None, "d") for i in range(40)]
    data = b"".join(members)
    assert gzip.decompress(data).count(b"WARC/1.1\r\n") == 40
    for size in (1, 13, 500, len(data)):
        found = [warc.parse_record(r)[0] for at in range(0, len(data), size)
                 for r in warc.records_in_range(io.BytesIO(data), at, at + size)]
        assert found == list(range(40))


def test_no_pages(spark):
    folder = f"file://{new_work_dir(spark, 'warc').removeprefix('file:')}"
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(pages, folder), folder).count() == 0
