"""The whole pipeline: documents with odd rows, none at all, and what it leaves behind."""

from __future__ import annotations

import os
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from isobar.session import work_root


@pytest.fixture
def documents(spark, odd_dir, tmp_path):
    """Writes a documents table with some rows of its own, and gives its folder and rows."""

    def write(filled: bool) -> tuple[str, dict]:
        given = spark.read.parquet(f"{odd_dir}/documents.parquet")
        prose = "\n".join(f"Sentence {i} tells of the {i * 7} boats that left harbour {i * 13} on day {i}." for i in range(12))
        odd = [{"doc_id": 90_001, "text": prose}, {"doc_id": 90_002, "text": prose}, {"doc_id": 90_003, "text": None},
               {"doc_id": 90_004, "text": ""}, {"doc_id": None, "text": None}, {"doc_id": 90_005, "text": "word " * 40}]
        added = spark.createDataFrame([{**row, "lang": None, "source": None, "n_chars": None} for row in odd], given.schema)
        docs = given.unionByName(added) if filled else given.limit(0)
        docs.write.parquet(f"{tmp_path}/documents.parquet")
        return str(tmp_path), {row.doc_id: row.text for row in docs.collect()}

    return write


def work_folders(spark) -> set[str]:
    root = Path(urlparse(work_root(spark)).path)
    return set(os.listdir(root)) if root.exists() else set()


def test_odd_documents(spark, documents):
    folder, texts = documents(True)
    before = work_folders(spark)
    rows = corpus_pipeline.run(spark, folder).collect()
    assert len(work_folders(spark) - before) == 1
    ids = {row.doc_id for row in rows}
    assert rows and ids <= set(texts)
    assert not ids & {90_002, 90_003, 90_004, 90_005}  # a copy, texts without words, and one that only repeats itself


def test_no_documents(spark, documents):
    folder, _ = documents(False)
    assert corpus_pipeline.run(spark, folder).count() == 0
