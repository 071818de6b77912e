"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from isobar.session import new_work_dir

# White space is the ASCII set; everything else belongs to a word.
SPACE_CHARS = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE_CHARS}]+"

# Entries that a worker's per-word cache holds before it starts afresh.
CACHE_WORDS = 600_000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of ``<name>.parquet`` tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


WRITTEN: list[str] = []  # folders of the tables that this process has stored


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the session's shared folder and read back.

    Cuts the lineage: later jobs read the files, whichever executors are lost.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    WRITTEN.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def only_last_stays(spark: SparkSession) -> Iterator[None]:
    """Deletes the tables stored within the block, but for the last.

    Store the block's result last, and use nothing else from it afterwards. If
    the block fails, its tables stay.
    """
    start = len(WRITTEN)
    yield
    for folder in WRITTEN[start:-1]:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
    del WRITTEN[start:-1]


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to ``TOKENIZER_DIR``.

    Call it inside tasks: each machine has its own copy of the folder.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
