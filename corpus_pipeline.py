"""From raw documents to encoded training text, in five stages.

Each stage is a function of the session, the documents that the stage before
kept, and the folder of tables. Its result is written as Parquet and read back,
so a stage that is lost is repeated alone. All stages but the last return the
columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.common import WORD, only_last_stays, stored, table
from isobar.llm.line_dedup import drop_lines
from isobar.llm.mixing import mixed_documents
from isobar.llm.ngram_join import first_of_copies
from isobar.llm.quality import keep_clean
from isobar.llm.sentencepiece import encode_and_restore


def with_length(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs`` and ``n_chars`` of its new texts."""
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes out lines that fail the quality rules, and documents that lose too much or fail as a whole."""
    return with_length(keep_clean(docs), docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes lines out of all documents but the first that holds them."""
    return with_length(drop_lines(docs), docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return first_of_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops and repeats documents until each source has its share of the words.

    Documents without any words, such as those that lost all their lines to an earlier copy, go.
    """
    return mixed_documents(docs.where(F.col("text").rlike(WORD)))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Piece ids of every document that is left."""
    return encode_and_restore(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near copies", near_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table. Of the tables written on the way, only the result stays."""
    docs = table(spark, tables_dir, "documents")
    with only_last_stays(spark):
        for name, stage in STAGES:
            with only_last_stays(spark):
                docs = stored(stage(spark, docs, tables_dir), f"stage-{name.replace(' ', '-')}")
    return docs
