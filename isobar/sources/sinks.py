"""Writers: delimited text results and compacted Parquet tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.session import new_work_dir, scratch_dir

CUT_SAMPLE = 10_000  # rows that the limits between sorted files are taken from


def write_results(df: DataFrame, path: str, order_by: Sequence[str] | None = None,
                  descending: bool | Sequence[bool] = False, mode: str = "error") -> None:
    """Write a result as a folder of ``;``-delimited text part files, no header.

    With ``order_by`` the rows are globally sorted (range partitioned), so
    reading the part files in name order gives the sorted result. Values are
    written as they are, and nulls as empty fields. Text that holds the separator
    or a line break can't be told apart again, so it fails the write.
    """
    out = df
    if order_by:
        desc = [descending] * len(order_by) if isinstance(descending, bool) else list(descending)
        cols = [F.col(c).desc_nulls_last() if d else F.col(c).asc_nulls_first()
                for c, d in zip(order_by, desc)]
        out = df.orderBy(*cols)
    fields = [F.coalesce(F.col(f"`{f.name}`").cast("string"), F.lit("")) for f in df.schema]
    whole = F.lit(True)
    for f, field in zip(df.schema, fields):
        if isinstance(f.dataType, T.StringType):
            whole = whole & ~field.rlike("[;\\r\\n]")
    line = F.concat_ws(";", *fields)
    bad = F.raise_error(F.concat(F.lit("a value holds a separator: "), line))
    out.select(F.when(whole, line).otherwise(bad).alias("value")).write.mode(mode).text(path)


def read_results(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a folder written by ``write_results``."""
    return (spark.read.schema(schema).option("sep", ";").option("header", "false")
                 .option("quote", "").option("escape", "").option("mode", "FAILFAST")
                 .option("dateFormat", "yyyy-MM-dd").csv(path))


def reported(result: DataFrame, name: str, folder: str | None = None, order_by: Sequence[str] | None = None,
             descending: bool | Sequence[bool] = False) -> DataFrame:
    """``result`` written as text to ``folder/<name>``, and read back from there.

    Without ``folder`` it goes to a new one in the session's shared folder.
    """
    spark = result.sparkSession
    path = f"{folder or new_work_dir(spark, 'report')}/{name}"
    write_results(result, path, order_by, descending)
    return read_results(spark, path, result.schema)


@contextmanager
def settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """Session settings ``spark.sql.<name>`` for the block; the earlier ones come back after it."""
    names = {f"spark.sql.{name}": value for name, value in values.items()}
    before = {name: spark.conf.get(name, None) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def file_number(df: DataFrame, files: int, order_by: Sequence[str]) -> Column:
    """Which of ``files`` files of about equal size a row belongs to, in the order of ``order_by``.

    A sample of the rows sets the limits between the files. Rows of equal keys share a file.
    """
    key = F.struct(*order_by)
    sample = df.select(key.alias("key")).orderBy(F.rand()).limit(CUT_SAMPLE)
    tiles = sample.select("key", F.ntile(files).over(Window.orderBy("key")).alias("tile"))
    first = tiles.groupBy("tile").agg(F.min("key").alias("key")).where("tile > 1").collect()
    kinds = df.select(*order_by).schema
    cuts = [F.struct(*[F.lit(value).cast(f.dataType).alias(f.name) for f, value in zip(kinds, row.key)]) for row in first]
    return sum(((key >= cut).cast("int") for cut in cuts), F.lit(0))


def compact_parts(df: DataFrame, dst: str, files: int = 1, order_by: Sequence[str] | None = None,
                  fmt: str = "parquet") -> None:
    """Rewrite ``df`` into at most ``files`` files at ``dst``.

    With ``order_by`` each file holds one range of the keys and is sorted, so the
    files, taken in name order, are sorted across files. Without it rows are spread
    evenly (round robin).

    Rows to be sorted are first stored by file number, and one task then sorts each
    file. It reads stored rows, which take far less room than shuffled ones.
    """
    if not order_by:
        df.repartition(files).write.format(fmt).save(dst)
        return
    spark = df.sparkSession
    cols = [F.col(c).asc_nulls_first() for c in order_by]
    # Tasks write to all files at once instead of sorting rows by file (Spark sorts once the limit is reached),
    # and each part of the union keeps a task of its own.
    apart = settings(spark, maxConcurrentOutputFileWriters=str(files + 1), unionOutputPartitioning="false")
    with scratch_dir(spark, "by-file") as folder, apart:
        df.withColumn("__file", file_number(df, files, order_by)).write.partitionBy("__file").parquet(folder)
        stored = spark.read.schema(T.StructType([*df.schema, T.StructField("__file", T.IntegerType())])).parquet(folder)
        parts = [stored.where(F.col("__file") == i).drop("__file").coalesce(1).sortWithinPartitions(*cols) for i in range(files)]
        reduce(DataFrame.union, parts).write.format(fmt).save(dst)
