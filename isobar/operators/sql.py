"""Named relations and chains of SQL steps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def sql_over_views(spark: SparkSession, tables: Mapping[str, DataFrame],
                   steps: Sequence[tuple[str, str]]) -> DataFrame:
    """Expose ``tables`` as temporary views and run ``steps`` in order.

    Each step is ``(name, sql)``; its result becomes view ``name`` for later
    steps, and the last step's DataFrame is returned. Views are logical, so
    Catalyst inlines the whole chain into one plan.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    result = None
    for name, sql in steps:
        result = spark.sql(sql)
        result.createOrReplaceTempView(name)
    if result is None:
        raise ValueError("no steps given")
    return result
