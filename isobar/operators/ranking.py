"""Sorting, top-k and previews.

``orderBy(...).limit(k)`` plans as a per-task top-k followed by a merge of k
rows per task (``TakeOrderedAndProject``), so a ranking never sorts the whole
table. Numbering the k survivors afterwards touches only k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sort_cols(by: Sequence[str | Column], descending: bool | Sequence[bool]) -> list[Column]:
    if isinstance(descending, bool):
        descending = [descending] * len(by)
    cols = []
    for c, desc in zip(by, descending):
        col = F.col(c) if isinstance(c, str) else c
        cols.append(col.desc_nulls_last() if desc else col.asc_nulls_first())
    return cols


def order_results(df: DataFrame, by: Sequence[str], descending: bool | Sequence[bool] = False,
                  tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Global sort by ``by``, then by ``tie_breakers`` ascending (range-partitioned)."""
    cols = _sort_cols(by, descending) + [F.col(c).asc_nulls_first() for c in tie_breakers]
    return df.orderBy(*cols)


def first_k(df: DataFrame, order: Sequence[Column], k: int, position: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (a total order), numbered 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_and_bottom(df: DataFrame, measure: str, k: int = 10,
                   tie_breakers: Sequence[str] = ()) -> DataFrame:
    """The ``k`` highest and ``k`` lowest rows by ``measure`` with the number ranked.

    Rows with a null measure are not ranked. Ties are broken by
    ``tie_breakers`` ascending. Output adds ``end`` ('top' or 'bottom'),
    ``rank`` and ``n_ranked``; the count is a one-row scalar subquery.
    """
    ranked = df.where(F.col(measure).isNotNull())
    ties = [F.col(c).asc_nulls_first() for c in tie_breakers]
    top = first_k(ranked, [F.col(measure).desc()] + ties, k).withColumn("end", F.lit("top"))
    bottom = first_k(ranked, [F.col(measure).asc()] + ties, k).withColumn("end", F.lit("bottom"))
    n_ranked = ranked.agg(F.count(F.lit(1))).scalar()
    return top.unionByName(bottom).withColumn("n_ranked", n_ranked)


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str | Column] | None = None,
            position: str = "position") -> DataFrame:
    """First ``n`` rows of a table in a repeatable order, numbered from 1.

    Without ``order_by`` all columns are used, ascending with nulls first.
    """
    cols = order_by or df.columns
    order = [(F.col(c) if isinstance(c, str) else c).asc_nulls_first() for c in cols]
    out = first_k(df, order, n, position)
    return out.select(position, *df.columns)
