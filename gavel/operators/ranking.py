"""Per-group top-n and overall top-k.

``top_n_per_group`` filters ``row_number`` against a literal, which Spark plans as a
``WindowGroupLimit`` below the window: each task keeps at most n rows per group before the
exchange, so the shuffle carries n rows per group instead of the whole group.
``top_k`` keeps sort and limit adjacent, which plans as ``TakeOrderedAndProject``: each task
keeps its own k best and only k rows per task reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(partition: list, order: list[Column]) -> Column:
    """1-based position within a partition under a total order."""
    return F.row_number().over(Window.partitionBy(*partition).orderBy(*order))


def top_n_per_group(
    df: DataFrame, partition: list, order: list[Column], n: int, rank_col: str = "rn"
) -> DataFrame:
    """At most n rows per group, numbered 1..n in ``rank_col``; ties are cut by ``order``."""
    return df.withColumn(rank_col, rank_within(partition, order)).where(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: list[Column], k: int | None) -> DataFrame:
    """The first k rows under ``order``; every row, sorted, when k is None."""
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)
