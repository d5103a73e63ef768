"""Joins with one row for each key, where a single key may hold much of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

#: A key with more than one in so many of all rows is joined apart; there are fewer such keys than this.
HOT_SHARE = 1_000


def join_by_key(rows: DataFrame, by_key: DataFrame, key: str, count: str = "n") -> DataFrame:
    """Adds the columns of ``by_key`` to the rows with the same key; null equals null.

    ``by_key`` has one row for each key of ``rows``, with the number of rows that have it in
    ``count``; that column isn't added. Rows of the most frequent keys stay where they are, as the
    few totals that they need go to every task. The others are shuffled by their key.
    """
    names = [c for c in by_key.columns if c not in (key, count)]
    many = (by_key.agg(F.sum(count)).first()[0] or 0) / HOT_SHARE
    side = lambda where: by_key.where(where).select(F.col(key).alias("_key"), F.struct(*names).alias("_total"))
    met = rows.join(F.broadcast(side(F.col(count) > many)), F.col(key).eqNullSafe(F.col("_key")), "left")
    met = met.select(*rows.columns, "_total")
    hot = met.where("_total is not null")
    rest = met.where("_total is null").select(*rows.columns).join(side(F.col(count) <= many), F.col(key).eqNullSafe(F.col("_key")))
    return hot.unionByName(rest.drop("_key")).select(*rows.columns, "_total.*")
