"""Numeric expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(x, places: int = 2) -> Column:
    """Round a number to ``places`` decimals, halves away from zero."""
    return F.round(_col(x), places)


def price_ratio(price="sellingprice", market="mmr") -> Column:
    """Selling price over market value; NULL when either is NULL or market value is 0."""
    return F.try_divide(_col(price).cast("double"), _col(market).cast("double"))


def percent_change(value, base) -> Column:
    """``(value - base) / base * 100`` to 2 places; NULL without a base or with a zero base."""
    return F.round(F.try_divide(_col(value) - _col(base), _col(base)) * 100, 2)


def band(value, rules, default) -> Column:
    """Label of the first rule whose predicate holds; ``rules`` is a list of (predicate, label)."""
    expr = None
    for predicate, label in rules:
        expr = F.when(predicate, label) if expr is None else expr.when(predicate, label)
    return expr.otherwise(default) if expr is not None else F.lit(default)
