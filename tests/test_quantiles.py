"""Exact quantiles against a sorted brute-force list, with repeated values and NULLs."""

import math

import pytest

from gavel.operators.quantiles import exact_quantiles


def _brute(values, p):
    v = sorted(x for x in values if x is not None)
    pos = p * (len(v) - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return v[lo] + (pos - lo) * (v[hi] - v[lo])


def test_exact_quantiles_with_a_hot_value(spark):
    # A third of the rows hold one value; the rest spread out, with NULLs mixed in.
    values = [7.5] * 1200 + [float(i % 997) / 3 for i in range(2400)] + [None] * 50
    df = spark.createDataFrame([(v,) for v in values], "x double").repartition(8)
    probs = (0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0)
    n, got = exact_quantiles(df, "x", probs)
    assert n == len(values) - 50
    for p, q in zip(probs, got):
        assert q == pytest.approx(_brute(values, p))


def test_exact_quantiles_of_nothing(spark):
    df = spark.createDataFrame([(None,)], "x double")
    assert exact_quantiles(df, "x", (0.5,)) == (0, [None])
