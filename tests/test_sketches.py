"""Sketch-based reports against exact brute-force answers on built rows.

A quantile sketch may return any value whose rank is within rows / accuracy of the wanted rank;
a distinct-count sketch stays within a few relative standard deviations of the true count.
"""

import math
from collections import Counter

import pytest

from gavel.plans import approximate, reports
from gavel.schema import SALES_SCHEMA
from tests.built_rows import sales_rows

ROWS = sales_rows()


@pytest.fixture(scope="module")
def sales(spark):
    return spark.createDataFrame(ROWS, SALES_SCHEMA).repartition(8)


def _ratios(rows):
    return sorted(
        r[14] / r[13] for r in rows if r[14] is not None and r[13] not in (None, 0)
    )


def _rank_ok(values, estimate, q, accuracy):
    """True when ``estimate`` is a value of ``values`` at a rank near q * len(values)."""
    n = len(values)
    slack = math.ceil(n / accuracy) + 1
    below = sum(1 for v in values if v < estimate)
    at_or_below = sum(1 for v in values if v <= estimate)
    target = q * n
    return below - slack <= target <= at_or_below + slack


def test_price_ratio_quartiles_within_rank_error(sales):
    row = approximate.approx_price_ratio_quartiles(sales).first()
    ratios = _ratios(ROWS)
    assert row["rows"] == len(ratios)
    assert _rank_ok(ratios, row["q1"], 0.25, approximate.ACCURACY)
    assert _rank_ok(ratios, row["q3"], 0.75, approximate.ACCURACY)


def test_coarse_sketch_still_within_its_bound(sales):
    row = approximate.approx_price_ratio_quartiles(sales, accuracy=50).first()
    ratios = _ratios(ROWS)
    assert _rank_ok(ratios, row["q1"], 0.25, 50)
    assert _rank_ok(ratios, row["q3"], 0.75, 50)


def test_distinct_vins_by_make_close_to_exact(sales):
    exact = {}
    counts = Counter()
    for r in ROWS:
        counts[r[1]] += 1
        if r[6] is not None:
            exact.setdefault(r[1], set()).add(r[6])
    got = {r["make"]: (r["sales"], r["vehicles"]) for r in
           approximate.approx_distinct_vins_by_make(sales).collect()}
    assert set(got) == set(counts)
    for make, (n, vehicles) in got.items():
        assert n == counts[make]
        true = len(exact.get(make, ()))
        assert abs(vehicles - true) <= max(2, 4 * approximate.DISTINCT_RSD * true)


def test_median_price_by_make_year_within_rank_error(sales):
    groups = {}
    for r in ROWS:
        if r[14] is not None:
            groups.setdefault((r[1], r[0]), []).append(r[14])
    got = approximate.approx_median_price_by_make_year(sales).collect()
    assert {(r["make"], r["year"]) for r in got} == set(groups)
    for r in got:
        values = sorted(groups[(r["make"], r["year"])])
        assert r["sales"] == len(values)
        assert _rank_ok(values, r["median_price"], 0.5, approximate.ACCURACY)


def test_seller_ratio_quartiles_within_rank_error(sales):
    groups = {}
    for r in ROWS:
        if r[14] is not None and r[13] is not None and r[13] > 0:
            groups.setdefault(r[12], []).append(r[14] / r[13])
    got = approximate.approx_seller_ratio_quartiles(sales).collect()
    assert {r["seller"] for r in got} == set(groups)
    for r in got:
        values = sorted(groups[r["seller"]])
        assert r["sales"] == len(values)
        for q, col in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            assert _rank_ok(values, r[col], q, approximate.ACCURACY)


def test_top_sellers_match_brute_force(sales):
    counts = Counter(r[12] for r in ROWS)
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r["seller"], r["est_sales"]) for r in approximate.approx_top_sellers(sales).collect()]
    assert got == expected
    assert got[0][0] == "hot dealer"


def test_margin_by_body_uses_sketch_bounds(sales):
    lo, hi = approximate.approx_ratio_bounds(sales)
    groups = {}
    for r in ROWS:
        if r[14] is None or r[13] in (None, 0) or r[4] is None:
            continue
        if lo <= r[14] / r[13] <= hi:
            groups.setdefault((r[12], r[4]), []).append(r[14] - r[13])
    expected = {
        k: (len(v), sum(v)) for k, v in groups.items() if len(v) > reports.MIN_SUPPORT
    }
    got = {
        (r["seller"], r["body"]): (r["total_sales"], r["total_profit"])
        for r in approximate.approx_seller_margin_by_body(sales).collect()
    }
    assert got == expected
    assert any(k[0] == "hot dealer" for k in got)
