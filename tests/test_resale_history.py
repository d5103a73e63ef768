"""Resale history against a brute-force Python ordering, with one vehicle holding a third of
all sales so that its history spans several partitions."""

from datetime import datetime

import pytest

from gavel.plans import analytics
from gavel.schema import SALES_SCHEMA

HOT = "1HOTVIN0000000001"


def _rows():
    # Made-up sales: 300 of one vehicle, the rest spread over 200 vehicles, with repeats.
    rows = []
    for i in range(900):
        vin = HOT if i % 3 == 0 else f"2VIN{i % 200:013d}"
        day = 1 + (i * 7) % 28
        hour = (i * 5) % 24
        price = None if i % 97 == 0 else 1000 + (i * 37) % 9000
        saledate = f"Tue Jan {day:02d} 2015 {hour:02d}:{i % 60:02d}:00 GMT-0800 (PST)"
        rows.append((2010, "Ford", "Fusion", None, "Sedan", None, vin, "ca", 3.0, 1000 + i,
                     None, None, f"dealer {i % 5}", 9000, price, saledate))
    rows.extend(rows[:10])
    rows.append((2010, "Ford", "Fusion", None, None, None, "SHORT", "ca", None, None, None,
                 None, "dealer 0", None, 5000, "Tue Jan 06 2015 10:00:00 GMT-0800 (PST)"))
    return rows


def _null_first(v):
    return (v is not None, v if v is not None else 0)


def _brute(rows):
    distinct = sorted(set(rows), key=repr)
    by_vin = {}
    for r in distinct:
        if r[6] is None or len(r[6]) != 17:
            continue
        ts = datetime.strptime(r[15][4:24], "%b %d %Y %H:%M:%S")
        by_vin.setdefault(r[6], []).append((ts, r))
    out = []
    for vin, items in by_vin.items():
        if len(items) < 2:
            continue
        items.sort(key=lambda t: (t[0], t[1][12], _null_first(t[1][14]), t[1][9]))
        prev = None
        for k, (ts, r) in enumerate(items, start=1):
            change = None if prev is None or r[14] is None else r[14] - prev
            out.append((vin, ts, k, r[12], r[9], r[14], prev, change))
            prev = r[14]
    return sorted(out, key=repr)


@pytest.mark.parametrize("parts", [1, 8])
def test_resale_history_with_a_hot_vehicle(spark, parts):
    rows = _rows()
    sales = spark.createDataFrame(rows, SALES_SCHEMA).repartition(8)
    got = analytics.vin_resale_history(sales, parts=parts)
    actual = sorted((tuple(r) for r in got.collect()), key=repr)
    assert actual == _brute(rows)
    if parts > 1:
        spans = got.where(got.vin == HOT).count()
        assert spans == 300


def test_vehicles_with_one_usable_sale_have_no_history(spark):
    # Made-up sales: repeated rows, an unreadable date and a missing VIN leave one vehicle with two sales.
    row = next(r for r in _rows() if r[6] != HOT)
    sale = lambda vin, day="06": (*row[:6], vin and f"{vin:0>17}", *row[7:15], f"Tue Jan {day} 2015 10:00:00")
    rows = [sale("once"), sale("copied"), sale("copied"), sale("dated"), sale("dated", "99"), sale(None), sale(None, "07"), sale("sold"), sale("sold", "07")]
    sales = spark.createDataFrame(rows, SALES_SCHEMA)
    assert [r.sale_no for r in analytics.vin_resale_history(sales).orderBy("sale_no").collect()] == [1, 2]
    assert analytics.vin_resale_history(sales.limit(0)).count() == 0


def test_only_rows_with_a_repeated_vin_are_compared(spark):
    repeated = analytics.sales_with_repeated_vin(spark.createDataFrame(_rows(), SALES_SCHEMA))
    plan = repeated._jdf.queryExecution().optimizedPlan().toString()
    # One aggregate counts hashes below the join, the other compares the rows that come out of it.
    assert plan.startswith("Aggregate") and plan.count("Aggregate") == 2 and "Join LeftSemi" in plan
