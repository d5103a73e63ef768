"""Sale-date preparation against Python's own date parsing, the ad-hoc SQL view as a round trip,
and the whole reporting run against the reports computed one by one, on built rows."""

import re
import tempfile
from collections import Counter
from datetime import datetime

import pytest

from gavel import jobs
from gavel.plans import prepare, reports
from gavel.schema import SALES_SCHEMA
from tests.built_rows import sales_rows, write_sales
from tests.helpers import assert_same_rows

ROWS = sales_rows(n=1500)


def _parse(saledate):
    if saledate is None:
        return None
    m = re.match(r"^[A-Za-z]{3} ([A-Za-z]{3} \d{2} \d{4} \d{2}:\d{2}:\d{2})", saledate)
    if not m:
        return None
    try:
        return datetime.strptime(m.group(1), "%b %d %Y %H:%M:%S")
    except ValueError:
        return None


@pytest.fixture(scope="module")
def data_dir(spark):
    return write_sales(spark, tempfile.mkdtemp(prefix="gavel-built-"), ROWS)


def test_prepare_sales_matches_python_parsing(spark):
    sales = spark.createDataFrame(ROWS, SALES_SCHEMA)
    got = prepare.prepare_sales(sales).select("saledate", "saledate_clean", "saledate_ts",
                                              "sale_year").collect()
    expected = []
    for r in ROWS:
        text = r[15]
        ts = _parse(text)
        clean = None if text is None else text.split("GMT")[0]
        expected.append((text, clean, ts, None if ts is None else ts.year))
    assert_same_rows([tuple(r) for r in got], expected)
    # Feb 30 and a full month name are not real sale times.
    assert any(r[0] is not None and r[2] is None for r in got)


def test_prepare_sales_job_keeps_every_row(spark, data_dir):
    stored = jobs.prepare_sales(spark, data_dir)
    assert stored.count() == len(ROWS)
    by_year = Counter(None if _parse(r[15]) is None else _parse(r[15]).year for r in ROWS)
    got = Counter({r["sale_year"]: r["count"] for r in stored.groupBy("sale_year").count().collect()})
    assert got == by_year


def test_adhoc_view_round_trip(spark, data_dir):
    view = jobs.adhoc_sql_over_sales(spark, data_dir, view="built_sales")
    assert view.count() == len(ROWS)
    by_sql = spark.sql("SELECT make, count(*) AS n FROM built_sales GROUP BY make").collect()
    assert Counter({r["make"]: r["n"] for r in by_sql}) == Counter(r[1] for r in ROWS)


def test_all_sales_reports_equal_single_reports(spark, data_dir):
    listed = jobs.all_sales_reports(spark, data_dir).collect()
    assert [r["report"] for r in listed] == [name for name, _ in reports.REPORT_SET]
    sales = spark.createDataFrame(ROWS, SALES_SCHEMA)
    prepared = prepare.prepare_sales(sales)
    for (name, report), row in zip(reports.REPORT_SET, listed):
        expected = [tuple(r) for r in report(prepared).collect()]
        stored = [tuple(r) for r in spark.read.parquet(row["location"]).collect()]
        assert row["rows"] == len(expected)
        assert_same_rows(stored, expected)
