"""Each report against its DuckDB reference SQL, on two data sizes and the odd-rows copy."""

import os

import pytest

from gavel import jobs
from gavel.plans import reference_sql
from tests.conftest import data_root
from tests.helpers import assert_same_rows, run_sql

# Reports whose reference SQL fixes the row order (ORDER BY ... LIMIT).
ORDERED = {
    "top_brands_by_price", "price_by_body_condition", "top_states_by_volume",
    "sales_below_market", "seller_margin_by_body", "seller_margin_report", "mispriced_sales",
    "model_year_price_steps", "value_change_by_model", "top_brands_by_body",
    "seller_price_rating",
}

NAMES = sorted(reference_sql.available())


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, data_dir)
    actual = [tuple(r) for r in df.collect()]
    cols, expected = run_sql(data_dir, reference_sql.load(name))
    assert df.columns == cols
    assert_same_rows(actual, expected, ordered=name in ORDERED)
