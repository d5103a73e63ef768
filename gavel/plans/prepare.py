"""Sale-date preparation of the sales snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions.dates import parse_sale_timestamp, strip_zone_suffix


def prepare_sales(sales: DataFrame) -> DataFrame:
    """Append ``saledate_clean``, ``saledate_ts`` and ``sale_year``; no row is dropped.

    ``saledate_clean`` is the text before ``GMT`` (its trailing space kept), ``saledate_ts`` the
    wall-clock sale time with the zone ignored, and ``sale_year`` its calendar year.
    """
    ts = parse_sale_timestamp("saledate")
    return sales.withColumns(
        {
            "saledate_clean": strip_zone_suffix("saledate"),
            "saledate_ts": ts,
            "sale_year": F.year(ts),
        }
    )


def register_prepared_view(sales: DataFrame, view: str) -> DataFrame:
    """Prepare ``sales`` and expose it to SQL as the temporary view ``view``."""
    prepared = prepare_sales(sales)
    prepared.createOrReplaceTempView(view)
    return prepared
