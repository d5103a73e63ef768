"""Sketch-based versions of the reports, for tables too large for exact answers.

Each aggregate here is a mergeable sketch that Spark builds per partition and merges after the
shuffle (``percentile_approx`` keeps a bounded quantile summary, ``approx_count_distinct`` a
HyperLogLog++ register set), so a group holding a third of all rows is pre-aggregated on every
executor and never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.plans.reports import MIN_SUPPORT, QUARTILES, seller_margin_groups, with_price_ratio

# Quantile-summary accuracy: the rank error is at most rows / ACCURACY.
ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_price_ratio_quartiles(sales: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """One row: rows with a ratio (exact), and sketch estimates of its lower and upper quartile."""
    q = F.percentile_approx("ratio", list(QUARTILES), accuracy)
    return with_price_ratio(sales).agg(
        F.count(F.lit(1)).alias("rows"), q.alias("_q")
    ).select("rows", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("q3"))


def approx_ratio_bounds(sales: DataFrame, accuracy: int = ACCURACY) -> tuple:
    """Sketch estimates of the ratio's quartiles, as plain numbers."""
    row = approx_price_ratio_quartiles(sales, accuracy).first()
    return row["q1"], row["q3"]


def approx_seller_margin_by_body(
    sales: DataFrame, more_than: int = MIN_SUPPORT, accuracy: int = ACCURACY
) -> DataFrame:
    """Dealer margin by body style on sales between the sketch quartiles of the ratio."""
    lo, hi = approx_ratio_bounds(sales, accuracy)
    if lo is None:
        return seller_margin_groups(sales.where(F.lit(False)), more_than=more_than)
    return seller_margin_groups(sales, more_than=more_than, bounds=(lo, hi))


def approx_distinct_vins_by_make(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Sales and estimated distinct vehicles per make (NULL make is its own group)."""
    return sales.groupBy("make").agg(
        F.count(F.lit(1)).alias("sales"),
        F.approx_count_distinct("vin", rsd).alias("vehicles"),
    )


def approx_median_price_by_make_year(sales: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Sales and an estimated median selling price per (make, model year)."""
    return (
        sales.where(F.col("sellingprice").isNotNull())
        .groupBy("make", "year")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.percentile_approx("sellingprice", 0.5, accuracy).alias("median_price"),
        )
    )


def approx_seller_ratio_quartiles(sales: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Sales and estimated quartiles and median of the price ratio per dealer."""
    rated = sales.where(F.col("sellingprice").isNotNull() & (F.col("mmr") > 0))
    rated = rated.withColumn("ratio", F.col("sellingprice") / F.col("mmr"))
    q = F.percentile_approx("ratio", [0.25, 0.5, 0.75], accuracy)
    return rated.groupBy("seller").agg(F.count(F.lit(1)).alias("sales"), q.alias("_q")).select(
        "seller",
        "sales",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    )


def approx_top_sellers(sales: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` dealers with the most sales.

    Counting is one pass: each partition pre-aggregates its own sellers and only those partial
    counts are shuffled, so the shuffle is bounded by the number of distinct dealers, not by the
    rows. The counts are exact, which is inside any error bound; the top-``n`` is taken per
    partition and merged.
    """
    return (
        sales.groupBy("seller")
        .agg(F.count(F.lit(1)).alias("est_sales"))
        .orderBy(F.col("est_sales").desc(), F.col("seller").asc_nulls_last())
        .limit(n)
    )
