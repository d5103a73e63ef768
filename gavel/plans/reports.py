"""The ten sales reports and their unlimited variants.

Every function takes the sales snapshot (or any DataFrame with the sales columns) and returns a
DataFrame; nothing is collected except the few scalars of a quartile pass. Each report reads
only the columns it needs, so a Parquet scan prunes the rest. Where the report keeps the top
rows, ``limit=None`` returns all of them, sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from gavel.functions.dates import sale_year as sale_year_of
from gavel.functions.numeric import band, percent_change, price_ratio, round_half_up
from gavel.operators.quantiles import exact_quantiles
from gavel.operators.ranking import top_k, top_n_per_group

# Defaults of the reports.
BELOW_MARKET_GAP = 5000  # USD below market value that makes a sale "below market"
MIN_SUPPORT = 50  # a group must have more rows than this to be reported
QUARTILES = (0.25, 0.75)  # the price-ratio band used by the margin and mispricing reports
BODY_PREFIXES = ("SUV", "Sedan", "Van")  # body styles of the brand-by-body report
VALUE_SEGMENT_EDGES = (5000, 15000)  # market-value edges of Low / Mid / High

# Rating of a rounded price ratio: upper edge (exclusive unless marked) and label.
RATING_VERY_CHEAP_BELOW = 0.75
RATING_CHEAP_BELOW = 0.95
RATING_NORMAL_BELOW = 1.05
RATING_EXPENSIVE_UP_TO = 1.25  # inclusive


# ---------------------------------------------------------------- brand price rank


def brand_price_rank(sales: DataFrame, n: int = 5) -> DataFrame:
    """Five dearest makes per model year: brand, year, avg_market_price, avg_actual_price, rn.

    NULL make counts as 'NO_NAME'; NULL prices count as 0 in the means. The rank uses the
    unrounded mean selling price, ties by brand.
    """
    grouped = (
        sales.select(
            F.coalesce(F.col("make"), F.lit("NO_NAME")).alias("brand"),
            "year",
            F.coalesce(F.col("mmr"), F.lit(0)).alias("_mmr"),
            F.coalesce(F.col("sellingprice"), F.lit(0)).alias("_price"),
        )
        .groupBy("brand", "year")
        .agg(F.avg("_mmr").alias("_avg_mmr"), F.avg("_price").alias("_avg_price"))
    )
    ranked = top_n_per_group(
        grouped, ["year"], [F.col("_avg_price").desc(), F.col("brand").asc()], n
    )
    return ranked.select(
        "brand",
        "year",
        round_half_up("_avg_mmr").alias("avg_market_price"),
        round_half_up("_avg_price").alias("avg_actual_price"),
        "rn",
    )


def top_brands_by_price(sales: DataFrame, n: int = 5, limit: int | None = 20) -> DataFrame:
    """Dearest makes per model year, newest years first."""
    ranked = brand_price_rank(sales, n)
    out = top_k(
        ranked,
        [F.col("year").desc(), F.col("avg_actual_price").desc(), F.col("brand").asc()],
        limit,
    )
    return out.select("brand", "year", "avg_market_price", "avg_actual_price")


def brand_price_rank_all_years(sales: DataFrame, n: int = 5) -> DataFrame:
    """Five dearest makes for every model year, with their rank."""
    return brand_price_rank(sales, n)


# ---------------------------------------------------------------- body and condition


def body_condition_prices(sales: DataFrame) -> DataFrame:
    """Mean selling price per raw body and condition (NULL condition merges with 0).

    The NULL body group is shown as '[No_Name]' after grouping, so it stays apart from a
    literal '[No_Name]' body.
    """
    grouped = (
        sales.where(F.col("sellingprice").isNotNull())
        .select(
            "body",
            F.coalesce(F.col("condition").cast("double"), F.lit(0.0)).alias("condition_group"),
            "sellingprice",
        )
        .groupBy("body", "condition_group")
        .agg(F.count(F.lit(1)).alias("sales"), F.avg("sellingprice").alias("_avg"))
    )
    return grouped.select(
        F.coalesce(F.col("body"), F.lit("[No_Name]")).alias("body"),
        "condition_group",
        "sales",
        round_half_up("_avg").alias("avg_price"),
    )


def price_by_body_condition(sales: DataFrame, limit: int | None = 10) -> DataFrame:
    """Lowest condition groups with the highest mean prices."""
    out = top_k(
        body_condition_prices(sales),
        [F.col("condition_group").asc(), F.col("avg_price").desc(), F.col("body").asc()],
        limit,
    )
    return out.select("body", "condition_group", "avg_price")


def body_condition_prices_all(sales: DataFrame) -> DataFrame:
    return body_condition_prices(sales)


# ---------------------------------------------------------------- state volume


def state_volume_rank(sales: DataFrame, n: int = 3) -> DataFrame:
    """Busiest sale states per model year: year, state, total_sales, rn."""
    counts = sales.groupBy("year", "state").agg(F.count(F.lit(1)).alias("total_sales"))
    return top_n_per_group(
        counts, ["year"], [F.col("total_sales").desc(), F.col("state").asc_nulls_first()], n
    ).select("year", "state", "total_sales", "rn")


def top_states_by_volume(sales: DataFrame, n: int = 3, limit: int | None = 20) -> DataFrame:
    return top_k(
        state_volume_rank(sales, n),
        [F.col("year").desc(), F.col("total_sales").desc(), F.col("state").asc_nulls_first()],
        limit,
    )


def state_volume_rank_all_years(sales: DataFrame, n: int = 3) -> DataFrame:
    return state_volume_rank(sales, n)


# ---------------------------------------------------------------- below market


def below_market(sales: DataFrame, gap: int = BELOW_MARKET_GAP) -> DataFrame:
    """Sales whose shortfall against market value is strictly above ``gap``."""
    diff = F.col("mmr").cast("long") - F.col("sellingprice")
    return sales.where(diff > gap).withColumn("diff_price", diff.try_cast("int"))


def sales_below_market(sales: DataFrame, gap: int = BELOW_MARKET_GAP, limit: int | None = 10):
    """The largest shortfalls against market value."""
    rows = below_market(sales, gap).select(
        F.col("make").alias("brand"),
        "model",
        "year",
        F.col("mmr").alias("market_price"),
        F.col("sellingprice").alias("actual_price"),
        "diff_price",
    )
    return top_k(
        rows,
        [F.col("diff_price").desc()]
        + [F.col(c).asc_nulls_first() for c in ("brand", "model", "year", "market_price", "actual_price")],
        limit,
    )


# ---------------------------------------------------------------- price-ratio band


def with_price_ratio(sales: DataFrame) -> DataFrame:
    """Rows that have a price ratio (both prices present, market value not 0), with ``ratio``."""
    return sales.withColumn("ratio", price_ratio()).where(F.col("ratio").isNotNull())


def price_ratio_bounds(sales: DataFrame, probs=QUARTILES) -> tuple[int, list]:
    """Number of rows with a ratio and the exact quantiles of the ratio at ``probs``."""
    return exact_quantiles(with_price_ratio(sales), "ratio", probs)


def price_ratio_quartiles(sales: DataFrame) -> DataFrame:
    """One row: rows with a ratio, and the exact lower and upper quartiles of the ratio."""
    n, (q1, q3) = price_ratio_bounds(sales, QUARTILES)
    spark = sales.sparkSession
    return spark.createDataFrame([(n, q1, q3)], "rows bigint, q1 double, q3 double")


def quantile_band_split(sales: DataFrame, band_probs=QUARTILES) -> DataFrame:
    """Every row with a ratio, tagged ``inside`` the quantile band (bounds included) or not."""
    rated = with_price_ratio(sales)
    n, (lo, hi) = price_ratio_bounds(sales, band_probs)
    if n == 0:
        inside = F.lit(False)
    else:
        inside = F.col("ratio").between(F.lit(lo), F.lit(hi))
    return rated.select(
        "make", "model", "year", "seller", "mmr", "sellingprice", "ratio", inside.alias("inside")
    )


def _ratio_band(sales: DataFrame, band_probs, bounds=None) -> tuple[DataFrame, object, object]:
    rated = with_price_ratio(sales)
    if bounds is None:
        n, (lo, hi) = price_ratio_bounds(sales, band_probs)
        if n == 0:
            return rated.where(F.lit(False)), None, None
    else:
        lo, hi = bounds
    return rated, lo, hi


def seller_margin_groups(
    sales: DataFrame,
    band_probs=QUARTILES,
    more_than: int = MIN_SUPPORT,
    bounds=None,
) -> DataFrame:
    """Dealer margin per (seller, body) on rows whose ratio lies inside the band.

    The band is taken over every row with a ratio, whether or not it has a body. ``bounds``
    replaces the exact quartiles with given (low, high) values.
    """
    rated, lo, hi = _ratio_band(sales, band_probs, bounds)
    kept = rated if lo is None else rated.where(
        F.col("body").isNotNull() & F.col("ratio").between(F.lit(lo), F.lit(hi))
    )
    profit = F.col("sellingprice").cast("long") - F.col("mmr")
    return (
        kept.select("seller", "body", profit.alias("_profit"))
        .groupBy("seller", "body")
        .agg(
            F.count(F.lit(1)).alias("total_sales"),
            F.avg("_profit").alias("_avg"),
            F.sum("_profit").alias("total_profit"),
        )
        .where(F.col("total_sales") > more_than)
        .select(
            "seller",
            "body",
            "total_sales",
            round_half_up("_avg").alias("profit_avg"),
            "total_profit",
        )
    )


def seller_margin_by_body(
    sales: DataFrame,
    band_probs=QUARTILES,
    more_than: int = MIN_SUPPORT,
    limit: int | None = 20,
    bounds=None,
) -> DataFrame:
    """The dealer/body groups with the best mean margin on mid-ratio sales."""
    return top_k(
        seller_margin_groups(sales, band_probs, more_than, bounds),
        [F.col("profit_avg").desc(), F.col("seller").asc(), F.col("body").asc()],
        limit,
    )


def seller_margin_by_body_all(sales: DataFrame, band_probs=QUARTILES, more_than=MIN_SUPPORT):
    return seller_margin_groups(sales, band_probs, more_than)


def mispriced_sales(
    sales: DataFrame, band_probs=QUARTILES, limit: int | None = 20, bounds=None
) -> DataFrame:
    """Largest deviations from market value among rows whose ratio is outside the band.

    ``bounds`` replaces the exact quartiles with given (low, high) values.
    """
    rated, lo, hi = _ratio_band(sales, band_probs, bounds)
    if lo is not None:
        rated = rated.where((F.col("ratio") < F.lit(lo)) | (F.col("ratio") > F.lit(hi)))
    rows = rated.select(
        "make", "model", "year", "mmr", "sellingprice",
        (F.col("sellingprice").cast("long") - F.col("mmr")).try_cast("int").alias("deviation"),
    )
    return top_k(
        rows,
        [F.abs(F.col("deviation")).desc()]
        + [F.col(c).asc_nulls_first() for c in ("make", "model", "year", "mmr", "sellingprice")],
        limit,
    )


# ---------------------------------------------------------------- model-year price steps


def year_price_steps(
    sales: DataFrame, partition: list[str], more_than: int = MIN_SUPPORT
) -> DataFrame:
    """Mean selling price per model year within ``partition`` and its change against the next
    newer qualifying model year (``compare_year``)."""
    from pyspark.sql import Window

    keys = partition + ["year"]
    grouped = (
        sales.where(F.col("year").isNotNull() & F.col("sellingprice").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"), F.avg("sellingprice").alias("_avg"))
        .where(F.col("_n") > more_than)
        .withColumn("avg_selling_price", round_half_up("_avg"))
    )
    w = Window.partitionBy(*partition).orderBy(F.col("year").desc())
    return (
        grouped.withColumn("compare_year", F.lag("year").over(w))
        .withColumn("compare_year_price", F.lag("avg_selling_price").over(w))
        .withColumn("percent_change", percent_change("avg_selling_price", "compare_year_price"))
        .select(*keys, "avg_selling_price", "compare_year", "compare_year_price", "percent_change")
    )


def model_year_price_steps(
    sales: DataFrame, model: str = "Sorento", sale_year: int = 2015, more_than: int = MIN_SUPPORT
) -> DataFrame:
    """Price per model year for one model sold in one year, against the next newer year."""
    rows = sales.where((F.col("model") == model) & (sale_year_of("saledate") == sale_year))
    return year_price_steps(rows, [], more_than).orderBy(F.col("year").desc())


def all_models_year_price_steps(sales: DataFrame, more_than: int = MIN_SUPPORT) -> DataFrame:
    """The same steps for every model and sale year."""
    rows = sales.where(F.col("model").isNotNull()).withColumn(
        "sale_year", sale_year_of("saledate")
    ).where(F.col("sale_year").isNotNull())
    return year_price_steps(rows, ["model", "sale_year"], more_than)


# ---------------------------------------------------------------- value change by model


def value_change_by_model(sales: DataFrame, more_than: int = MIN_SUPPORT) -> DataFrame:
    """Mean change in market value between consecutive qualifying sale years per cohort.

    A cohort is (model year, model). Each qualifying sale year is compared with the next later
    one; a positive ratio means value was lost. The latest sale year of a cohort has nothing to
    compare with, so it adds neither a change nor sales.
    """
    from pyspark.sql import Window

    rows = sales.withColumn("sale_year", sale_year_of("saledate")).where(
        F.col("mmr").isNotNull()
        & F.col("sellingprice").isNotNull()
        & F.col("model").isNotNull()
        & F.col("year").isNotNull()
        & F.col("sale_year").isNotNull()
    )
    grouped = (
        rows.groupBy("year", "sale_year", "model")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("mmr").alias("_avg"))
        .where(F.col("n") > more_than)
        .withColumn("avg_price", round_half_up("_avg"))
    )
    w = Window.partitionBy("year", "model").orderBy(F.col("sale_year").asc())
    changes = grouped.withColumn(
        "change", percent_change("avg_price", F.lead("avg_price").over(w))
    ).where(F.col("change").isNotNull())
    return (
        changes.groupBy("year", "model")
        .agg(F.sum("n").alias("total_sale"), F.avg(F.round(F.col("change") * 100).cast("decimal(20,0)")).alias("_ratio"))
        .select("year", "model", "total_sale", (F.round("_ratio", 0).cast("double") / 100).alias("ratio"))
        .orderBy(F.col("ratio").desc(), F.col("year").asc(), F.col("model").asc())
    )


# ---------------------------------------------------------------- brands by body


def brand_body_rank(
    sales: DataFrame,
    prefixes=BODY_PREFIXES,
    transmission: str = "automatic",
    after_year: int = 2010,
    n: int = 3,
) -> DataFrame:
    """Best-selling makes per model year and full body text among the chosen body prefixes."""
    starts = None
    for p in prefixes:
        cond = F.col("body").startswith(p)
        starts = cond if starts is None else starts | cond
    counts = (
        sales.where((F.col("transmission") == transmission) & (F.col("year") > after_year) & starts)
        .select(
            "year", "body", "transmission",
            F.coalesce(F.col("make"), F.lit("NO_NAME")).alias("brand"),
        )
        .groupBy("year", "body", "transmission", "brand")
        .agg(F.count(F.lit(1)).alias("total_sales"))
    )
    return top_n_per_group(
        counts, ["year", "body"], [F.col("total_sales").desc(), F.col("brand").asc()], n
    )


def top_brands_by_body(sales: DataFrame, limit: int | None = 20, **kw) -> DataFrame:
    out = top_k(
        brand_body_rank(sales, **kw),
        [F.col("year").desc(), F.col("body").asc(), F.col("rn").asc()],
        limit,
    )
    return out.select("year", "body", "transmission", "brand", "total_sales")


def brand_body_rank_all_years(sales: DataFrame, **kw) -> DataFrame:
    return brand_body_rank(sales, **kw).select("year", "body", "brand", "total_sales", "rn")


# ---------------------------------------------------------------- seller price rating


def value_segment(mmr="mmr", edges=VALUE_SEGMENT_EDGES):
    low, high = edges
    m = F.col(mmr) if isinstance(mmr, str) else mmr
    return band(m, [(m < low, "Low"), (m <= high, "Mid")], "High")


def seller_review(ratio):
    r = F.col(ratio) if isinstance(ratio, str) else ratio
    return band(
        r,
        [
            (r < RATING_VERY_CHEAP_BELOW, "Very cheap"),
            (r < RATING_CHEAP_BELOW, "Cheap"),
            (r < RATING_NORMAL_BELOW, "Normal"),
            (r <= RATING_EXPENSIVE_UP_TO, "Expensive"),
        ],
        "Very expensive",
    )


def seller_price_groups(sales: DataFrame, more_than: int = MIN_SUPPORT) -> DataFrame:
    """Dealer pricing per market-value segment, rated by the ratio of mean prices."""
    grouped = (
        sales.where((F.col("mmr") > 0) & (F.col("sellingprice") > 0))
        .select("seller", value_segment().alias("value_segment"), "sellingprice", "mmr")
        .groupBy("seller", "value_segment")
        .agg(
            F.count(F.lit(1)).alias("total_sales"),
            F.avg("sellingprice").alias("_sp"),
            F.avg("mmr").alias("_mmr"),
        )
        .where(F.col("total_sales") > more_than)
    )
    ratio = round_half_up(F.try_divide(F.col("_sp"), F.col("_mmr")))
    return grouped.select(
        "seller",
        "value_segment",
        "total_sales",
        round_half_up("_sp").alias("avg_selling_price"),
        round_half_up("_mmr").alias("avg_market_value"),
        ratio.alias("price_ratio"),
    ).withColumn("seller_review", seller_review("price_ratio"))


def seller_price_rating(sales: DataFrame, more_than: int = MIN_SUPPORT, limit: int | None = 20):
    return top_k(
        seller_price_groups(sales, more_than),
        [F.col("seller").asc(), F.col("value_segment").asc()],
        limit,
    )


def seller_price_rating_all(sales: DataFrame, more_than: int = MIN_SUPPORT) -> DataFrame:
    return seller_price_groups(sales, more_than)


# ---------------------------------------------------------------- the report set

# The ten reports, in the order a reporting run writes them.
REPORT_SET = (
    ("top_brands_by_price", top_brands_by_price),
    ("price_by_body_condition", price_by_body_condition),
    ("top_states_by_volume", top_states_by_volume),
    ("sales_below_market", sales_below_market),
    ("seller_margin_by_body", seller_margin_by_body),
    ("mispriced_sales", mispriced_sales),
    ("model_year_price_steps", model_year_price_steps),
    ("value_change_by_model", value_change_by_model),
    ("top_brands_by_body", top_brands_by_body),
    ("seller_price_rating", seller_price_rating),
)


def write_report_set(spark, sales: DataFrame, base: str) -> DataFrame:
    """Write each of the ten reports over ``sales`` under ``base``/reports and list them.

    One row per report: name, stored row count and location. Each report is its own Spark job
    over the stored (column-pruned) input, and its rows are counted while they are written. The
    price-ratio quartiles are found once and shared by both reports that need them.
    """
    n, quartiles = price_ratio_bounds(sales)
    shared = {"bounds": tuple(quartiles)} if n else {}
    rows = []
    for name, report in REPORT_SET:
        path = f"{base}/reports/{name}"
        counted = Observation()
        options = shared if report in (seller_margin_by_body, mispriced_sales) else {}
        written = report(sales, **options).observe(counted, F.count(F.lit(1)).alias("rows"))
        written.write.mode("overwrite").parquet(path)
        rows.append((name, counted.get["rows"], path))
    return spark.createDataFrame(rows, "report string, rows bigint, location string")
