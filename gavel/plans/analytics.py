"""Further sales analyses: time series, dealer and vehicle views, data-quality reports.

All are declarative DataFrame plans over the sales snapshot. Sale times are parsed from the
sale-date text with the zone ignored (see ``gavel.functions.dates``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions.dates import parse_sale_timestamp
from gavel.functions.numeric import band, percent_change, price_ratio, round_half_up
from gavel.operators.ranking import top_n_per_group
from gavel.plans.reports import BELOW_MARKET_GAP, below_market
from gavel.schema import SALES_COLUMNS
from gavel.sources.storage import shared_root

# Odometer bands: upper edge (exclusive) and label; the last label takes the rest.
MILEAGE_BANDS = [
    (30000, "under 30k"),
    (60000, "30k-60k"),
    (100000, "60k-100k"),
    (150000, "100k-150k"),
]
MILEAGE_TOP_LABEL = "150k+"

VIN_LENGTH = 17  # a well-formed vehicle identification number


def _with_sale_time(sales: DataFrame, name: str = "sale_ts") -> DataFrame:
    return sales.withColumn(name, parse_sale_timestamp("saledate"))


def monthly_sales_by_state(sales: DataFrame) -> DataFrame:
    """Sales volume and price totals per (sale month, state)."""
    rows = _with_sale_time(sales).where(F.col("sale_ts").isNotNull())
    return (
        rows.groupBy(F.trunc(F.to_date("sale_ts"), "month").alias("sale_month"), "state")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.count("sellingprice").alias("priced_sales"),
            F.sum("sellingprice").alias("total_price"),
        )
        .withColumn(
            "avg_price", round_half_up(F.try_divide(F.col("total_price"), F.col("priced_sales")))
        )
    )


def depreciation_by_age(sales: DataFrame) -> DataFrame:
    """Mean price and price-to-market ratio by make and vehicle age at sale."""
    rows = _with_sale_time(sales).withColumn("age", F.year("sale_ts") - F.col("year"))
    rows = rows.where(
        F.col("make").isNotNull()
        & F.col("sale_ts").isNotNull()
        & F.col("sellingprice").isNotNull()
        & (F.col("mmr") > 0)
    )
    return (
        rows.groupBy("make", "age")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.avg("sellingprice").alias("_p"),
            F.avg(price_ratio()).alias("_r"),
        )
        .select(
            "make", F.col("age").cast("int").alias("age"), "sales",
            round_half_up("_p").alias("avg_price"), round_half_up("_r", 4).alias("avg_ratio"),
        )
    )


def sales_with_repeated_vin(sales: DataFrame) -> DataFrame:
    """The distinct sales rows whose 17-character VIN, or one with the same hash, occurs in another row.

    A narrow pass counts rows by hash, so whole rows are compared for these vehicles only. The join
    keeps a task's repeated hashes in memory, which takes far less than sorting its rows would.
    """
    rows = sales.select(*SALES_COLUMNS).where(F.length("vin") == VIN_LENGTH)
    vin_hash = F.xxhash64("vin")
    repeated = rows.groupBy(vin_hash.alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    return rows.join(repeated.hint("shuffle_hash"), vin_hash == F.col("_hash"), "left_semi").dropDuplicates()


def vin_resale_history(sales: DataFrame, parts: int | None = None) -> DataFrame:
    """Every sale of a vehicle sold more than once, in time order, with its price change.

    Identical rows count once. Only 17-character VINs with a parseable sale time are used, so
    placeholder VINs never form one giant group.

    Vehicles with a single row are dropped first, as most have one. Those that get through but have one
    usable sale, by repeated rows, unreadable dates or a shared hash, are dropped at the end.

    A vehicle's sales are never gathered into one task. The rows are range-partitioned by
    (vin, sale order), so a vehicle with very many sales spans several partitions; the sorted
    rows are checkpointed so partition numbers stay fixed. Each partition numbers its own
    rows per vehicle, a small per-(partition, vehicle) summary gives each slice its offset
    and the last price of the slice before it, and the two are joined back.
    """
    order_cols = ["sale_ts", "seller", "sellingprice"] + [
        c for c in SALES_COLUMNS if c not in ("vin", "seller", "sellingprice")
    ]
    order = [F.col(c).asc_nulls_first() for c in order_cols]
    spark = sales.sparkSession
    shared_root(spark)  # the checkpoint below needs the session's shared folder
    n_parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = (
        sales_with_repeated_vin(sales).withColumn("sale_ts", parse_sale_timestamp("saledate"))
        .repartitionByRange(n_parts, F.col("vin"), *order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
        .where(F.col("sale_ts").isNotNull())
    )
    local = Window.partitionBy("_pid", "vin").orderBy(*order)
    numbered = sliced.withColumn("_rn", F.row_number().over(local)).withColumn(
        "_lag", F.lag("sellingprice").over(local)
    )
    slices = sliced.groupBy("_pid", "vin").agg(
        F.count(F.lit(1)).alias("_cnt"),
        # Structs compare field by field with NULL lowest, as the ascending NULLS FIRST order.
        F.max_by("sellingprice", F.struct(*order_cols)).alias("_last"),
    )
    # One row per partition a vehicle spans: offset and carried price from earlier slices.
    earlier = Window.partitionBy("vin").orderBy("_pid")
    offsets = slices.select(
        "_pid", "vin",
        F.coalesce(
            F.sum("_cnt").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.lag("_last").over(earlier).alias("_carried"),
        (F.lag("_pid").over(earlier).isNotNull()).alias("_has_prev"),
        F.sum("_cnt").over(Window.partitionBy("vin")).alias("_sales"),
    ).where(F.col("_sales") >= 2)
    joined = numbered.join(offsets, ["_pid", "vin"])
    prev_price = F.when(F.col("_rn") > 1, F.col("_lag")).when(F.col("_has_prev"), F.col("_carried"))
    return joined.select(
        "vin", "sale_ts",
        (F.col("_offset") + F.col("_rn")).cast("int").alias("sale_no"),
        "seller", "odometer", "sellingprice",
        prev_price.alias("prev_price"),
        (F.col("sellingprice") - prev_price).alias("price_change"),
    )


def seller_scorecard(sales: DataFrame, gap: int = BELOW_MARKET_GAP) -> DataFrame:
    """One row per dealer: volume, pricing against market, deep-discount share, reach, period."""
    priced = F.col("sellingprice").isNotNull() & (F.col("mmr") > 0)
    deep = priced & ((F.col("mmr").cast("long") - F.col("sellingprice")) > gap)
    rows = _with_sale_time(sales)
    agg = rows.groupBy("seller").agg(
        F.count(F.lit(1)).alias("sales"),
        F.count_if(priced).alias("priced_sales"),
        F.avg(F.when(priced, price_ratio())).alias("_r"),
        F.count_if(deep).alias("_deep"),
        F.count_distinct("state").alias("states"),
        F.min("sale_ts").alias("first_sale"),
        F.max("sale_ts").alias("last_sale"),
    )
    return agg.select(
        "seller", "sales", "priced_sales",
        round_half_up("_r", 4).alias("avg_ratio"),
        round_half_up(F.try_divide(F.col("_deep"), F.col("priced_sales")), 4).alias(
            "below_market_share"
        ),
        "states", "first_sale", "last_sale",
    )


def mileage_band(odometer="odometer"):
    o = F.col(odometer) if isinstance(odometer, str) else odometer
    return band(o, [(o < edge, label) for edge, label in MILEAGE_BANDS], MILEAGE_TOP_LABEL)


def mileage_band_prices(sales: DataFrame) -> DataFrame:
    """Mean selling price and market value by odometer band and body style."""
    rows = sales.where(F.col("odometer").isNotNull() & F.col("sellingprice").isNotNull())
    return (
        rows.groupBy(mileage_band().alias("band"), "body")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.avg("sellingprice").alias("_p"),
            F.avg("mmr").alias("_m"),
        )
        .select(
            "band", "body", "sales",
            round_half_up("_p").alias("avg_price"), round_half_up("_m").alias("avg_mmr"),
        )
    )


def daily_sales_summary(sales: DataFrame) -> DataFrame:
    """Per sale day: count, total and mean price, mean ratio to market value; with sale_year."""
    rows = _with_sale_time(sales).where(F.col("sale_ts").isNotNull())
    return (
        rows.groupBy(F.to_date("sale_ts").alias("sale_date"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("sellingprice").alias("total_price"),
            F.avg("sellingprice").alias("_p"),
            F.avg(price_ratio()).alias("_r"),
        )
        .select(
            "sale_date", "sales", "total_price",
            round_half_up("_p").alias("avg_price"), round_half_up("_r", 4).alias("avg_ratio"),
            F.year("sale_date").alias("sale_year"),
        )
    )


def brand_price_trend_monthly(sales: DataFrame) -> DataFrame:
    """Mean price per make and sale month, with the change from the make's previous month."""
    rows = _with_sale_time(sales).where(
        F.col("make").isNotNull() & F.col("sellingprice").isNotNull() & F.col("sale_ts").isNotNull()
    )
    monthly = (
        rows.groupBy("make", F.trunc(F.to_date("sale_ts"), "month").alias("sale_month"))
        .agg(F.count(F.lit(1)).alias("sales"), F.avg("sellingprice").alias("_p"))
        .withColumn("avg_price", round_half_up("_p"))
    )
    w = Window.partitionBy("make").orderBy("sale_month")
    return (
        monthly.withColumn("prev_price", F.lag("avg_price").over(w))
        .withColumn("pct_change", percent_change("avg_price", "prev_price"))
        .select("make", "sale_month", "sales", "avg_price", "prev_price", "pct_change")
    )


def top_models_by_sale_year(sales: DataFrame, n: int = 10) -> DataFrame:
    """The n most-sold models in each sale year."""
    rows = sales.withColumn("sale_year", F.year(parse_sale_timestamp("saledate"))).where(
        F.col("model").isNotNull() & F.col("sale_year").isNotNull()
    )
    counts = rows.groupBy("sale_year", "model").agg(F.count(F.lit(1)).alias("sales"))
    return top_n_per_group(
        counts, ["sale_year"], [F.col("sales").desc(), F.col("model").asc()], n
    ).select("sale_year", "model", "sales", "rn")


def sale_hour_profile(sales: DataFrame) -> DataFrame:
    """Sales count and mean price by weekday (1 = Monday) and hour of the auction time."""
    rows = _with_sale_time(sales).where(F.col("sale_ts").isNotNull())
    return (
        rows.groupBy(
            (F.weekday("sale_ts") + 1).alias("day_of_week"), F.hour("sale_ts").alias("hour")
        )
        .agg(F.count(F.lit(1)).alias("sales"), F.avg("sellingprice").alias("_p"))
        .select("day_of_week", "hour", "sales", round_half_up("_p").alias("avg_price"))
    )


def color_price_premium(sales: DataFrame) -> DataFrame:
    """Mean price-to-market ratio per colour and its difference from the overall mean ratio.

    The overall mean is combined from the per-colour sums, as one value beside the plan.
    """
    rows = sales.where(F.col("sellingprice").isNotNull() & (F.col("mmr") > 0)).withColumn(
        "ratio", price_ratio()
    )
    per_color = rows.groupBy("color").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("ratio").alias("_sum")
    )
    overall = per_color.agg(F.try_divide(F.sum("_sum"), F.sum("sales"))).scalar()
    avg_ratio = F.col("_sum") / F.col("sales")
    return per_color.select(
        "color", "sales",
        round_half_up(avg_ratio, 4).alias("avg_ratio"),
        round_half_up(avg_ratio - overall, 4).alias("premium"),
    )


def dedupe_sales_rows(sales: DataFrame) -> DataFrame:
    """One row per distinct sales row; all 16 columns must be equal, NULL equal to NULL."""
    return sales.select(*SALES_COLUMNS).dropDuplicates()


_STRING_COLUMNS = {"make", "model", "trim", "body", "transmission", "vin", "state", "color",
                   "interior", "seller", "saledate"}


def sales_quality_profile(sales: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, blank texts and distinct non-NULL values.

    The table is unpivoted to (column, value) once and counted per distinct value with a
    map-side partial count, so all sixteen profiles come from one scan and one shuffle.
    """
    as_text = sales.select(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(c).cast("string").alias("value"),
                F.lit(c in _STRING_COLUMNS).alias("is_text"),
            )
            for c in SALES_COLUMNS
        ]
    )
    cells = as_text.select(F.explode(F.array(*as_text.columns)).alias("cell")).select("cell.*")
    per_value = cells.groupBy("column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("n"))
    blank = F.col("is_text") & F.col("value").rlike(r"^\s*$")
    profile = per_value.groupBy("column_name").agg(
        F.sum("n").alias("total_rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
        F.sum(F.when(blank, F.col("n")).otherwise(0)).alias("blank_count"),
        F.count("value").alias("distinct_count"),
    )
    return profile.select(
        "column_name",
        F.col("total_rows").cast("long"),
        F.col("null_count").cast("long"),
        F.col("blank_count").cast("long"),
        F.col("distinct_count").cast("long"),
    )


def flag_below_market_sales(sales: DataFrame, gap: int = BELOW_MARKET_GAP) -> DataFrame:
    """Every sale sold more than ``gap`` below market value, with its shortfall."""
    return below_market(sales, gap).select(
        "make", "model", "year", "seller", "vin", "saledate", "mmr", "sellingprice", "diff_price"
    )


def evaluate_rmse(df: DataFrame, label: str = "sellingprice", estimate: str = "mmr") -> DataFrame:
    """Rows with both values and the root mean squared error of the estimate."""
    rows = df.where(F.col(label).isNotNull() & F.col(estimate).isNotNull())
    err = F.col(label).cast("double") - F.col(estimate).cast("double")
    return rows.agg(
        F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err * err)).alias("rmse")
    )


def price_residual_outliers(model, sales: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` training sales whose selling price departs most from ``model``'s prediction.

    Training sales have selling price, year, odometer and condition. The top-``n`` is taken per
    partition and merged, so no partition is sorted whole.
    """
    train = sales.where(
        F.col("sellingprice").isNotNull() & F.col("year").isNotNull()
        & F.col("odometer").isNotNull() & F.col("condition").isNotNull()
    )
    scored = model.transform(train).withColumn(
        "residual", F.col("sellingprice") - F.col("prediction")
    )
    cols = ["make", "model", "year", "seller", "sellingprice", "mmr", "prediction", "residual"]
    return (
        scored.orderBy(
            F.abs("residual").desc(), *[F.col(c).asc_nulls_last() for c in cols]
        )
        .limit(n)
        .select(*cols)
    )


MIN_TRIM_SALES = 5  # a trim needs at least this many priced sales to enter the spread


def trim_price_spread(sales: DataFrame, min_sales: int = MIN_TRIM_SALES) -> DataFrame:
    """Per make, model and model year with two or more established trims: the lowest and
    highest mean trim price, their spread and the dearest trim (ties: first trim by name).

    Two aggregations: per trim, then per model over the per-trim rows, so the second shuffle
    carries one row per trim, never sales rows.
    """
    rows = sales.where(
        F.col("sellingprice").isNotNull() & F.col("make").isNotNull()
        & F.col("model").isNotNull() & F.col("trim").isNotNull()
    )
    per_trim = (
        rows.groupBy("make", "model", "year", "trim")
        .agg(F.count(F.lit(1)).alias("_n"), F.avg("sellingprice").alias("_p"))
        .where(F.col("_n") >= min_sales)
    )
    per_model = (
        per_trim.groupBy("make", "model", "year")
        .agg(
            F.count(F.lit(1)).alias("trims"),
            F.min("_p").alias("_low"),
            F.max("_p").alias("_high"),
            F.min(F.struct((-F.col("_p")).alias("_neg"), F.col("trim"))).alias("_top"),
        )
        .where(F.col("trims") >= 2)
    )
    return per_model.select(
        "make", "model", "year", "trims",
        round_half_up("_low").alias("low_trim_price"),
        round_half_up("_high").alias("high_trim_price"),
        round_half_up(F.col("_high") - F.col("_low")).alias("spread"),
        F.col("_top.trim").alias("dearest_trim"),
    )


def dealer_mix_by_segment(sales: DataFrame) -> DataFrame:
    """Each dealer's priced sales and the share of them in the Low, Mid and High market-value
    segments (the segments of the dealer pricing rating), to 4 places."""
    from gavel.plans.reports import value_segment

    seg = value_segment()
    rows = sales.where((F.col("mmr") > 0) & (F.col("sellingprice") > 0))
    n = F.count(F.lit(1))
    return rows.groupBy("seller").agg(
        n.alias("sales"),
        round_half_up(F.count_if(seg == "Low") / n, 4).alias("low_share"),
        round_half_up(F.count_if(seg == "Mid") / n, 4).alias("mid_share"),
        round_half_up(F.count_if(seg == "High") / n, 4).alias("high_share"),
    )


def state_price_index(sales: DataFrame) -> DataFrame:
    """Mean price-to-market ratio per sale month and state, beside that of the whole month.

    The month's mean comes from the sums of its states, so that each sale weighs the same.
    """
    rows = _with_sale_time(sales).where(
        F.col("sale_ts").isNotNull() & F.col("sellingprice").isNotNull() & (F.col("mmr") > 0)
    )
    month = F.trunc(F.to_date("sale_ts"), "month").alias("sale_month")
    per_state = rows.groupBy(month, "state").agg(
        F.count(F.lit(1)).alias("sales"), F.sum(price_ratio()).alias("_sum")
    )
    national = per_state.groupBy("sale_month").agg((F.sum("_sum") / F.sum("sales")).alias("national_ratio"))
    avg_ratio = F.col("_sum") / F.col("sales")
    return per_state.join(national, "sale_month").select(
        "sale_month", "state", "sales", avg_ratio.alias("avg_ratio"), "national_ratio",
        F.try_divide(avg_ratio, F.col("national_ratio")).alias("price_index"),
    )


# Columns that hold names of things, which people spell in several ways.
NAME_COLUMNS = ["make", "model", "trim", "body", "transmission", "state", "color", "interior", "seller"]


def name_spellings(sales: DataFrame) -> DataFrame:
    """The values to respell: column_name, value and the usual spelling of the same name.

    Values of a column are one name when they differ only in case and in spaces at either end. The
    most frequent spelling counts, ties going to the first in code-point order.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in NAME_COLUMNS]))
    counts = sales.select(cells.alias("cell")).select("cell.*").where("value is not null").groupBy("column_name", "value").count()
    named = counts.withColumn("name", F.lower(F.trim("value")))
    usual = named.groupBy("column_name", "name").agg(F.min(F.struct(-F.col("count"), "value"))["value"].alias("spelling"))
    return named.join(usual, ["column_name", "name"]).where("value != spelling").select("column_name", "value", "spelling")


def standardize_names(sales: DataFrame, spellings: DataFrame) -> DataFrame:
    """The sales with each value in ``spellings`` replaced; all other values stay as they are.

    ``spellings`` should be a stored table: nine joins read it, each the part of one column.
    """
    for c in NAME_COLUMNS:
        new = spellings.where(F.col("column_name") == c).select(F.col("value").alias(c), F.col("spelling").alias("_new"))
        sales = sales.join(new, c, "left").withColumn(c, F.coalesce("_new", c)).drop("_new")
    return sales.select(*SALES_COLUMNS)
