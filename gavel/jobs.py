"""Runnable jobs: each reads the tables of a data folder and returns its result DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds ``auction_sales.parquet``,
``sale_feed_lines.parquet``, ``lot_listings.parquet`` and ``lot_outcomes.parquet``. Jobs that store a table write it under
the session's shared folder (``spark.checkpoint.dir``) and return the stored table.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from gavel.plans import analytics, approximate, feed, listings, prepare, pricing, reports
from gavel.sources.sales_csv import read_sales_csv, write_sales_csv
from gavel.sources.storage import PartedTable, output_path, source_stamp, write_table
from gavel.sources.tables import (
    FEED_TABLE, LISTINGS_TABLE, OUTCOMES_TABLE, feed_table, listings_table, outcomes_table, sales_table, stream_pattern,
)
from gavel.streaming.feed_stream import (
    BelowMarketAlertSink, DailyStateSink, FeedStream, LateAuditSink, LatestSalesSink, MakePriceSink,
)
from gavel.streaming.lot_status import LotStatusStream

# Name under which the prepared sales snapshot is exposed to ad-hoc SQL.
SALES_VIEW = "car_prices"


# ---------------------------------------------------------------- preparation


def prepare_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared sales snapshot, stored partitioned by sale year."""
    prepared = prepare.prepare_sales(sales_table(spark, data_dir))
    stored = write_table(
        prepared, output_path(spark, "prepared_sales"), partition_by=["sale_year"]
    )
    return stored.select(*prepared.columns)


def load_sales_csv(spark, data_dir):
    """The sales table exported as CSV files and read back from them."""
    path = output_path(spark, "sales_csv")
    write_sales_csv(sales_table(spark, data_dir), path)
    return read_sales_csv(spark, path)


def standardize_sales_names(spark, data_dir):
    """The sales with one spelling for each name, stored as a table."""
    base, sales = output_path(spark, "standard_sales"), sales_table(spark, data_dir)
    spellings = write_table(analytics.name_spellings(sales), f"{base}/spellings")
    return write_table(analytics.standardize_names(sales, spellings), f"{base}/sales")


# ---------------------------------------------------------------- the ten reports


def top_brands_by_price(spark, data_dir):
    return reports.top_brands_by_price(sales_table(spark, data_dir))


def brand_price_rank_all_years(spark, data_dir):
    return reports.brand_price_rank_all_years(sales_table(spark, data_dir))


def price_by_body_condition(spark, data_dir):
    return reports.price_by_body_condition(sales_table(spark, data_dir))


def body_condition_prices_all(spark, data_dir):
    return reports.body_condition_prices_all(sales_table(spark, data_dir))


def top_states_by_volume(spark, data_dir):
    return reports.top_states_by_volume(sales_table(spark, data_dir))


def state_volume_rank_all_years(spark, data_dir):
    return reports.state_volume_rank_all_years(sales_table(spark, data_dir))


def sales_below_market(spark, data_dir):
    return reports.sales_below_market(sales_table(spark, data_dir))


def price_ratio_quartiles(spark, data_dir):
    return reports.price_ratio_quartiles(sales_table(spark, data_dir))


def quantile_band_split(spark, data_dir):
    return reports.quantile_band_split(sales_table(spark, data_dir))


def seller_margin_by_body(spark, data_dir):
    return reports.seller_margin_by_body(sales_table(spark, data_dir))


def seller_margin_by_body_all(spark, data_dir):
    return reports.seller_margin_by_body_all(sales_table(spark, data_dir))


def mispriced_sales(spark, data_dir):
    return reports.mispriced_sales(sales_table(spark, data_dir))


def model_year_price_steps(spark, data_dir):
    return reports.model_year_price_steps(sales_table(spark, data_dir))


def all_models_year_price_steps(spark, data_dir):
    return reports.all_models_year_price_steps(sales_table(spark, data_dir))


def value_change_by_model(spark, data_dir):
    return reports.value_change_by_model(sales_table(spark, data_dir))


def top_brands_by_body(spark, data_dir):
    return reports.top_brands_by_body(sales_table(spark, data_dir))


def brand_body_rank_all_years(spark, data_dir):
    return reports.brand_body_rank_all_years(sales_table(spark, data_dir))


def seller_price_rating(spark, data_dir):
    return reports.seller_price_rating(sales_table(spark, data_dir))


def seller_price_rating_all(spark, data_dir):
    return reports.seller_price_rating_all(sales_table(spark, data_dir))


def seller_margin_report(spark, data_dir):
    """Whole quartile job: declared-schema read, exact quartile pass, then the margin report."""
    return reports.seller_margin_by_body(sales_table(spark, data_dir))


# ---------------------------------------------------------------- further analyses


def monthly_sales_by_state(spark, data_dir):
    return analytics.monthly_sales_by_state(sales_table(spark, data_dir))


def depreciation_by_age(spark, data_dir):
    return analytics.depreciation_by_age(sales_table(spark, data_dir))


def vin_resale_history(spark, data_dir):
    return analytics.vin_resale_history(sales_table(spark, data_dir))


def seller_scorecard(spark, data_dir):
    return analytics.seller_scorecard(sales_table(spark, data_dir))


def mileage_band_prices(spark, data_dir):
    return analytics.mileage_band_prices(sales_table(spark, data_dir))


def daily_sales_summary(spark, data_dir):
    """Daily summary, stored partitioned by sale year."""
    summary = analytics.daily_sales_summary(sales_table(spark, data_dir))
    stored = write_table(
        summary, output_path(spark, "daily_sales_summary"), partition_by=["sale_year"]
    )
    return stored.select("sale_date", "sales", "total_price", "avg_price", "avg_ratio")


def brand_price_trend_monthly(spark, data_dir):
    return analytics.brand_price_trend_monthly(sales_table(spark, data_dir))


def top_models_by_sale_year(spark, data_dir):
    return analytics.top_models_by_sale_year(sales_table(spark, data_dir))


def sale_hour_profile(spark, data_dir):
    return analytics.sale_hour_profile(sales_table(spark, data_dir))


def color_price_premium(spark, data_dir):
    return analytics.color_price_premium(sales_table(spark, data_dir))


def state_price_index(spark, data_dir):
    return analytics.state_price_index(sales_table(spark, data_dir))


def trim_price_spread(spark, data_dir):
    return analytics.trim_price_spread(sales_table(spark, data_dir))


def dealer_mix_by_segment(spark, data_dir):
    return analytics.dealer_mix_by_segment(sales_table(spark, data_dir))


def dedupe_sales_rows(spark, data_dir):
    """Distinct sales rows, stored as a table."""
    distinct = analytics.dedupe_sales_rows(sales_table(spark, data_dir))
    return write_table(distinct, output_path(spark, "distinct_sales"))


def sales_quality_profile(spark, data_dir):
    return analytics.sales_quality_profile(sales_table(spark, data_dir))


def flag_below_market_sales(spark, data_dir):
    """Below-market sales, stored as a table for follow-up."""
    flagged = analytics.flag_below_market_sales(sales_table(spark, data_dir))
    return write_table(flagged, output_path(spark, "below_market_flags"))


def evaluate_rmse(spark, data_dir):
    """RMSE of market value as a price estimate."""
    return analytics.evaluate_rmse(sales_table(spark, data_dir))


# ---------------------------------------------------------------- listings


def dedupe_lot_listings(spark, data_dir):
    """One row per lot number, stored as a table."""
    lots = listings.dedupe_lot_listings(listings_table(spark, data_dir))
    return write_table(lots, output_path(spark, "listings"))


def listing_inventory_summary(spark, data_dir):
    return listings.listing_inventory_summary(listings_table(spark, data_dir))


def comparable_sales_for_listings(spark, data_dir):
    return listings.comparable_sales_for_listings(
        listings_table(spark, data_dir), sales_table(spark, data_dir)
    )


def lot_sell_through(spark, data_dir):
    return listings.lot_sell_through(listings_table(spark, data_dir), outcomes_table(spark, data_dir))


# ---------------------------------------------------------------- result-file feed


def ingest_feed_csv(spark, data_dir):
    """Valid feed rows, typed; rejected lines are stored in a quarantine table beside them."""
    base = output_path(spark, "feed_ingest")
    valid, _ = feed.store_feed_ingest(
        feed_table(spark, data_dir), f"{base}/sales", f"{base}/quarantine"
    )
    return valid


def quarantine_feed_lines(spark, data_dir):
    """Rejected feed lines with their reason, stored as the quarantine table."""
    base = output_path(spark, "feed_ingest")
    _, rejected = feed.store_feed_ingest(
        feed_table(spark, data_dir), f"{base}/sales", f"{base}/quarantine"
    )
    return rejected


def feed_file_summary(spark, data_dir):
    return feed.feed_file_summary(feed_table(spark, data_dir))


def feed_corrections_log(spark, data_dir):
    return feed.feed_corrections_log(feed_table(spark, data_dir))


def _merged_sales(spark, data_dir, base):
    """Ingest the feed into tables under ``base`` and merge it into the stored sales table.

    The stored table belongs to the snapshot's files; it starts from them and is kept between runs.
    """
    sales = sales_table(spark, data_dir)
    valid, _ = feed.store_feed_ingest(feed_table(spark, data_dir), f"{base}/feed_rows", f"{base}/quarantine")
    stamp, rows = source_stamp(sales, return_rows=True)
    table = PartedTable(spark, f"{_shared(spark, 'sales_by_key')}/{stamp}")
    return feed.upsert_stored_sales(table, sales, valid, snapshot_rows=rows)


def upsert_feed_sales(spark, data_dir):
    """Merge the valid feed sales into the stored sales table in place, and return it.

    Rejected feed lines are stored in quarantine by the same ingest pass.
    """
    return _merged_sales(spark, data_dir, output_path(spark, "sales_upsert"))


# ---------------------------------------------------------------- streams


def _feed_stream(spark, data_dir, make_sinks):
    """Stream all files of the feed table into new tables and return the sinks."""
    root = output_path(spark, "feed_stream")
    sinks = make_sinks(f"{root}/tables")
    FeedStream(stream_pattern(data_dir, FEED_TABLE), f"{root}/checkpoint", sinks).run_available(spark)
    return sinks


def stream_feed_ingest(spark, data_dir):
    """The latest version of every sale in the result files, read as a stream."""
    return _feed_stream(spark, data_dir, lambda root: [LatestSalesSink(spark, root)])[0].read()


def _rollup(spark, data_dir, kind):
    def sinks(root):
        latest = LatestSalesSink(spark, root)
        return [latest, kind(latest)]

    return _feed_stream(spark, data_dir, sinks)[1].read()


def stream_daily_sales_by_state(spark, data_dir):
    return _rollup(spark, data_dir, DailyStateSink)


def stream_running_make_prices(spark, data_dir):
    return _rollup(spark, data_dir, MakePriceSink)


def stream_late_sale_audit(spark, data_dir):
    return _feed_stream(spark, data_dir, lambda root: [LateAuditSink(spark, root)])[0].read()


def stream_below_market_alerts(spark, data_dir):
    return _feed_stream(spark, data_dir, lambda root: [BelowMarketAlertSink(spark, root)])[0].read()


def stream_lot_status(spark, data_dir):
    """The auction status of every listed lot, from listings and offers read as two streams."""
    paths = [stream_pattern(data_dir, t) for t in (LISTINGS_TABLE, OUTCOMES_TABLE)]
    stream = LotStatusStream(spark, *paths, output_path(spark, "lot_status_stream"))
    stream.run_available()
    return stream.read()


# ---------------------------------------------------------------- price model


def _shared(spark, name):
    return output_path(spark, name, fresh=False)


def _base_forest(spark, data_dir):
    """The 50-tree, depth-5 forest of the sales folder."""
    sales, settings = sales_table(spark, data_dir), pricing.ForestSettings()

    def fit(_):
        return pricing.TuningResult([(settings.max_depth, settings.num_trees, None)], (), pricing.train_price_forest(sales, settings))

    return pricing.stored_tuning(sales, _shared(spark, "models/price_forest"), fit)[0].model


def _tuned_forest(spark, data_dir) -> pricing.TuningResult:
    """Grid search of the sales folder with its refit model; repeated only when the files change."""
    sales = sales_table(spark, data_dir)
    return pricing.stored_tuning(
        sales, _shared(spark, "models/tuned_price_forest"), lambda path: pricing.cross_validate_grid(sales, path=path)
    )[0]


def index_categories(spark, data_dir):
    return pricing.index_categories(sales_table(spark, data_dir))


def assemble_features(spark, data_dir):
    return pricing.assemble_features(sales_table(spark, data_dir))


def train_price_forest(spark, data_dir):
    """Feature importances of the 50-tree forest; the fitted model is kept for scoring."""
    return pricing.feature_importances(_base_forest(spark, data_dir))


def predict_prices(spark, data_dir):
    """Every sale with the numeric features, scored by the 50-tree forest."""
    scored = pricing.predict(_base_forest(spark, data_dir), sales_table(spark, data_dir))
    return scored.select(*pricing.unpack_features(), "sellingprice", "prediction")


def cross_validate_grid(spark, data_dir):
    """Mean held-out RMSE of every grid setting."""
    return pricing.grid_metrics(_tuned_forest(spark, data_dir))


def select_best_model(spark, data_dir):
    """The best grid setting, its held-out RMSE and the refit model's RMSE on the training rows."""
    result = _tuned_forest(spark, data_dir)
    scored = result.model.transform(pricing.training_rows(sales_table(spark, data_dir)))
    depth, trees, avg = result.best
    return spark.createDataFrame(
        [(depth, trees, avg, pricing.rmse_of(scored))],
        "max_depth int, num_trees int, avg_rmse double, train_rmse double",
    )


def price_model_job(spark, data_dir):
    """Tune, refit and score every training sale; the grid's RMSEs are stored as a table."""
    result = _tuned_forest(spark, data_dir)
    write_table(pricing.grid_metrics(result), output_path(spark, "price_model_grid"))
    scored = result.model.transform(pricing.training_rows(sales_table(spark, data_dir)))
    return scored.select(*pricing.NUMERIC, *pricing.CATEGORIES, "sellingprice", "prediction")


def price_segment_model(spark, data_dir):
    """Every training sale with its price segment and the one that a forest without it predicts.

    The grid's held-out accuracies are stored as a table, and the best setting's forest, refit on
    all training sales, is kept for new vehicles.
    """
    sales = pricing.with_segment(sales_table(spark, data_dir))
    result, held_out = pricing.stored_tuning(
        sales, _shared(spark, "models/price_segments"),
        lambda path: pricing.cross_validate_grid(sales, pricing.SEGMENT, path=path), pricing.SEGMENT,
    )
    accuracies = pricing.grid_metrics(result).withColumnRenamed("avg_rmse", "accuracy")
    write_table(accuracies, output_path(spark, "price_segment_grid"))
    return pricing.predicted_segments(pricing.held_out_estimates(spark, held_out, result.best))


def score_lot_listings(spark, data_dir):
    """Listed vehicles priced by the tuned model, stored as a table."""
    model = _tuned_forest(spark, data_dir).model
    scored = listings.score_listings(model, listings_table(spark, data_dir))
    return write_table(scored, output_path(spark, "scored_listings"))


def price_residual_outliers(spark, data_dir):
    """The hundred training sales furthest from the tuned model's prediction."""
    model = _tuned_forest(spark, data_dir).model
    return analytics.price_residual_outliers(model, sales_table(spark, data_dir))


def listing_estimate_backtest(spark, data_dir):
    """Estimates of listed lots that sold beside their prices; the RMSEs are stored as a table."""
    base, model = output_path(spark, "estimate_backtest"), _tuned_forest(spark, data_dir).model
    backtest = listings.listing_estimate_backtest(model, listings_table(spark, data_dir), outcomes_table(spark, data_dir))
    stored = write_table(backtest, f"{base}/lots")
    write_table(listings.estimate_errors(stored), f"{base}/errors")
    return stored


def listing_estimate_vs_comparables(spark, data_dir):
    model = _tuned_forest(spark, data_dir).model
    return listings.listing_estimate_vs_comparables(model, listings_table(spark, data_dir), sales_table(spark, data_dir))


# ---------------------------------------------------------------- sketch-based reports


def approx_price_ratio_quartiles(spark, data_dir):
    return approximate.approx_price_ratio_quartiles(sales_table(spark, data_dir))


def approx_seller_margin_by_body(spark, data_dir):
    return approximate.approx_seller_margin_by_body(sales_table(spark, data_dir))


def approx_distinct_vins_by_make(spark, data_dir):
    return approximate.approx_distinct_vins_by_make(sales_table(spark, data_dir))


def approx_median_price_by_make_year(spark, data_dir):
    return approximate.approx_median_price_by_make_year(sales_table(spark, data_dir))


def approx_seller_ratio_quartiles(spark, data_dir):
    return approximate.approx_seller_ratio_quartiles(sales_table(spark, data_dir))


def approx_top_sellers(spark, data_dir):
    return approximate.approx_top_sellers(sales_table(spark, data_dir))


# ---------------------------------------------------------------- whole runs


def adhoc_sql_over_sales(spark, data_dir, view: str = SALES_VIEW):
    """Register the prepared sales snapshot as the temporary view ``view`` and return it.

    Analysts then run their own SQL, e.g. ``spark.sql("SELECT make, count(*) FROM car_prices
    GROUP BY make")``; Catalyst plans it over the same Parquet scan, with pushdown and pruning.
    """
    prepare.register_prepared_view(sales_table(spark, data_dir), view)
    return spark.table(view)


def all_sales_reports(spark, data_dir):
    """Read the snapshot, prepare sale dates once, store it, and write the ten reports from it.

    Returns one row per report: its name, row count and stored location.
    """
    base = output_path(spark, "sales_reports")
    prepared = write_table(
        prepare.prepare_sales(sales_table(spark, data_dir)), f"{base}/prepared",
        partition_by=["sale_year"],
    )
    return reports.write_report_set(spark, prepared, base)


def daily_sales_refresh(spark, data_dir):
    """Nightly chain: ingest the day's result files, merge them into the stored sales table,
    re-prepare sale dates and rewrite the ten reports over the merged table.

    Returns one row per refreshed report, as ``all_sales_reports`` does.
    """
    base = output_path(spark, "daily_refresh")
    merged = _merged_sales(spark, data_dir, base)
    prepared = write_table(
        prepare.prepare_sales(merged), f"{base}/prepared", partition_by=["sale_year"]
    )
    return reports.write_report_set(spark, prepared, base)
