"""Ingest of daily auction result files and their merge into the sales snapshot.

Lines are classified once (``classify_lines``); valid lines become typed sales rows, rejected
lines go to quarantine with a reason, and the per-file report counts every kind. A sale is
identified by (vin, saledate); when the feed re-sends it, the version received last wins
(ties: greater file name, then greater line number).
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gavel.functions.feedline import (
    BLANK, HEADER, REJECTED, VALID, classify_frame, sale_time_ntz, typed_fields,
)
from gavel.schema import FEED_KEY_COLUMNS, SALES_COLUMNS
from gavel.sources.storage import PART, PartedTable, write_table

LATE_AFTER_HOURS = 72  # a sale dated more than this before its file arrived is late
SALE_KEY = ["vin", "saledate"]
# Sales in a bucket of the stored table, about: one file of moderate size.
BUCKET_ROWS = 2_000_000
# Provenance columns kept beside merged feed rows in the stored sales table.
PROVENANCE = ["_feed_file", "_line_no", "_received_at"]


def classify_lines(feed: DataFrame) -> DataFrame:
    """Raw lines with ``kind``, ``reason`` and the field array of valid lines."""
    return classify_frame(feed.select(*FEED_KEY_COLUMNS, "line"), "line")


def valid_sales(classified: DataFrame) -> DataFrame:
    """Typed sales rows of the valid lines: feed_file, line_no, received_at, 16 columns."""
    return classified.where(F.col("kind") == VALID).select(
        *FEED_KEY_COLUMNS, *typed_fields(F.col("fields"))
    )


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines with the raw text and the reason."""
    return classified.where(F.col("kind") == REJECTED).select(
        *FEED_KEY_COLUMNS, "line", "reason"
    )


def ingest_feed(feed: DataFrame) -> DataFrame:
    return valid_sales(classify_lines(feed))


def is_late(sale_time: Column, received_at: Column, hours: int = LATE_AFTER_HOURS) -> Column:
    """True when the sale time is more than ``hours`` before arrival."""
    return sale_time < received_at - F.make_dt_interval(F.lit(0), F.lit(hours))


def feed_file_summary(feed: DataFrame) -> DataFrame:
    """Per result file: lines, headers, blanks, valid, rejected and late valid lines."""
    classified = classify_lines(feed)
    sale_time = sale_time_ntz(F.get(F.col("fields"), SALES_COLUMNS.index("saledate")))
    kind = F.col("kind")
    return (
        classified.groupBy("feed_file")
        .agg(
            F.max("received_at").alias("received_at"),
            F.count(F.lit(1)).alias("lines"),
            F.count_if(kind == HEADER).alias("headers"),
            F.count_if(kind == BLANK).alias("blanks"),
            F.count_if(kind == VALID).alias("valid"),
            F.count_if((kind == VALID) & is_late(sale_time, F.col("received_at"))).alias("late"),
        )
        .withColumn("rejected", F.col("lines") - F.col("headers") - F.col("blanks") - F.col("valid"))
        .select("feed_file", "received_at", "lines", "headers", "blanks", "valid", "rejected", "late")
    )


def _arrival_order() -> list[Column]:
    return [F.col("received_at"), F.col("feed_file"), F.col("line_no")]


def feed_corrections_log(feed: DataFrame) -> DataFrame:
    """Sales re-sent with different figures: first and last version of each corrected sale.

    Versions are counted in two aggregation steps, first per (key, version) and then per key,
    so a key with many versions is combined map-side instead of landing whole in one task.
    """
    rows = ingest_feed(feed).where(F.col("vin").isNotNull() & F.col("saledate").isNotNull())
    tagged = F.struct(*_arrival_order(), F.col("sellingprice"), F.col("mmr"))
    per_version = rows.groupBy(*SALE_KEY, F.struct(*SALES_COLUMNS).alias("_v")).agg(
        F.min(tagged).alias("_first"), F.max(tagged).alias("_last")
    )
    per_key = (
        per_version.groupBy(*SALE_KEY)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("_first").alias("_first"),
            F.max("_last").alias("_last"),
        )
        .where(F.col("versions") >= 2)
    )
    return per_key.select(
        "vin", "saledate", "versions",
        F.col("_first.sellingprice").alias("first_price"),
        F.col("_last.sellingprice").alias("last_price"),
        F.col("_first.mmr").alias("first_mmr"),
        F.col("_last.mmr").alias("last_mmr"),
        F.col("_first.received_at").alias("first_received"),
        F.col("_last.received_at").alias("last_received"),
    )


def with_provenance(snapshot: DataFrame) -> DataFrame:
    """Sales snapshot rows with empty provenance, ready to be stored for merging."""
    return snapshot.select(
        *SALES_COLUMNS,
        F.lit(None).cast("string").alias("_feed_file"),
        F.lit(None).cast("long").alias("_line_no"),
        F.lit(None).cast("timestamp_ntz").alias("_received_at"),
    )


def feed_provenance(valid: DataFrame) -> DataFrame:
    """Valid feed rows with their provenance, as the stored table keeps them."""
    return valid.select(
        *SALES_COLUMNS,
        F.col("feed_file").alias("_feed_file"),
        F.col("line_no").alias("_line_no"),
        F.col("received_at").alias("_received_at"),
    )


def merge_feed_sales(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert feed rows into a stored sales table; both have the sixteen columns plus provenance.

    Feed rows and earlier-merged rows compete per (vin, saledate); the version received last
    wins and replaces every stored row with that key. Rows with a NULL vin or saledate are
    matched by their feed line instead, so merging the same feed twice changes nothing.
    Snapshot rows without provenance lose only to a feed row with their key. They are read once: those
    without a key go through the join too, which finds no match for them.
    """
    has_key = F.col("vin").isNotNull() & F.col("saledate").isNotNull()
    merged_before = stored.where(F.col("_received_at").isNotNull() & has_key)
    candidates = incoming.where(has_key).unionByName(merged_before)
    order = [F.col("_received_at"), F.col("_feed_file"), F.col("_line_no")]
    winners = (
        candidates.groupBy(*SALE_KEY)
        .agg(F.max(F.struct(*order, *[F.col(c) for c in SALES_COLUMNS])).alias("_w"))
        .select(*[F.col(f"_w.{c}").alias(c) for c in SALES_COLUMNS + PROVENANCE])
    )
    unkeyed_in = incoming.where(~has_key)
    # Without a saledate nothing matches, whatever stands for the vin: a hash keeps such rows from meeting in one task.
    vin = F.when(F.col("saledate").isNull(), F.xxhash64(*SALES_COLUMNS).cast("string")).otherwise(F.col("vin"))
    won = winners.select(F.col("vin").alias("_vin"), F.col("saledate").alias("_saledate"))
    snapshot = stored.where(F.col("_received_at").isNull())
    kept = snapshot.join(won, (vin == F.col("_vin")) & (F.col("saledate") == F.col("_saledate")), "left_anti")
    kept_unkeyed = stored.where(F.col("_received_at").isNotNull() & ~has_key).join(
        unkeyed_in.select("_feed_file", "_line_no"), ["_feed_file", "_line_no"], "left_anti"
    )
    parts = [kept_unkeyed, winners, unkeyed_in]
    return reduce(DataFrame.unionByName, [p.select(*SALES_COLUMNS, *PROVENANCE) for p in parts], kept.select(*SALES_COLUMNS, *PROVENANCE))


def store_feed_ingest(feed: DataFrame, valid_path: str, quarantine_path: str):
    """Classify the lines once and store valid rows and quarantined lines as two tables.

    The classified lines are persisted so the two writes share one parse; lost cached blocks
    are recomputed from the feed. Returns the two stored tables.
    """
    classified = classify_lines(feed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        valid = write_table(valid_sales(classified), valid_path)
        rejected = write_table(quarantined_lines(classified), quarantine_path)
    finally:
        classified.unpersist()
    return valid, rejected


def key_bucket(buckets: int) -> Column:
    """The bucket of a stored sale: by its key, else by its feed line, else by all its values."""
    has_key = F.col("vin").isNotNull() & F.col("saledate").isNotNull()
    number = F.when(has_key, F.xxhash64(*SALE_KEY)).when(F.col("_received_at").isNotNull(), F.xxhash64("_feed_file", "_line_no")).otherwise(F.xxhash64(*SALES_COLUMNS))
    return F.pmod(number, F.lit(buckets)).cast("string")


def upsert_stored_sales(
    table: PartedTable, snapshot: DataFrame, valid: DataFrame, bucket_rows: int = BUCKET_ROWS, snapshot_rows: int | None = None
) -> DataFrame:
    """Merge valid feed rows into the stored sales table and return its sixteen columns.

    The table lies in buckets by key, and only those that a feed row falls into are rewritten. A
    table without any content yet starts from the rows of ``snapshot``, with so many buckets that
    each has about ``bucket_rows``; they are counted unless ``snapshot_rows`` says how many there are.
    Merging the same feed again changes nothing, and a merge that breaks off leaves the table as it was.
    """
    first, incoming = with_provenance(snapshot), feed_provenance(valid)
    if table.version() is None:
        # The snapshot is merged on its way into the table, not stored first and rewritten then.
        buckets = -(-(first.count() if snapshot_rows is None else snapshot_rows) // bucket_rows) or 1
        stored, touched = first, [str(b) for b in range(buckets)]
    else:
        buckets = len(table.parts())
        touched = [r[0] for r in incoming.select(key_bucket(buckets)).distinct().collect()]
        stored = table.read(first.schema, touched)
    if touched:
        table.replace(merge_feed_sales(stored, incoming).withColumn(PART, key_bucket(buckets)), touched)
    return table.read(first.schema).select(*SALES_COLUMNS)
