"""Readers for the sales snapshot, the raw feed lines, the listings export and auction outcomes.

All readers apply a declared schema. Parquet is the normal storage; ``sales_csv`` reads CSV exports
of the sales snapshot.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gavel.schema import FEED_LINE_SCHEMA, LISTING_SCHEMA, OUTCOME_SCHEMA, SALES_SCHEMA

SALES_TABLE = "auction_sales"
FEED_TABLE = "sale_feed_lines"
LISTINGS_TABLE = "lot_listings"
OUTCOMES_TABLE = "lot_outcomes"


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def stream_pattern(data_dir: str, name: str) -> str:
    """The same location for a stream, which takes a single file only as a pattern."""
    return f"{table_path(data_dir, name)}*"


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    """The sales snapshot."""
    return spark.read.schema(SALES_SCHEMA).parquet(path)


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw result-file lines: feed_file, line_no, line, received_at."""
    return spark.read.schema(FEED_LINE_SCHEMA).parquet(path)


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    """Vehicles listed for coming auctions."""
    return spark.read.schema(LISTING_SCHEMA).parquet(path)


def sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_sales(spark, table_path(data_dir, SALES_TABLE))


def feed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_lines(spark, table_path(data_dir, FEED_TABLE))


def listings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_listings(spark, table_path(data_dir, LISTINGS_TABLE))


def outcomes_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Auction offers of listed lots and how each ended."""
    return spark.read.schema(OUTCOME_SCHEMA).parquet(table_path(data_dir, OUTCOMES_TABLE))
