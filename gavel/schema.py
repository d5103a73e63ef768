"""Declared schemas of the vehicle-sales tables.

Every reader in the package applies one of these schemas instead of inferring types, so a
malformed file fails or yields NULLs instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen columns of a sales row, in file order.
SALES_COLUMNS = [
    "year", "make", "model", "trim", "body", "transmission", "vin", "state",
    "condition", "odometer", "color", "interior", "seller", "mmr", "sellingprice", "saledate",
]

_SALES_TYPES = {
    "year": T.IntegerType(),
    "make": T.StringType(),
    "model": T.StringType(),
    "trim": T.StringType(),
    "body": T.StringType(),
    "transmission": T.StringType(),
    "vin": T.StringType(),
    "state": T.StringType(),
    "condition": T.DoubleType(),
    "odometer": T.IntegerType(),
    "color": T.StringType(),
    "interior": T.StringType(),
    "seller": T.StringType(),
    "mmr": T.IntegerType(),
    "sellingprice": T.IntegerType(),
    "saledate": T.StringType(),
}

SALES_SCHEMA = T.StructType([T.StructField(c, _SALES_TYPES[c], True) for c in SALES_COLUMNS])

# Integer-valued sales fields; a feed line must carry whole numbers (or nothing) in them.
INTEGER_FIELDS = ["year", "odometer", "mmr", "sellingprice"]
# Decimal-valued sales fields.
DECIMAL_FIELDS = ["condition"]

FEED_LINE_SCHEMA = T.StructType([
    T.StructField("feed_file", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
    T.StructField("received_at", T.TimestampNTZType(), True),
])

FEED_KEY_COLUMNS = ["feed_file", "line_no", "received_at"]

# A listing row has no price and no sale date; it adds a lot number and a listing time.
LISTING_COLUMNS = ["lot_id", "listed_at"] + [
    c for c in SALES_COLUMNS if c not in ("sellingprice", "saledate")
]

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("lot_id", T.LongType(), True),
        T.StructField("listed_at", T.TimestampNTZType(), True),
    ]
    + [T.StructField(c, _SALES_TYPES[c], True) for c in LISTING_COLUMNS[2:]]
)

# One row for each time that a listed lot was offered at auction.
OUTCOME_SCHEMA = T.StructType([
    T.StructField("offer_id", T.LongType(), True),
    T.StructField("lot_id", T.LongType(), True),
    T.StructField("offered_at", T.TimestampNTZType(), True),
    T.StructField("outcome", T.StringType(), True),
    T.StructField("high_bid", T.IntegerType(), True),
    T.StructField("sellingprice", T.IntegerType(), True),
])
