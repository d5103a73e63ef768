"""CSV round trips, merges of a feed into the stored sales table, and one spelling for each name."""

import tempfile
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from gavel.plans import analytics, feed
from gavel.schema import SALES_COLUMNS, SALES_SCHEMA
from gavel.sources.sales_csv import _files_by_header, read_sales_csv, write_sales_csv
from gavel.sources.storage import PartedTable, source_stamp
from tests.helpers import assert_same_rows


def sale(**values):
    return tuple({"year": 2012, "seller": "a dealer", "state": "ca", **values}.get(c) for c in SALES_COLUMNS)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def new_path():
    return tempfile.mkdtemp(prefix="gavel-stored-") + "/a table"


# Texts made up for the test, each hard on a CSV file in another way.
HARD_TEXTS = ["", " ", " both ends ", 'a "quoted" word', '"', '""', "a,b", "back\\slash", '\\"', "two\nlines", "a\r\nb", "a\rb", "\r", "—", "null", "\\N", "#", " ", None]


def test_csv_round_trip_keeps_every_value(spark):
    rows = [sale(make=t, saledate=t, seller=t, condition=0.1 + i, mmr=-(2**31)) for i, t in enumerate(HARD_TEXTS)] + [(None,) * 16, sale(), sale()]
    path = new_path()
    write_sales_csv(spark.createDataFrame(rows, SALES_SCHEMA), path)
    assert_same_rows(rows_of(read_sales_csv(spark, path)), rows)


def test_csv_columns_go_by_name(spark):
    rows, path, short = [sale(make="Kia", mmr=5), sale(model=",")], new_path(), new_path()
    df = spark.createDataFrame(rows, SALES_SCHEMA)
    write_sales_csv(df.select(*reversed(SALES_COLUMNS)), path)
    assert_same_rows(rows_of(read_sales_csv(spark, path)), rows)
    # Files of one folder may differ in their headers.
    df.select(F.lit("x").alias("note"), *SALES_COLUMNS).write.mode("append").csv(path, header=True)
    assert_same_rows(rows_of(read_sales_csv(spark, path)), rows * 2)
    write_sales_csv(df.drop("mmr"), short)
    with pytest.raises(ValueError, match="mmr"):
        read_sales_csv(spark, short)


def test_csv_headers_are_found_without_a_job(spark):
    path, df = new_path(), spark.createDataFrame([sale(make="Kia", mmr=5), sale(model="one\nline")], SALES_SCHEMA)
    write_sales_csv(df.repartition(2), path)
    df.select(*reversed(SALES_COLUMNS)).write.mode("append").csv(path, header=True, compression="gzip", escape='"')
    open(f"{path}/empty.csv", "w").close()
    spark.sparkContext.setJobGroup("headers", "the first lines of CSV files")
    groups = _files_by_header(spark, path)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(groups) == 2 and not any("empty" in f for g in groups for f in g)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("headers")) == 0
    assert_same_rows(rows_of(read_sales_csv(spark, path)), rows_of(df) * 2)


def feed_rows(spark, rows):
    schema = "feed_file string, line_no long, received_at timestamp_ntz, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SALES_SCHEMA)
    return spark.createDataFrame([("f", n, datetime(2016, 1, day), *r) for n, day, r in rows], schema)


def test_merging_a_feed_twice_changes_nothing(spark):
    old, repeated, unkeyed = sale(vin="1", saledate="d", mmr=1), sale(vin="2", saledate="d"), sale(mmr=7)
    snapshot = spark.createDataFrame([old, old, repeated, repeated, unkeyed, unkeyed], SALES_SCHEMA)
    first, last, no_key = sale(vin="1", saledate="d", mmr=2), sale(vin="1", saledate="d", mmr=3), sale(vin="1", mmr=4)
    valid = feed_rows(spark, [(1, 2, last), (2, 1, first), (3, 1, no_key), (4, 1, no_key)])
    table = PartedTable(spark, new_path())
    expected = [last, repeated, repeated, unkeyed, unkeyed, no_key, no_key]
    for _ in range(2):
        assert_same_rows(rows_of(feed.upsert_stored_sales(table, snapshot, valid, bucket_rows=2)), expected)
    # An older version that arrives later in another feed loses.
    assert_same_rows(rows_of(feed.upsert_stored_sales(table, snapshot, feed_rows(spark, [(2, 1, first)]))), expected)


def test_a_merge_reads_the_snapshot_once(spark):
    keyless = [sale(vin="1"), sale(saledate="d"), sale()]
    path = new_path()
    spark.createDataFrame([*keyless, *keyless, sale(vin="1", saledate="d"), sale(vin="2", saledate="d")], SALES_SCHEMA).write.parquet(path)
    snapshot = spark.read.schema(SALES_SCHEMA).parquet(path)
    won = sale(vin="1", saledate="d", mmr=2)
    merged = feed.merge_feed_sales(feed.with_provenance(snapshot), feed.feed_provenance(feed_rows(spark, [(1, 1, won)])))
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
    assert_same_rows(rows_of(merged.select(*SALES_COLUMNS)), [*keyless, *keyless, won, sale(vin="2", saledate="d")])
    assert source_stamp(snapshot, return_rows=True) == (source_stamp(snapshot), 8)
    assert source_stamp(snapshot.limit(0), return_rows=True) == ("0-0000000000000000", 0)


def test_the_first_merge_stores_the_snapshot_once(spark):
    snapshot = spark.createDataFrame([sale(vin=str(i), saledate="d", mmr=i) for i in range(20)], SALES_SCHEMA)
    table = PartedTable(spark, new_path())
    merged = feed.upsert_stored_sales(table, snapshot, feed_rows(spark, [(1, 1, sale(vin="7", saledate="d", mmr=-1))]), bucket_rows=5)
    assert sorted(r.mmr for r in merged.collect()) == sorted([*range(7), -1, *range(8, 20)])
    assert (table.version(), table.parts()) == (0, ["0", "1", "2", "3"])


def test_a_small_feed_rewrites_one_bucket(spark):
    snapshot = spark.createDataFrame([sale(vin=str(i), saledate="d", mmr=i) for i in range(100)], SALES_SCHEMA)
    table = PartedTable(spark, new_path())
    feed.upsert_stored_sales(table, snapshot, feed_rows(spark, []), bucket_rows=10)
    before = set(table.read(feed.with_provenance(snapshot).schema).inputFiles())
    merged = feed.upsert_stored_sales(table, snapshot, feed_rows(spark, [(1, 1, sale(vin="7", saledate="d", mmr=-1))]))
    assert len(before) == len(table.parts()) == 10
    assert len(before & set(merged.inputFiles())) == 9
    assert sorted(r.mmr for r in merged.collect()) == sorted([*range(7), -1, *range(8, 100)])


def test_a_broken_write_leaves_the_last_content(spark):
    table, schema = PartedTable(spark, new_path()), spark.range(0).schema
    rows = lambda n, *more: spark.range(n).selectExpr("*", *more, "string(id % 2) part")
    assert table.version() is None and table.read(schema).count() == 0
    table.replace(rows(6), "01")
    with pytest.raises(Exception, match="broken on purpose"):
        table.replace(rows(9).selectExpr("if(id = 8, raise_error('broken on purpose'), id) id", "part"), "01")
    assert table.read(schema).count() == 6
    table.replace(rows(0), "1")
    assert sorted(r.id for r in table.read(schema).collect()) == [0, 2, 4]
    assert (table.version(), table.parts(), table.last_changed()) == (1, ["0", "1"], ["1"])


def test_parts_may_have_spaces_in_their_names(spark):
    table, schema = PartedTable(spark, new_path()), spark.range(0).schema
    table.replace(spark.range(4).selectExpr("*", "if(id = 3, 'day é', 'a b') part"), ["a b", "day é", "none"])
    assert sorted(r.id for r in table.read(schema, ["a b"]).collect()) == [0, 1, 2]
    assert (table.read(schema).count(), table.read(schema, ["none"]).count()) == (4, 0)


def test_of_two_changes_to_the_same_content_one_fails(spark):
    table = PartedTable(spark, new_path())
    rows = spark.range(3).selectExpr("*", "'a' part")
    table.replace(rows, "a", version=4)
    with pytest.raises(AnalysisException):
        table.replace(rows, "a", version=4)
    assert table.read(spark.range(0).schema).count() == 3


def test_names_get_their_usual_spelling(spark):
    makes = ["Ardent", "Ardent", "ARDENT ", " ardent", "Ar dent", "kia", "KIA", "", " ", None]
    expected = ["Ardent"] * 4 + ["Ar dent", "KIA", "KIA", "", "", None]
    sales = spark.createDataFrame([sale(make=m) for m in makes], SALES_SCHEMA)
    result = analytics.standardize_names(sales, analytics.name_spellings(sales))
    assert_same_rows(rows_of(result), [sale(make=m) for m in expected])
    assert analytics.name_spellings(result).count() == 0
