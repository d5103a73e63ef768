"""Streams that stop in the middle of a batch and go on, and files that arrive in any order.

All sales, lots and offers here are made up for the tests.
"""

import tempfile
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from gavel.schema import FEED_LINE_SCHEMA, LISTING_COLUMNS, LISTING_SCHEMA, OUTCOME_SCHEMA
from gavel.streaming.feed_stream import DailyStateSink, FeedStream, LatestSalesSink
from gavel.streaming.lot_status import LotStatusStream


def arrive(df, path):
    df.coalesce(1).write.mode("append").parquet(path)


def sale_line(vin, price):
    return f"2012,Kia,Optima,LX,Sedan,automatic,{vin},ca,3.5,100,red,black,a dealer,11000,{price},Tue Jan 05 2016 12:30:00 GMT-0800 (PST)"


def test_a_batch_that_breaks_off_is_repeated_whole(spark):
    root = tempfile.mkdtemp(prefix="gavel-stream-")
    files = [[("a", 1), ("b", 2), ("c", 3)], [("a", 10), ("d", 4), ("broken", "x")], [("b", 20), ("e", 5)]]
    for i, sales in enumerate(files):
        lines = [(f"site/file{i}", n + 1, sale_line(*s), datetime(2016, 1, 6, i)) for n, s in enumerate(sales)]
        arrive(spark.createDataFrame(lines, FEED_LINE_SCHEMA), f"{root}/landing")

    latest = LatestSalesSink(spark, f"{root}/tables")
    daily, stops = DailyStateSink(latest), [1]

    def stop_once(batch):
        if batch.batch_id in stops:
            stops.remove(batch.batch_id)
            raise RuntimeError("stopped on purpose")

    stream = FeedStream(f"{root}/landing", f"{root}/checkpoint", [latest, stop_once, daily], files_per_batch=1)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        stream.run_available(spark)
    stream.run_available(spark)
    stream.run_available(spark)  # nothing new
    assert not stops
    assert sorted((r.vin, r.sellingprice) for r in latest.read().collect()) == [("a", 10), ("b", 20), ("c", 3), ("d", 4), ("e", 5)]
    assert [tuple(r) for r in daily.read().collect()] == [(date(2016, 1, 5), "ca", 5, 5, 42)]
    assert latest.read_quarantine().count() == 1


@pytest.mark.parametrize("offers_first", [False, True])
def test_lot_status_does_not_depend_on_arrival(spark, offers_first):
    root, day = tempfile.mkdtemp(prefix="gavel-stream-"), lambda d: datetime(2016, 2, d)
    listing = lambda lot: tuple({"lot_id": lot, "listed_at": day(1), "seller": f"dealer {lot}"}.get(c) for c in LISTING_COLUMNS)
    listings = [[listing(1), listing(2), listing(2)], [listing(3), listing(1)]]
    # offer, lot, time, outcome, bid, price; lot 9 is never listed
    outcomes = [
        [(11, 1, day(5), "no-sale", 5, None), (12, 1, day(9), "SOLD", 7, 7), (12, 1, day(9), "SOLD", 7, 7), (91, 9, day(2), "sold", 1, 1)],
        [(13, 1, day(2), "withdrawn", None, None), (12, 1, day(9), "SOLD", 7, 7), (31, 3, day(4), "sold", 3, 3), (32, 3, day(4), "no-sale", 2, None)],
    ]
    stream = LotStatusStream(spark, f"{root}/listings", f"{root}/outcomes", f"{root}/status", buckets=3)
    for i in (0, 1):
        arrive(spark.createDataFrame(listings[1 - i if offers_first else i], LISTING_SCHEMA), f"{root}/listings")
        arrive(spark.createDataFrame(outcomes[i], OUTCOME_SCHEMA), f"{root}/outcomes")
        stream.run_available()
    assert sorted(tuple(r) for r in stream.read().collect()) == [
        (1, "dealer 1", day(1), 3, day(9), "sold", 7),
        (2, "dealer 2", day(1), 0, None, None, None),
        (3, "dealer 3", day(1), 2, day(4), "no-sale", None),
    ]


def test_a_batch_writes_few_files_for_each_part(spark):
    root, day = tempfile.mkdtemp(prefix="gavel-stream-"), datetime(2016, 2, 1)
    lots = [tuple({"lot_id": lot, "listed_at": day, "seller": "a dealer"}.get(c) for c in LISTING_COLUMNS) for lot in range(500)]
    arrive(spark.createDataFrame(lots, LISTING_SCHEMA), f"{root}/listings")
    arrive(spark.createDataFrame([(1, 1, day, "sold", 1, 1)], OUTCOME_SCHEMA), f"{root}/outcomes")
    stream = LotStatusStream(spark, f"{root}/listings", f"{root}/outcomes", f"{root}/status", buckets=3)
    stream.run_available()
    assert stream.read().count() == 500
    assert len(stream.read().inputFiles()) == 3
