"""The auction status of every listed lot, kept up to date from two streams.

Listings and auction offers arrive as files in any order. Both streams feed one aggregation by lot,
whose state Spark keeps in the query's checkpoint: the lot's listing, the numbers of its offers and
its last offer. Each batch hands on the lots that it changed, whole, and they replace their earlier
rows in a table that lies in buckets by lot number.

An offer counts however late it comes, and before its listing too, so a lot's state is never dropped.
A repeated batch changes nothing, as the table knows which batches it has taken.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from gavel.schema import LISTING_SCHEMA, OUTCOME_SCHEMA
from gavel.sources.storage import PART, PartedTable

STATUS_SCHEMA = "lot_id long, seller string, listed_at timestamp_ntz, offers long, last_offered_at timestamp_ntz, last_outcome string, sold_price int"


def lot_status(listings: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per lot with what is known of it; a lot that isn't listed has no listed_at.

    Rows that share a lot number among the listings, or an offer number, are copies. The last offer
    is that with the latest time, then with the greatest number.
    """
    offer = F.struct("offered_at", "offer_id", F.lower("outcome").alias("outcome"), "sellingprice")
    listed = listings.select("lot_id", F.struct("listed_at", "seller").alias("listing"))
    offered = outcomes.select("lot_id", "offer_id", offer.alias("offer"))
    last = F.col("last")
    return (
        listed.unionByName(offered, allowMissingColumns=True)
        .groupBy("lot_id")
        .agg(F.max("listing").alias("listing"), F.collect_set("offer_id").alias("numbers"), F.max("offer").alias("last"))
        .select(
            "lot_id",
            "listing.seller",
            "listing.listed_at",
            F.size("numbers").cast("long").alias("offers"),
            last["offered_at"].alias("last_offered_at"),
            last["outcome"].alias("last_outcome"),
            F.when(last["outcome"] == "sold", last["sellingprice"]).alias("sold_price"),
        )
    )


@dataclass
class LotStatusStream:
    """A streaming query over listings and offers.

    ``listings``, ``outcomes``  folders, or patterns, where Parquet files of the two tables arrive
    ``root``                    folder of the query's checkpoint and of the status table
    ``buckets``                 parts of the status table; fixed once it has content
    ``files_per_batch``         most files that a batch reads of each stream
    """

    spark: SparkSession
    listings: str
    outcomes: str
    root: str
    buckets: int = 64
    files_per_batch: int = 64

    @property
    def table(self) -> PartedTable:
        return PartedTable(self.spark, os.path.join(self.root, "lot_status"))

    def _source(self, path: str, schema: StructType) -> DataFrame:
        # A file counts however much older it is than the newest.
        options = {"maxFilesPerTrigger": self.files_per_batch, "maxFileAge": "36500d"}
        return self.spark.readStream.schema(schema).options(**options).parquet(path)

    def _store(self, changed: DataFrame, batch_id: int) -> None:
        last = self.table.version()
        if last is not None and last >= batch_id:
            return
        bucket = F.pmod(F.xxhash64("lot_id"), F.lit(self.buckets)).cast("string")
        changed = changed.where("listed_at is not null").persist()
        try:
            touched = [r[0] for r in changed.select(bucket).distinct().collect()]
            lots = changed
            if last is not None:
                # A join with the changed lots would work out the whole batch again, as it doesn't find them in the cache.
                row, before = F.struct(*changed.columns), self.table.read(STATUS_SCHEMA, touched)
                both = changed.select("lot_id", row.alias("row"), F.lit(1).alias("turn")).union(before.select("lot_id", row, F.lit(0)))
                lots = both.groupBy("lot_id").agg(F.max_by("row", "turn").alias("row")).select("row.*")
            self.table.replace(lots.withColumn(PART, bucket), touched, batch_id)
        finally:
            changed.unpersist()

    def run_available(self) -> None:
        """Process every file that has arrived, in batches, then stop."""
        status = lot_status(self._source(self.listings, LISTING_SCHEMA), self._source(self.outcomes, OUTCOME_SCHEMA))
        query = (
            status.writeStream.outputMode("update")
            .foreachBatch(self._store)
            .option("checkpointLocation", os.path.join(self.root, "checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def read(self) -> DataFrame:
        return self.table.read(STATUS_SCHEMA)
