"""Continuous ingest of auction result files with Structured Streaming.

Result files land in a folder as Parquet files of raw lines (``feed_file``, ``line_no``,
``line``, ``received_at``), oldest arrival first. One streaming query reads the folder and, per
micro-batch, runs the sinks it was given inside ``foreachBatch``:

``LatestSalesSink``
    Valid lines, upserted by (vin, saledate) so the version received last wins, into a table in
    parts by sale day; rejected lines go to a quarantine table.
``DailyStateSink`` / ``MakePriceSink``
    Roll-ups of the latest-sales table, recomputed for the sale days the batch touched. A
    corrected sale therefore replaces its earlier version in the totals.
``LateAuditSink``
    Per result file, the valid lines dated more than 72 hours before the file arrived.
``BelowMarketAlertSink``
    An append-only alert per new sale version sold more than 5000 USD below market value.

Exactly-once: the stream's checkpoint records which files each batch read, and a restarted
query re-runs an unfinished batch with the same files and batch id. The tables in parts take each
batch in one step under its id, and a batch that they have already taken changes nothing. So a batch
that breaks off anywhere is repeated without losing or doubling a sale. Tables that only grow are
partitioned by ``batch_id``, and a repeated batch writes its own partition again.

Scale: an upsert rewrites only the sale days a batch touches. Daily result files carry mostly the
day's sales plus some late ones, so a batch rewrites a few dozen days, not
the table. The list of touched days is bounded by the calendar, which is why it may be collected.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gavel.functions.dates import parse_sale_timestamp
from gavel.functions.feedline import sale_time_ntz
from gavel.plans.feed import SALE_KEY, classify_lines, is_late, quarantined_lines, valid_sales
from gavel.plans.reports import BELOW_MARKET_GAP
from gavel.schema import FEED_KEY_COLUMNS, FEED_LINE_SCHEMA, SALES_COLUMNS, SALES_SCHEMA
from gavel.sources.storage import PART, PartedTable

DAY = "sale_day"  # calendar day of the parsed sale time, NULL if unparsed
BATCH = "batch_id"  # partition column of tables written once per micro-batch

LATEST_COLUMNS = FEED_KEY_COLUMNS + SALES_COLUMNS
LATEST_SCHEMA = T.StructType(
    [f for f in FEED_LINE_SCHEMA.fields if f.name in FEED_KEY_COLUMNS]
    + list(SALES_SCHEMA.fields)
    + [T.StructField(DAY, T.DateType(), True)]
)


# ---------------------------------------------------------------- helpers


def _read_or_none(spark: SparkSession, path: str, schema: T.StructType | None = None):
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def _overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df``, leaving all others in place."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def sale_day(saledate="saledate") -> F.Column:
    return F.to_date(parse_sale_timestamp(saledate))


def day_part() -> F.Column:
    """The part of a row's sale day; sales without one share a part."""
    return F.coalesce(F.col(DAY).cast("string"), F.lit("none"))


@dataclass
class Batch:
    """One micro-batch: its id, its classified lines and the typed valid rows."""

    spark: SparkSession
    batch_id: int
    classified: DataFrame
    valid: DataFrame


# ---------------------------------------------------------------- sinks


@dataclass
class LatestSalesSink:
    """Latest version of every sale, upserted by (vin, saledate); quarantine beside it.

    Within the touched days, stored rows and the batch's valid rows compete per non-NULL
    (vin, saledate): the greatest (received_at, feed_file, line_no) wins. Rows with a NULL vin or
    saledate are kept once per feed line.
    """

    spark: SparkSession
    root: str

    @property
    def table(self) -> PartedTable:
        return PartedTable(self.spark, os.path.join(self.root, "latest_sales"))

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")

    def __call__(self, batch: Batch) -> None:
        rejected = quarantined_lines(batch.classified).withColumn(BATCH, F.lit(batch.batch_id))
        _overwrite_partitions(rejected, self.quarantine, [BATCH])
        if is_taken(self.table, batch):
            return
        incoming = batch.valid.withColumn(DAY, sale_day())
        days = [r[0] for r in incoming.select(day_part()).distinct().collect()]
        candidates = self.table.read(LATEST_SCHEMA, days).unionByName(incoming)
        has_key = F.col("vin").isNotNull() & F.col("saledate").isNotNull()
        ordered = ["received_at", "feed_file", "line_no"]
        rest = [c for c in LATEST_SCHEMA.fieldNames() if c not in ordered]
        winners = (
            candidates.where(has_key)
            .groupBy(*SALE_KEY)
            .agg(F.max(F.struct(*ordered, *rest)).alias("_w"))
            .select(*[F.col(f"_w.{c}").alias(c) for c in LATEST_SCHEMA.fieldNames()])
        )
        unkeyed = candidates.where(~has_key).dropDuplicates(["feed_file", "line_no"])
        merged = winners.unionByName(unkeyed).withColumn(PART, day_part())
        self.table.replace(merged, days, batch.batch_id)

    def read(self) -> DataFrame:
        return self.table.read(LATEST_SCHEMA).select(*LATEST_COLUMNS)

    def read_quarantine(self) -> DataFrame:
        return self.spark.read.parquet(self.quarantine).drop(BATCH)


def is_taken(table: PartedTable, batch: Batch) -> bool:
    """True if the table holds the batch: the query stopped after that, and runs the batch again."""
    last = table.version()
    return last is not None and last >= batch.batch_id


@dataclass
class DayRollupSink:
    """Sums over the latest sales, kept for each sale day and computed anew for the days that a batch touched."""

    latest: LatestSalesSink
    name: str
    keys: list[str]
    schema: str

    @property
    def table(self) -> PartedTable:
        return PartedTable(self.latest.spark, os.path.join(self.latest.root, self.name))

    def sums(self, rows: DataFrame) -> DataFrame:
        raise NotImplementedError

    def __call__(self, batch: Batch) -> None:
        if is_taken(self.table, batch):
            return
        days = self.latest.table.last_changed()
        rollup = self.sums(self.latest.table.read(LATEST_SCHEMA, days))
        self.table.replace(rollup.withColumn(PART, day_part()), days, batch.batch_id)

    def stored(self) -> DataFrame:
        return self.table.read(self.schema)


class DailyStateSink(DayRollupSink):
    """Sales count and price total per sale day and state over the latest sales.

    Sales whose time is more than 72 hours before their arrival are left out.
    """

    def __init__(self, latest: LatestSalesSink):
        super().__init__(latest, "daily_sales_by_state", [DAY, "state"], f"{DAY} date, state string, sales long, priced_sales long, total_price long")

    def sums(self, rows: DataFrame) -> DataFrame:
        on_time = rows.where(F.col(DAY).isNotNull() & ~is_late(sale_time_ntz(), F.col("received_at")))
        return on_time.groupBy(*self.keys).agg(*price_sums())

    def read(self) -> DataFrame:
        return self.stored().withColumnRenamed(DAY, "sale_date")


class MakePriceSink(DayRollupSink):
    """Running sales count and mean selling price per make over the latest sales."""

    def __init__(self, latest: LatestSalesSink):
        super().__init__(latest, "make_day_prices", [DAY, "make"], f"{DAY} date, make string, sales long, priced_sales long, total_price long")

    def sums(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*price_sums())

    def read(self) -> DataFrame:
        sums = [F.sum(c).alias(c) for c in ("sales", "priced_sales", "total_price")]
        avg = F.when(F.col("priced_sales") > 0, F.round(F.col("total_price").cast("double") / F.col("priced_sales"), 2))
        return self.stored().groupBy("make").agg(*sums).select("make", "sales", "priced_sales", avg.alias("avg_price"))


def price_sums() -> list[F.Column]:
    price = F.col("sellingprice").cast("long")
    return [F.count(F.lit(1)).alias("sales"), F.count(price).alias("priced_sales"), F.sum(price).alias("total_price")]


@dataclass
class LateAuditSink:
    """Per result file, the valid lines dated more than 72 hours before the file arrived.

    Each batch writes its per-file partial counts under its own ``batch_id`` partition; the
    audit sums the partials, so a file spread over several batches is still counted once.
    """

    spark: SparkSession
    root: str

    @property
    def table(self) -> str:
        return os.path.join(self.root, "late_sale_audit")

    def __call__(self, batch: Batch) -> None:
        sale_time = parse_sale_timestamp("saledate")
        late = batch.valid.where(is_late(sale_time_ntz(), F.col("received_at")))
        partials = late.groupBy("feed_file").agg(
            F.max("received_at").alias("received_at"),
            F.count(F.lit(1)).alias("late_lines"),
            F.min(sale_time).alias("oldest_sale"),
        )
        _overwrite_partitions(partials.withColumn(BATCH, F.lit(batch.batch_id)), self.table, [BATCH])

    def read(self) -> DataFrame:
        stored = _read_or_none(self.spark, self.table)
        if stored is None:
            return self.spark.createDataFrame(
                [], "feed_file string, received_at timestamp_ntz, late_lines bigint, "
                "oldest_sale timestamp"
            )
        return stored.groupBy("feed_file").agg(
            F.max("received_at").alias("received_at"),
            F.sum("late_lines").alias("late_lines"),
            F.min("oldest_sale").alias("oldest_sale"),
        )


ALERT_KEY = ["vin", "saledate", "mmr", "sellingprice"]


@dataclass
class BelowMarketAlertSink:
    """One alert per new (vin, saledate, mmr, sellingprice) sold more than ``gap`` below market.

    A version already alerted in an earlier batch (NULL equal to NULL) gives no new alert; a
    corrected version that still qualifies does. Files arrive oldest first, so the first batch
    holding a version also holds its earliest line; within the batch the earliest
    (received_at, feed_file, line_no) supplies the seller. Alerts are stored under
    (alert day, batch id), and the check against earlier alerts reads only the days the batch
    touches and only batches before it, so a re-run batch rewrites the same alerts.
    """

    spark: SparkSession
    root: str
    gap: int = BELOW_MARKET_GAP

    @property
    def table(self) -> str:
        return os.path.join(self.root, "below_market_alerts")

    def __call__(self, batch: Batch) -> None:
        hits = batch.valid.where(
            F.col("mmr").isNotNull()
            & F.col("sellingprice").isNotNull()
            & ((F.col("mmr").cast("long") - F.col("sellingprice")) > self.gap)
        )
        first = F.min(F.struct("received_at", "feed_file", "line_no", "seller")).alias("_f")
        alerts = (
            hits.groupBy(*ALERT_KEY)
            .agg(first)
            .select(
                *ALERT_KEY,
                F.col("_f.seller").alias("seller"),
                (F.col("mmr").cast("long") - F.col("sellingprice")).try_cast("int").alias("gap"),
                F.col("_f.received_at").alias("first_received"),
                sale_day().alias(DAY),
            )
        )
        days = [r[0] for r in alerts.select(day_part()).distinct().collect()]
        if not days:
            return
        earlier = _read_or_none(batch.spark, self.table)
        if earlier is not None:
            earlier = earlier.where(day_part().isin(days) & (F.col(BATCH) < batch.batch_id))
            match = [alerts[c].eqNullSafe(earlier[c]) for c in ALERT_KEY + [DAY]]
            alerts = alerts.join(earlier, match, "left_anti")
        _overwrite_partitions(
            alerts.withColumn(BATCH, F.lit(batch.batch_id)), self.table, [DAY, BATCH]
        )

    def read(self) -> DataFrame:
        cols = ["vin", "saledate", "seller", "mmr", "sellingprice", "gap", "first_received"]
        stored = _read_or_none(self.spark, self.table)
        if stored is None:
            return self.spark.createDataFrame(
                [], "vin string, saledate string, seller string, mmr int, sellingprice int, "
                "gap int, first_received timestamp_ntz"
            )
        return stored.select(*cols)


# ---------------------------------------------------------------- the streaming query


@dataclass
class FeedStream:
    """A streaming query over a landing folder of result-file lines.

    ``landing``          folder where result files arrive as Parquet files of raw lines, or a pattern
    ``checkpoint``       the query's checkpoint folder; keep it to resume after a stop
    ``sinks``            callables run in order on every micro-batch
    ``files_per_batch``  most files read per micro-batch
    """

    landing: str
    checkpoint: str
    sinks: list = field(default_factory=list)
    files_per_batch: int = 16

    def source(self, spark: SparkSession) -> DataFrame:
        return (
            spark.readStream.schema(FEED_LINE_SCHEMA)
            .option("maxFilesPerTrigger", self.files_per_batch)
            # A file counts however much older it is than the newest.
            .option("maxFileAge", "36500d")
            .parquet(self.landing)
        )

    def _run_batch(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        classified = classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            batch = Batch(spark, batch_id, classified, valid_sales(classified))
            for sink in self.sinks:
                sink(batch)
        finally:
            classified.unpersist()

    def run_available(self, spark: SparkSession) -> None:
        """Process every file that has landed, in micro-batches, then stop."""
        query = (
            self.source(spark)
            .writeStream.foreachBatch(self._run_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def start(self, spark: SparkSession, interval: str = "1 minute"):
        """Start the query as a long-running job polling the landing folder."""
        return (
            self.source(spark)
            .writeStream.foreachBatch(self._run_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(processingTime=interval)
            .start()
        )
