"""Exact quantiles of one numeric column over a whole table.

Spark's exact ``percentile`` aggregate merges every distinct value into one task, which does
not survive a table of billions of rows. Here each distinct value is counted once, map-side
first, and the counts are stored in ranges of values. Summing a range places it in the overall
order, so a wanted rank is looked up inside its own range alone. The source is read once, and
only a total for each range and the wanted values reach the driver.

The result equals linear interpolation between the two nearest ranks (the definition of
``percentile`` and of SQL ``quantile_cont``): with ``n`` values sorted ascending, the quantile
at probability ``p`` sits at 0-based position ``p * (n - 1)``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.sources.storage import output_path, write_table


def exact_quantiles(df: DataFrame, value, probs=(0.25, 0.75)) -> tuple[int, list[float | None]]:
    """Row count and exact quantiles of ``value`` (NULLs ignored) at each probability.

    Returns ``(n, [q...])``; every quantile is None when no value is present.
    """
    col = F.col(value) if isinstance(value, str) else value
    values = df.select(col.cast("double").alias("value")).where(F.col("value").isNotNull())
    ranges = (
        values.groupBy("value")
        .agg(F.count(F.lit(1)).alias("n"))
        .repartitionByRange("value")
        .withColumn("part", F.spark_partition_id())
    )
    counts = write_table(ranges, output_path(df.sparkSession, "value_counts"))
    totals = (
        counts.groupBy("part").agg(F.sum("n").alias("n"), F.min("value").alias("low")).orderBy("low").collect()
    )
    n = sum(r["n"] for r in totals)
    if n == 0:
        return 0, [None for _ in probs]

    ranks = sorted({r for p in probs for r in (math.floor(p * (n - 1)), math.ceil(p * (n - 1)))})
    wanted, before = [], 0
    for r in totals:
        wanted += [(r["part"], rank, rank - before) for rank in ranks if before <= rank < before + r["n"]]
        before += r["n"]
    places = df.sparkSession.createDataFrame(wanted, "part int, rank long, inside long")
    ordered = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    spans = counts.where(F.col("part").isin(sorted({p for p, _, _ in wanted}))).withColumn(
        "end", F.sum("n").over(ordered)
    )
    found = spans.join(F.broadcast(places), "part").where(  # two places for each probability at most
        (F.col("inside") < F.col("end")) & (F.col("inside") >= F.col("end") - F.col("n"))
    )
    at_rank = {r["rank"]: r["value"] for r in found.select("rank", "value").collect()}

    out = []
    for p in probs:
        pos = p * (n - 1)
        low, high = math.floor(pos), math.ceil(pos)
        a, b = at_rank[low], at_rank[high]
        out.append(a if a == b else (high - pos) * a + (pos - low) * b)
    return n, out
