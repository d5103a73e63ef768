"""Interleave the documents of several sources so that every stretch follows target weights.

The documents of a source are shuffled and cut into blocks. A source with weight w has to place
its block i between slot i / w, when the block is released, and slot (i + 1) / w, its deadline.
Of the released blocks, the one with the earliest deadline goes next. No source is then ever a
whole block ahead of its share or behind it.

When a source has no blocks left, the others share its slots by their weights, counted anew from
there. All documents stay, each once.
"""

from __future__ import annotations

import heapq
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from gavel.llm.texts import without

#: Weights are whole parts of so many, so that releases and deadlines are exact; many numbers divide
#: it, so that weights like 1/3 or 0.15 are exact too.
PARTS = 720_720 * 10**6
#: Documents in a block.
BLOCK_DOCS = 16
#: Documents that are numbered in one group.
NUMBERED = 10_000


def schedule(blocks: dict[int, int], weights: dict[int, float]) -> np.ndarray:
    """The source of each slot, for sources with so many blocks."""
    total = sum(weights[s] for s in blocks)
    parts = {s: max(1, round(weights[s] / total * PARTS)) for s in blocks}
    left, order = {s: n for s, n in blocks.items() if n}, array("i")
    while len(left) > 1:
        whole, start = sum(parts[s] for s in left), len(order)
        waiting = [(0, s, 0) for s in sorted(left)]  # release, source, block
        ready: list[tuple[int, int, int]] = []
        placed = dict.fromkeys(left, 0)
        while True:
            while waiting and waiting[0][0] <= len(order) - start:
                _, s, i = heapq.heappop(waiting)
                heapq.heappush(ready, (-(-(i + 1) * whole // parts[s]), s, i))
            _, s, i = heapq.heappop(ready)
            order.append(s)
            placed[s] = i + 1
            if i + 1 == left[s]:
                break
            heapq.heappush(waiting, ((i + 1) * whole // parts[s], s, i + 1))
        left = {s: n - placed[s] for s, n in left.items() if n > placed[s]}
    last = [np.full(n, s, np.int32) for s, n in left.items()]
    return np.concatenate([np.frombuffer(order, np.int32), *last])


def block_slots(order: np.ndarray) -> pa.Table:
    """The slot of each block of each source: (_own, _block, slot)."""
    slots = np.argsort(order, kind="stable")
    own = order[slots]
    first = np.searchsorted(own, own)
    return pa.table({"_own": own, "_block": np.arange(len(own)) - first, "slot": slots})


def smoothed_weights(docs: DataFrame, source: str = "source", power: float = 0.5) -> dict[str, float]:
    """A weight for each source: its number of documents to a power below 1.

    Small sources so get more than their share of the documents.
    """
    sizes = docs.where(F.col(f"`{source}`").isNotNull()).groupBy(F.col(f"`{source}`").alias("source")).agg(F.count("*").alias("n"))
    return {r.source: r.n**power for r in sizes.collect()}


def mix_sources(docs: DataFrame, weights: dict[str, float], others: float | None = None, doc_id: str = "doc_id", source: str = "source") -> DataFrame:
    """Adds block, slot and position to every row; ordered by position, the documents are mixed.

    ``block`` numbers the blocks of a source and ``slot`` all blocks in their order; the last block
    of a source may be short. ``position`` orders the documents. ``weights`` gives
    sources a weight above 0. All other sources, and rows without one, are mixed as one source of
    weight ``others`` (by default the smallest weight).

    The order within a source follows a hash of the id; rows that repeat an id, or have none, stay
    and lie beside each other. Columns of the same names as the new ones are replaced; an empty
    table gives an empty table.
    """
    if min(weights.values(), default=1) <= 0:
        raise ValueError("weights must be above 0")
    spark = docs.sparkSession
    names = sorted(weights)
    group_weights = {i: weights[s] for i, s in enumerate(names)} | {len(names): others or min(weights.values(), default=1)}
    places = spark.createDataFrame([(s, i) for i, s in enumerate(names)], "known_source string, _group int")
    rest = without(docs, "block", "slot", "position")
    grouped = (
        rest.join(F.broadcast(places), rest[f"`{source}`"].cast("string") == F.col("known_source"), "left")
        .drop("known_source")
        .withColumn("_group", F.coalesce("_group", F.lit(len(names))))
        .withColumn("_hash", F.xxhash64(F.col(f"`{doc_id}`")))
    )
    sizes = {r["_group"]: r.n for r in grouped.groupBy("_group").agg(F.count("*").alias("n")).collect()}
    order = schedule({g: -(-n // BLOCK_DOCS) for g, n in sizes.items()}, group_weights)

    # Documents are numbered in parts of about NUMBERED, so that no task orders a whole source.
    parts = spark.createDataFrame([(g, -(-n // NUMBERED)) for g, n in sizes.items()], "_group int, _parts long")
    dealt = grouped.join(F.broadcast(parts), "_group").withColumn("_part", F.pmod("_hash", "_parts"))
    before = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("_group", "_part").agg(F.count("*").alias("_n")).select("_group", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    number = F.row_number().over(Window.partitionBy("_group", "_part").orderBy("_hash", F.col(f"`{doc_id}`"))) - 1
    numbered = dealt.withColumn("_number", number).join(offsets, ["_group", "_part"]).withColumn("_number", F.col("_number") + F.col("_before"))

    if not sizes:
        return rest.select("*", *[F.lit(0).cast("long").alias(c) for c in ("block", "slot", "position")])
    slots = spark.createDataFrame(block_slots(order))
    return (
        numbered.withColumn("block", F.floor(F.col("_number") / BLOCK_DOCS).cast("long"))
        .join(slots, (F.col("_group") == F.col("_own")) & (F.col("block") == F.col("_block")))
        .withColumn("position", F.col("slot") * BLOCK_DOCS + F.pmod("_number", F.lit(BLOCK_DOCS)))
        .select(*[F.col(f"`{c}`") for c in rest.columns], "block", "slot", "position")
    )
