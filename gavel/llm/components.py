"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from gavel.sources.storage import output_path, write_table


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: (node, component), for nodes with an edge.

    ``edges`` has columns a and b. Each round hangs a node's larger neighbours, then its smaller
    ones, on its smallest neighbour, until every component is a star around its smallest node.
    Rounds grow with the logarithm of the longest chain. The edges of each round are written to
    the session's shared folder, so that a lost executor costs no earlier round. Edges with a
    null end are ignored; an empty table gives an empty table.
    """
    spark = edges.sparkSession
    path = output_path(spark, "components")
    larger = edges.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now, step, before = write_table(larger.distinct(), f"{path}/0"), 0, None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before, step = state, step + 1
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        hung = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("low"))
        small = hung.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = write_table(small.unionByName(least.withColumnRenamed("low", "b")).distinct(), f"{path}/{step}")
