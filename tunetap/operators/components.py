"""Connected components of a graph given as edges, by joins and minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunetap.session import materialize


def connected(edges: DataFrame) -> DataFrame:
    """Label every node of `edges` (columns a, b) with the smallest node it can reach.

    Returns `node`, `component`, one row per node that has an edge to another node. Each turn ties
    a node's larger neighbours to the smallest one, then its smaller neighbours likewise, until
    all edges point at the smallest node. Turns grow with the logarithm of the longest path.
    The edges are materialized after each turn. Edges with a null end and loops are ignored.
    """
    held = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    held = materialize(held)
    before = None
    while True:
        both = held.select("a", "b").union(held.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.where("a <> b").distinct()
        floor = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(floor, "a")
        small = small.select(F.col("b").alias("a"), F.col("low").alias("b")).union(floor.select("a", "low"))
        held = materialize(small.where("a <> b").distinct())
        now = held.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return held.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                held.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
