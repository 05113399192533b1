"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.stored import stored


def _to_smallest(edges: DataFrame, wider: bool) -> DataFrame:
    """Link neighbours (``wider``: the larger ones, else the smaller ones) of each node to its smallest neighbour."""
    sides = edges.union(edges.select("low", "high")) if wider else edges
    best = sides.groupBy("high").agg(F.min("low").alias("least"))
    if wider:
        best = best.withColumn("least", F.least("high", "least"))
    joined = sides.join(best, "high")
    if wider:
        moved = joined.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low")).union(
            best.select("high", F.col("least").alias("low"))
        )
    return moved.distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, root`` for every node with a link; the root is its component's smallest node.

    Alternates two star contractions (each node's neighbours move to the
    smallest one) until nothing changes, which takes a number of steps that
    grows with the logarithm of the graph. Links from a node to itself and
    null ends are ignored; repeated links count once. Each step aggregates and
    joins, so no node's neighbours need to fit in a task.
    """
    edges = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct(),
        "links",
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root")).union(
                edges.select("low", "low").distinct()
            )
        state = now
        edges = stored(_to_smallest(_to_smallest(edges, wider=True), wider=False), "links")
