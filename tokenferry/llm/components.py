"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenferry.llm.rows import staged


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for each node
    of ``links(a, b)``.

    Every round hangs the neighbours of a node on the smallest of them, first
    the larger neighbours, then the smaller ones, until nothing changes.  A
    node's minimum is an aggregate joined back to its links, so no task ever
    holds the neighbours of a hub.  Self-links give a component of one.
    """
    first = staged(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    edges, before = first, None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).where("u != v")
        low = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
        edges = staged(small.select("e.*").where("u != v").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = first.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    roots = edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
