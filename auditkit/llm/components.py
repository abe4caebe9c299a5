"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditkit.llm.storage import materialized


def connected_components(links: DataFrame, first: str, second: str) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, component); nodes without a link have no row.

    Alternates two steps until nothing changes: link every larger neighbour of
    a node to the smallest node around it, then every smaller one.  Trees fold
    into stars in a number of steps that grows with the logarithm of the graph.
    A node with very many links is no group in one task: minima are aggregated
    before the shuffle, and the joins' large partitions can be split.
    """
    edges = links.select(F.greatest(first, second).alias("high"), F.least(first, second).alias("low"))
    edges = materialized(edges.where("high > low").distinct())
    before = None
    while (now := edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()) != before:
        before = now
        around = edges.select(F.col("low").alias("node"), F.col("high").alias("other")).union(edges.select("high", "low"))
        smallest = around.groupBy("node").agg(F.least("node", F.min("other")).alias("smallest"))
        edges = edges.join(smallest, edges.low == smallest.node).select("high", F.col("smallest").alias("low")).distinct()
        smallest = edges.groupBy("high").agg(F.min("low").alias("smallest"))
        edges = edges.join(smallest, "high").select(
            F.explode(F.array(F.struct("high", F.col("smallest").alias("low")), F.struct(F.col("low").alias("high"), F.col("smallest").alias("low")))).alias("edge"))
        edges = materialized(edges.select("edge.*").where("high > low").distinct())
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())
