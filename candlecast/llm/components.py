"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlecast.llm.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Components of undirected links ``(a, b)``: one row ``(id, component)`` per linked id.

    ``component`` is the smallest id of the component.  Each round lets every node join its neighbour of
    lowest random priority and contracts the graph; a constant share of the nodes goes each time, on long
    chains too, so the rounds grow with the logarithm of the longest chain.  An empty input gives no rows.
    """
    def priority(column: str) -> Column:
        return F.struct(F.xxhash64(column).alias("p"), F.col(column).alias("id"))

    edges = materialize(links.where("a <> b").select("a", "b").union(links.where("a <> b").select("b", "a")).distinct(),
                        "graph")
    labels = None
    while not edges.isEmpty():
        joins = materialize(edges.groupBy("a").agg(F.min(priority("b")).alias("low"))
                            .select("a", F.least("low", priority("a"))["id"].alias("to")), "joins")
        labels = joins.select(F.col("a").alias("id"), "to") if labels is None else materialize(
            labels.join(joins.withColumnRenamed("to", "next"), labels["to"] == joins["a"], "left")
            .select("id", F.coalesce("next", "to").alias("to")), "labels")
        edges = materialize(
            edges.join(joins, "a").select(F.col("to").alias("a"), "b")
            .join(joins.select(F.col("a").alias("b"), F.col("to").alias("c")), "b")
            .where("a <> c").select("a", F.col("c").alias("b")).distinct(), "graph")
    if labels is None:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    smallest = labels.groupBy("to").agg(F.min("id").alias("component"))
    return labels.join(smallest, "to").select("id", "component")
