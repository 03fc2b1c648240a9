"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.rows import store


def connected_components(links: DataFrame, most_rounds: int = 50) -> DataFrame:
    """Give every node of ``links`` (``a``, ``b``) its component: the smallest node that it can reach.

    Distributed union-find by alternating star operations: every node hangs its
    larger neighbours, then itself and its smaller neighbours, on its smallest
    neighbour, until each component is one star. Each round is two small joins,
    pre-aggregated per node, and is stored, so lineage stays short. Returns
    ``node``, ``component``; nodes without links are absent, as are NULL ends
    and links of a node to itself.
    """
    edges = store(_ordered(links.select("a", "b")), "links")
    before = None
    for _ in range(most_rounds):
        edges = store(_small_star(_large_star(edges)), "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:  # a round that changes nothing leaves one star per component
            centres = edges.select(F.col("b").alias("node")).distinct()
            return edges.selectExpr("a AS node", "b AS component").unionByName(centres.withColumn("component", F.col("node")))
        before = now
    raise RuntimeError(f"components did not settle in {most_rounds} rounds")


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger end first."""
    return links.where(F.col("a") != F.col("b")) \
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _ordered(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    return _ordered(edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        smallest.select("a", F.col("m").alias("b"))))
