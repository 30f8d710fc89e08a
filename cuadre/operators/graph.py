"""Connected components by alternating stars.

Each round links every node's larger neighbours to its least neighbour, then its smaller ones
likewise, so paths shrink to stars in a number of rounds that grows with the logarithm of their
length. Least neighbours are partial aggregates, so a node with very many links is reduced where
its links are. Each round is written to the shared checkpoint folder: the lineage stays one round
deep, and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.session import written


def _to_least(links: DataFrame) -> DataFrame:
    """Each (a, b) with the least of a and all its b."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("least")), "a").withColumn("least", F.least("a", "least"))


def least_reachable(links: DataFrame) -> DataFrame:
    """(node, component): for every node that the pairs (a, b) link to another, the least node it reaches.

    Links count in both directions; a null end or a node's link to itself links nothing. Rounds
    repeat until none changes a link.
    """
    stars = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    state = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        state = now
        both = stars.union(stars.select("b", "a"))
        large = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _to_least(large)
        stars = written(small.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
                         .select("x.*").where("a != b").distinct(), "components")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): the least node of each node's connected component.

    ``nodes`` has a ``node`` column; ``edges`` has ``node`` and ``key`` (one row per node-key
    link), and nodes that share a key are linked. Nodes without keys are components of their own.
    """
    edges = edges.select("node", "key")
    first = edges.groupBy("key").agg(F.min("node").alias("b"))
    found = least_reachable(edges.join(first, "key").select(F.col("node").alias("a"), "b"))
    return (nodes.select("node").distinct().join(found, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
