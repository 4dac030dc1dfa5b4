"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclelens.session import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): the smallest node that each linked node reaches, itself included.

    Every pass points the neighbours of a node at the smallest of them, first the larger
    neighbours, then the smaller ones, until each component is a star around its smallest node.
    The number of passes grows with the logarithm of the longest chain. Links to itself, repeated
    links and their direction do not matter. Nodes without links are not listed.
    """
    ordered = lambda x, y: F.struct(F.greatest(x, y).alias("high"), F.least(x, y).alias("low"))
    edges = links.where(F.col(a) != F.col(b)).select(ordered(F.col(a), F.col(b)).alias("e")).select("e.*").distinct()
    edges, before = materialize(edges, "links"), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low")), F.sum(F.hash("high", "low"))).first()
        if state == before:
            break
        before = state
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("near")).union(edges.select("low", "high"))
        # Written out first, so that a node with very many links can be split in the join.
        low = materialize(both.groupBy("node").agg(F.least("node", F.min("near")).alias("least")), "least")
        larger = both.where("near > node").join(low, "node").select(F.col("near").alias("high"), F.col("least").alias("low"))
        larger = materialize(larger.where("high != low").distinct(), "larger")
        low = materialize(larger.groupBy("high").agg(F.min("low").alias("least")), "least")
        smaller = larger.join(low, "high").select(F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("e"))
        edges = materialize(smaller.select("e.*").where("high != low").distinct(), "links")
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(edges.select("low", "low").distinct())
