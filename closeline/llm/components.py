"""Connected components of a graph given as an edge table, by alternating star steps.

Each step links every neighbour of a node to the smallest node it knows, which flattens
components into stars in a logarithmic number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_least(pairs: DataFrame, keep: str) -> DataFrame:
    """For each node ``v``, link its neighbours ``u`` to the least of them and ``v``."""
    least = pairs.groupBy("v").agg(F.least(F.min("u"), F.first("v")).alias("least"))
    linked = pairs.join(least, "v").where(keep).select(F.col("u").alias("v"), F.col("least").alias("u"))
    return linked.where("v <> u")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node in ``edges`` (a, b); the smallest node names a component."""
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
    links = links.distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select(F.col("u").alias("v"), F.col("v").alias("u")))
        far = _to_least(both, "u > v").distinct()
        near = far.groupBy("v").agg(F.min("u").alias("least"))
        rest = far.join(near, "v").where("u <> least").select(F.col("u").alias("v"), F.col("least").alias("u"))
        links = rest.union(near.select("v", F.col("least").alias("u"))).distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("v", "u").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("u").alias("node")).distinct()
    return links.select(F.col("v").alias("node"), F.col("u").alias("component")).union(
        roots.select("node", F.col("node").alias("component")))
