"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.shared import join_spread, settled


def _point_at_smallest(links: DataFrame) -> DataFrame:
    """Per node ``u`` of ``links (u, v)``, the smallest of itself and its neighbours."""
    return links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest node it can see."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return (join_spread(both, _point_at_smallest(both), "u").where("v > u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    lowest = _point_at_smallest(down)
    others = join_spread(down, lowest, "u").where("v <> m").select(F.col("v").alias("u"),
                                                                   F.col("m").alias("v"))
    return others.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node that has a link to another node.

    ``component`` is the smallest node that can be reached, so every component
    holds one node that names itself.  Links to null and to oneself are
    ignored; repeated links count once.  Each round moves every node closer to
    that smallest node, so the number of rounds grows with the logarithm of
    the longest chain.  A round's edges are written to the shared folder, and
    the driver only sees their count and a checksum.
    """
    edges = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u <> v").distinct()
    seen = None
    while True:
        edges = settled(_small_star(_large_star(edges)), "components")
        sign = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
        if sign == seen or not sign[0]:
            break
        seen = sign
    members = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = members.select(F.col("component").alias("node"), "component").distinct()
    return members.unionByName(roots)
