"""Connected components of a graph given as links between 64-bit nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawline.session import cut_lineage


def _state(edges: DataFrame) -> tuple:
    """The number of edges and a checksum of them: two aggregates over all edges, no rows."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b), one row (node, root) per linked node; root is the smallest node reachable.

    Alternates two steps until nothing changes: every node's larger neighbours are hooked to its smallest neighbour,
    then its smaller ones are. Each step is an aggregate and a join on the edges, so a node with very many links is
    pre-aggregated and its join partition can be split. The number of rounds grows with the logarithm of the longest
    path. Edges are written to the shared checkpoint folder in each round. Links of a node to itself and repeated
    links change nothing.
    """
    spark = links.sparkSession
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = cut_lineage(edges, spark, "edges")
    before, state = None, _state(edges)
    while state != before:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = cut_lineage(small.where("a != b").distinct(), spark, "edges")
        before, state = state, _state(edges)
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(edges.select(F.col("b"), F.col("b")).distinct())
