"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from twinscope.session import shared_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with the smallest node it is connected to.

    Each round links every node's larger neighbours, then its smaller ones, to
    the least node next to it, until all edges point at the least node of their
    component. No node gathers its neighbours in one place: a round is two
    aggregations and joins, so a node with many edges is no hot group. Returns
    ``node`` and ``component``; nodes without edges don't occur. Edges from a
    node to itself keep that node.
    """
    shared_folder(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    loops = links.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component"))
    links = links.where("a <> b").checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("_least")).select("a", F.least("a", "_least").alias("_least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
        large = large.where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("_least"))
        small = (
            large.join(low, "a")
            .select(F.explode(F.array(F.struct("a", "_least"), F.struct(F.col("b").alias("a"), "_least"))).alias("e"))
            .select("e.a", F.col("e._least").alias("b"))
            .where("a <> b")
            .distinct()
        )
        links = small.checkpoint()
        # the sum of all pairs' hashes tells whether a round changed any
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return members.unionByName(roots).unionByName(loops).groupBy("node").agg(F.min("component").alias("component"))
