"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeclerk.llm.tables import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its least id) for every end of ``edges`` (``a``, ``b``).

    Each round links every node's larger neighbours, then its smaller ones, to the
    least node around it, until only stars are left. Chains shorten by a constant
    factor a round, and a node with very many neighbours is only ever aggregated or
    joined, never gathered. Repeated edges and loops do no harm.
    """
    edges = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a")).toDF("a", "b")
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.filter("a > b").distinct()
        nearest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(nearest, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a > b")
        stars = saved(smaller.union(nearest.select("a", "least")).distinct(), "components")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, edges = state, stars
    roots = stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return stars.toDF("id", "component").union(roots)
