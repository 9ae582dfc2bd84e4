"""Connected components of an edge list, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from corpusflow.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``id, component_id`` (smallest id reachable) of every vertex of ``a, b`` edges.

    Every round points each vertex's larger neighbours at its smallest one,
    then its smaller neighbours, until the edges form stars around the smallest
    ids. Only sums over the edge table reach Spark's driver.
    """
    def linked_to_least(pairs: DataFrame) -> DataFrame:
        """``u, v, least``: the pairs with the smallest of u and its neighbours v."""
        least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
        return pairs.join(least, "u")

    def tidy(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(pairs: DataFrame) -> Row:
        return pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()

    edges = stored(tidy(edges), "component-edges")
    before, now = None, state(edges)
    while now != before:
        both = edges.selectExpr("a as u", "b as v").union(edges.selectExpr("b as u", "a as v"))
        large = tidy(linked_to_least(both).where("v > u").selectExpr("v as a", "least as b"))
        down = linked_to_least(large.selectExpr("a as u", "b as v"))
        edges = stored(tidy(down.selectExpr("v as a", "least as b").union(down.selectExpr("u as a", "least as b"))),
                       "component-edges")
        before, now = now, state(edges)
    stars = edges.groupBy("a").agg(F.min("b").alias("component_id"))
    return stars.selectExpr("a as id", "component_id").union(
        edges.selectExpr("b as id", "b as component_id").distinct())
