"""Connected components of a large graph, held in tables throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.llm.columns import persist


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Join each vertex's neighbours to the smallest of them, or to itself if it is smaller still."""
    smallest = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return edges.join(smallest, "a")


def connect(edges: DataFrame) -> DataFrame:
    """Map every vertex that has a link to the smallest vertex of its component.

    ``edges`` has two columns of numbers, ``a`` and ``b``; the result has ``a``
    and ``component``, the smallest vertices themselves included. Each round
    hangs all larger neighbours of a vertex on its smallest neighbour, then does
    so with the smaller ones, until the components are stars. The number of
    rounds grows with the logarithm of the number of vertices.
    """
    edges = persist(edges.select("a", "b").where("a != b").distinct(), "components")
    seen = None
    while True:
        large = _to_smallest(_both_ways(edges)).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        small = _to_smallest(down).select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("e")).select("e.*")
        edges = persist(small.where("a != b").distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("b").alias("a"), F.col("b").alias("component")).distinct()
    return edges.select("a", F.col("b").alias("component")).union(roots)
