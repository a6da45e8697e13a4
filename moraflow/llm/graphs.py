"""Connected components of a graph whose edges never meet in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from moraflow.llm import tables


def _towards_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or else the smaller) neighbours of each vertex ``u`` to the smallest one around it.

    The edges of a vertex are joined with its minimum rather than collected, so a vertex with very many
    edges can be split over tasks.
    """
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if larger else edges
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("least"))
    around = both.join(smallest, "u")
    moved = around.where(F.col("v") > F.col("u")) if larger else around.where(F.col("v") != F.col("least"))
    linked = moved.select(F.col("v").alias("u"), F.col("least").alias("v"))
    if not larger:
        linked = linked.unionByName(smallest.select("u", F.col("least").alias("v")))
    return linked.where("u > v").distinct()


def components(links: DataFrame) -> DataFrame:
    """Label (``vertex, label``) every vertex of ``links`` (``a, b``) with the smallest one it is connected to.

    Alternates two kinds of star until every component is one star around its smallest vertex, which
    takes about the logarithm of the longest path.
    """
    def digest(edges: DataFrame) -> Row:
        return edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()

    edges = (links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = digest(edges)
    while True:
        edges = tables.stored(_towards_smallest(_towards_smallest(edges, larger=True), larger=False), "stars")
        now = digest(edges)
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("vertex"), F.col("v").alias("label")).unionByName(
        edges.select(F.col("v").alias("vertex"), F.col("v").alias("label")).distinct())
