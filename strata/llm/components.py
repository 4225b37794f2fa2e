"""Connected components of a graph given as links, on Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.rows import stored


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))


def components(links: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``links`` (``a, b``): the smallest node of its component.

    Alternates two steps until nothing changes: every node hands its greater neighbours to its
    smallest neighbour (large star), then its smaller ones (small star). Both keep components
    connected and turn them into stars around their smallest node in a number of rounds that grows
    with the logarithm of the component's size. Each round is stored, so lineage stays short.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        large = (
            both.join(_smallest_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        ).distinct()
        least = _smallest_neighbour(large)
        small = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(small.union(least.select("a", F.col("least").alias("b"))).where("a <> b").distinct(), "star-links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
