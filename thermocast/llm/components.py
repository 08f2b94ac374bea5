"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermocast.llm.tables import written


def _towards_least(links: DataFrame) -> DataFrame:
    """Points every ``b`` that an ``a`` links to at the least node next to that ``a``."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the least node that it reaches, for every linked node.

    ``links`` has two columns of longs, ``a`` and ``b``, in either direction; links of
    a node to itself are ignored.  Alternating star operations hang the nodes of a
    component on its least one in a number of steps that grows with the logarithm of
    its size.  Each step is written to the shared checkpoint folder.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        # The large star: larger neighbours of a node move to its least neighbour.
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # The small star: a node and its smaller neighbours move to the least of them.
        star = _towards_least(large)
        small = star.select(F.col("b").alias("a"), F.col("least").alias("b")).union(star.select("a", F.col("least").alias("b"))).where("a <> b").distinct()
        links = written(small, "components")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
