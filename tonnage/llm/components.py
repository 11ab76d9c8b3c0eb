"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import staged


def _to_smallest(links: DataFrame, by: str) -> DataFrame:
    """Each end's links led to the smallest node among it and its neighbours. ``by``: which
    neighbours count, ``larger`` ones keep their link or ``smaller`` ones do."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = both if by == "larger" else both.where("b < a")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    met = both.join(least, "a")
    out = met.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if by == "smaller":
        out = met.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return out.where("a != b").distinct()


def nearly_components(links: DataFrame) -> DataFrame:
    """As ``components``, after one round: chains may still be in several parts, stars are whole."""
    round_ = _to_smallest(_to_smallest(links.toDF("a", "b"), "larger"), "smaller")
    return round_.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))


def components(links: DataFrame) -> DataFrame:
    """``node, component``: every linked node but the smallest of its component, with that smallest node.

    Alternates two steps, each of which replaces links by links to smaller nodes, until every component
    is a star around its smallest node. Takes about as many rounds as the logarithm of the longest chain.
    """
    links, before = staged(links.toDF("a", "b").where("a != b"), "components"), None
    while True:
        links = staged(_to_smallest(_to_smallest(links, "larger"), "smaller"), "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.toDF("node", "component")
        before = now
