"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _distinct(links: DataFrame) -> DataFrame:
    return links.where("a <> b").distinct()


def _to_least(links: DataFrame, keep_above: bool) -> DataFrame:
    """Link the neighbours of each node ``a`` to the least node among them and ``a``."""
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("least"))
    joined = links.join(least, F.col("a") == F.col("node"))
    if keep_above:
        return _distinct(joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
    return _distinct(joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select(F.col("node").alias("a"), F.col("least").alias("b"))))


def components(links: DataFrame) -> DataFrame:
    """node and component (the least node that it is linked with, over any number of links).

    ``links`` has columns a and b. Nodes without a link to another node have no row.
    Links are rewired to ever smaller nodes in turns, over larger and over smaller
    neighbours, until each component is a star around its least node; that takes
    about log(n) turns, and no turn gathers a component in one place.
    """
    links = _distinct(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))).checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _to_least(both, keep_above=True)
        links = _to_least(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), keep_above=False).checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
