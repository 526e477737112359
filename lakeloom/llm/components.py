"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.storage import stored


def _point_to_least(links: DataFrame, least: DataFrame) -> DataFrame:
    return links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of the links (``a``, ``b``); a component is its least node.

    Alternates two steps until nothing changes: each node points its larger neighbours to the least node
    of its neighbourhood, then its smaller ones. The number of links never grows and the number of
    rounds grows with the logarithm of the longest chain. Null ends and self-links are ignored.
    """
    links = links.select("a", "b").filter("a <> b")
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = _point_to_least(both.filter("b > a"), least).filter("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = _point_to_least(larger, least).unionByName(
            least.select("a", F.col("least").alias("b"))).filter("a <> b").distinct()
        links = stored(smaller, "links")
        summary = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if summary == state:
            break
        state = summary
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
