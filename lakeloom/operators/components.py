"""Groups of ids that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.session import ensure_checkpoint_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """(``node``, ``group``) for every end of ``links`` (``a``, ``b``); a group is named by its least node.

    Links are moved towards the least node they reach, in rounds that grow with the logarithm of the
    longest chain; their number never grows. A node with very many links is combined before each shuffle.
    NULL ends and links to oneself are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("_least")).select("a", F.least("a", "_least").alias("_least"))
        # Every node hands its larger neighbours over to the least of its neighbourhood, then its smaller ones.
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("_least").alias("b")).distinct()
        least = up.groupBy("a").agg(F.min("b").alias("_least"))
        down = up.join(least, "a").select(F.col("b").alias("a"), F.col("_least").alias("b")).where("a > b")
        links = down.unionByName(least.select("a", F.col("_least").alias("b"))).distinct().checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("group")).unionByName(
        roots.select("node", F.col("node").alias("group")))
