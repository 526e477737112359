"""Stored summary histories: created by the first load, merged afterwards.

A load takes all orders landed so far and writes only the versions of keys that changed since the stored
history was written. The versions and the last day they cover are one load, so a stop leaves the previous
state whole, and replaying a load changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.columns import code_form
from lakeloom.operators.history import high_water_mark, touched
from lakeloom.plans import summaries
from lakeloom.sources.loads import LoadedTables


class CustomerSummaryHistory:
    """Customer-product summary history over keyed orders that carry their ``extract_date``.

    Days delivered again are kept beside the history and stand in for what landed first.
    """

    KEYS = ["customer_key", "product_cd"]

    def __init__(self, spark: SparkSession, path: str):
        self.tables = LoadedTables(spark, path, {
            "history": self.KEYS, "covered": [], "corrections": ["extract_date"], "corrected_days": ["extract_date"]})

    def history(self) -> DataFrame | None:
        return self.tables.read("history")

    def orders(self, landed: DataFrame) -> DataFrame:
        """Landed orders with every corrected day in its latest delivery."""
        days = self.tables.read("corrected_days")
        if days is None:
            return landed
        return touched(landed, days, ["extract_date"], "left_anti").unionByName(self.tables.read("corrections"))

    def load(self, landed: DataFrame) -> None:
        """Bring the history up to the latest extract day of ``landed`` (all orders landed so far)."""
        covered = high_water_mark(self.tables.read("covered"), "day")
        if covered is None:
            rebuilt, changed = summaries.customer_product_summary_history(landed), None
        else:
            orders = self.orders(landed)
            rebuilt, changed = self._rebuild(orders, orders.where(F.col("extract_date") > F.lit(covered)))
        with self.tables.load() as load:
            load.write("history", rebuilt, replaced=changed)
            load.write("covered", landed.agg(F.max("extract_date").alias("day")))

    def reload_day(self, landed: DataFrame, day: dt.date, delivery: DataFrame) -> None:
        """Replace the orders of one landed day by a corrected delivery of that day.

        Only keys of the old or the new delivery are rebuilt. A key that has no order left loses its
        versions, and reloading the same delivery changes nothing.
        """
        other_days = F.col("extract_date") != F.lit(day)
        before = self.orders(landed)
        days = delivery.sparkSession.range(1).select(F.lit(day).alias("extract_date"))
        rebuilt, changed = self._rebuild(before.where(other_days).unionByName(delivery),
                                         before.where(~other_days).unionByName(delivery))
        with self.tables.load() as load:
            load.write("history", rebuilt, replaced=changed)
            load.write("corrections", delivery, replaced=days)
            load.write("corrected_days", days)

    def _rebuild(self, orders: DataFrame, changed: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The versions of all keys that ``changed`` orders have, and these keys."""
        keys = ["customer_key", "_code"]
        rows = touched(orders.withColumn("_code", code_form("product_cd")),
                       changed.withColumn("_code", code_form("product_cd")), keys, "left_semi").drop("_code")
        return (summaries.customer_product_summary_history(rows),
                changed.select("customer_key", code_form("product_cd").alias("product_cd")))


class ProductSummaryHistory:
    """Product summary history over catalogue rows and orders that carry their ``extract_date``."""

    # A product keeps its case-folded name while the spelling that is shown may change.
    KEYS = ["product_cd", "_name"]

    def __init__(self, spark: SparkSession, path: str):
        self.tables = LoadedTables(spark, path, {"history": self.KEYS, "covered": []})

    def history(self) -> DataFrame | None:
        history = self.tables.read("history")
        return None if history is None else history.drop("_name")

    def load(self, catalog: DataFrame, orders: DataFrame) -> None:
        """Bring the history up to the latest extract day of ``orders``.

        A product is rebuilt when one of its codes has new orders or a new catalogue row.
        """
        covered = high_water_mark(self.tables.read("covered"), "day")
        if covered is None:
            rebuilt, changed = summaries.product_summary_history(catalog, orders), None
        else:
            landed_since = F.col("extract_date") > F.lit(covered)
            groups = catalog.withColumns(summaries.product_group())
            ordered = touched(groups, orders.where(landed_since), ["product_cd"], "left_semi")
            keys = list(summaries.product_group())
            changed = ordered.unionByName(groups.where(landed_since)).select(*keys).distinct()
            rows = touched(groups, changed, keys, "left_semi").drop(*keys)
            load_days = orders.select("extract_date").distinct()
            rebuilt = summaries.product_summary_history(rows, touched(orders, rows, ["product_cd"], "left_semi"), load_days)
            changed = changed.toDF(*self.KEYS)
        with self.tables.load() as load:
            load.write("history", rebuilt.withColumn("_name", F.lower("product_name")), replaced=changed)
            load.write("covered", orders.agg(F.max("extract_date").alias("day")))
