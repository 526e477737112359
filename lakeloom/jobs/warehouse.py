"""The whole retail load, from landed files to published marts, resumable after a stop.

Steps run in dependency order and each publishes its table as the version named after the run
(``run=<run time>``). A version counts only once Spark has committed it, so after a stop the
rerun skips every finished step and redoes the interrupted one from scratch; readers keep seeing
the previous committed version meanwhile. New keys are appended to the key table before any
lookup reads it, and issuance is idempotent, so a rerun never issues or renumbers a key.

The last step releases the run: readers of the warehouse move to all its tables at once, and a release
can be taken back.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.jobs.tables import earlier_keys, table_path
from lakeloom.operators.keys import issue_keys
from lakeloom.plans import checks, discovery, marts, summaries
from lakeloom.session import scratch_path
from lakeloom.sources.key_store import KeyStore
from lakeloom.sources.lake import named_version, publish_table
from lakeloom.sources.landing import scan_landing, stage_feed
from lakeloom.sources.releases import Releases


class RetailWarehouse:
    """Published tables of one warehouse under ``path``; one run per ``run_ts``.

    ``run_ts`` defaults to the start of the current day (UTC), so each day publishes a new version and
    a rerun on the same day resumes. To resume a run stopped on an earlier day, pass its ``run_ts``.
    """

    def __init__(self, spark: SparkSession, path: str, run_ts: str | None = None):
        run_ts = run_ts or datetime.now(timezone.utc).strftime("%Y-%m-%d 00:00:00")
        self.spark, self.path, self.run_ts = spark, path.rstrip("/"), run_ts
        self.run_id = "run-" + run_ts.replace(" ", "T").replace(":", "")
        self.keys = KeyStore(spark, f"{self.path}/customer_keys")
        self.releases = Releases(spark, self.path)
        self.tables: list[str] = []

    def publish(self, table: str, df: DataFrame) -> DataFrame:
        self.tables.append(table)
        return publish_table(df, f"{self.path}/{table}", version=self.run_id)

    def run(self, root: str, as_of: str | None = None, until: str | None = None) -> DataFrame:
        """Load every table from the landed feeds under ``root``, release them and return the profile.

        The profile describes customers at ``as_of``, by default the run time. ``until`` is the last landing
        day to load, by default the latest.
        """
        profile = self._load(root, as_of, until)
        self.releases.publish(self.run_id, {
            table: named_version(self.spark, f"{self.path}/{table}", self.run_id) for table in self.tables})
        return profile

    def _load(self, root: str, as_of: str | None, until: str | None) -> DataFrame:
        spark, run_ts = self.spark, self.run_ts

        def landed(feed: str) -> DataFrame:
            rows = scan_landing(spark, table_path(root, feed), feed)
            return rows if until is None else rows.where(F.col("extract_date") <= F.lit(until).cast("date"))

        customers_raw = landed("raw_customers")
        self.keys.seed(earlier_keys(spark, root))
        keys = issue_keys(self.keys, [(discovery.RETAIL, customers_raw)], run_ts, owner=self.run_id)

        customers = self.publish("disc_customer",
                                 discovery.keyed_customers(stage_feed(customers_raw), keys, run_ts))
        key_by_id = discovery.customer_key_by_id(customers)
        orders_raw = landed("raw_orders")
        orders = self.publish("disc_order", discovery.keyed_orders(orders_raw, key_by_id, run_ts))
        self.publish("disc_payment", discovery.keyed_payments(landed("raw_payments"),
                                                              key_by_id, run_ts))
        catalog = self.publish("disc_product_catalog",
                               discovery.product_catalog(landed("raw_product_catalog"), run_ts))
        self.publish("ref_customer", marts.customer_reference(keys))
        customer_summary = self.publish("sum_customer_order", summaries.customer_product_summary(orders))
        product_summary = self.publish("sum_product", summaries.product_summary(catalog, orders))
        self.publish("cons_payment_control",
                     discovery.payment_control(landed("raw_payments"), orders_raw))
        profile = self.publish("cons_customer_profile",
                               marts.profile_from_summaries(keys, customer_summary, product_summary,
                                                            as_of or run_ts))
        self.publish("data_test_results",
                     checks.data_test_results(customers_raw, orders_raw, landed("raw_payments"),
                                              profile))
        return profile


def retail_warehouse_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole retail load into a new warehouse folder and return the published profile."""
    return RetailWarehouse(spark, scratch_path(spark, "warehouse"), discovery.RUN_TS).run(root)


# Public names of the warehouse's tables, by the folders that hold them.
RELEASED_TABLES = {
    "disc_customer": "discover_customers", "disc_order": "discover_orders", "disc_payment": "discover_payments",
    "disc_product_catalog": "discover_product_catalog", "ref_customer": "customer_reference",
    "sum_customer_order": "customer_product_summary", "sum_product": "product_summary",
    "cons_payment_control": "payment_control", "cons_customer_profile": "customer_profile"}
EARLIER_RELEASE = "2024-05-31"


def warehouse_releases(spark: SparkSession, root: str, earlier: str = EARLIER_RELEASE) -> DataFrame:
    """Release the warehouse as of an earlier landing day and as of now, and report both releases' tables."""
    path = scratch_path(spark, "warehouse")
    runs = {day: RetailWarehouse(spark, path, f"{day} 00:00:00") for day in (earlier, discovery.RUN_TS[:10])}
    for day, run in runs.items():
        run.run(root, until=earlier if day == earlier else None)
    report = None
    for day, run in runs.items():
        for folder, name in RELEASED_TABLES.items():
            counted = run.releases.read(folder, run.run_id).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(day).cast("date").alias("release_date"), F.lit(name).alias("table_name"), "row_count",
                F.lit(run.run_id == run.releases.current()).alias("is_current"))
            report = counted if report is None else report.unionByName(counted)
    return report
