"""Jobs over landed feeds: staging, registration, previews and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.columns import natural_key
from lakeloom.jobs.tables import landed, staged, table_path
from lakeloom.operators.sampling import limit_rows, sample_rows
from lakeloom.plans.images import latest_customer_rows
from lakeloom.sources.landing import landing_inventory, register_feed, scan_landing

# Names under which the four landed feeds are registered.
FEED_NAMES = {"orders": "raw_orders", "payments": "raw_payments", "customers": "raw_customers",
              "product_catalog": "raw_product_catalog"}


def stage_orders(spark: SparkSession, root: str) -> DataFrame:
    """Landed order rows as they are, with landing file and landing timestamp."""
    return staged(spark, root, "raw_orders")


def stage_customers(spark: SparkSession, root: str) -> DataFrame:
    """Landed customer rows as they are, with landing file and landing timestamp."""
    return staged(spark, root, "raw_customers")


def stage_payments(spark: SparkSession, root: str) -> DataFrame:
    """Landed payment rows as they are, with landing file and landing timestamp."""
    return staged(spark, root, "raw_payments")


def stage_product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Landed catalogue rows as they are, with landing file and landing timestamp."""
    return staged(spark, root, "raw_product_catalog")


def register_landing_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Register the four feeds by name and report each landing file's row count."""
    out = None
    for name, feed in FEED_NAMES.items():
        registered = register_feed(spark, name, table_path(root, feed), feed)
        inventory = landing_inventory(registered, name)
        out = inventory if out is None else out.unionByName(inventory)
    return out


def natural_keys(spark: SparkSession, root: str) -> DataFrame:
    """Composite natural key (first name, last name, email) of every landed customer row."""
    customers = landed(spark, root, "raw_customers")
    return customers.select("id", "extract_date",
                            natural_key(["first_name", "last_name", "email"]).alias("natural_key"))


def preview_orders(spark: SparkSession, root: str, n: int | None = 100) -> DataFrame:
    """Any ``n`` landed order rows."""
    return limit_rows(landed(spark, root, "raw_orders"), n)


def sample_customers(spark: SparkSession, root: str, n: int = 1000, seed: int = 0) -> DataFrame:
    """A repeatable random sample of ``n`` landed customer rows."""
    place = F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")
    customers = scan_landing(spark, table_path(root, "raw_customers"), "raw_customers", *place)
    return sample_rows(customers, n, seed, ["_file", "_row"])


def customer_current_rows(spark: SparkSession, root: str) -> DataFrame:
    """Latest landed attributes of each source customer id."""
    return latest_customer_rows(landed(spark, root, "raw_customers"))
