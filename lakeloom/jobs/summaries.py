"""Jobs that build the customer-product and product summaries and their histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.columns import END_OF_TIME, at
from lakeloom.jobs.discovery import keyed_order_table
from lakeloom.jobs.history import customer_image, landed_by_then
from lakeloom.jobs.tables import landed
from lakeloom.operators.history import valid_at
from lakeloom.plans import summaries as plan
from lakeloom.plans.discovery import product_catalog
from lakeloom.plans.marts import AS_OF, product_popularity
from lakeloom.plans.summary_store import CustomerSummaryHistory, ProductSummaryHistory
from lakeloom.session import scratch_path

# Default instant for reading a summary as it stood in the past.
PAST_INSTANT = "2023-06-30 00:00:00"


def customer_product_summary(spark: SparkSession, root: str) -> DataFrame:
    """Single-load customer-product summary, one open period per key."""
    return plan.customer_product_summary(keyed_order_table(spark, root))


def _orders_without_keys(spark: SparkSession, root: str) -> DataFrame:
    """Landed orders under standard names, for summaries that no customer key enters."""
    return landed(spark, root, "raw_orders").withColumnsRenamed(
        {"product_code": "product_cd", "order_tstmp": "order_dttm"})


def product_summary(spark: SparkSession, root: str) -> DataFrame:
    """Single-load product summary, starting from the catalogue."""
    catalog = product_catalog(landed(spark, root, "raw_product_catalog"))
    orders = _orders_without_keys(spark, root)
    return plan.product_summary(catalog, orders)


def customer_summary_store(spark: SparkSession, root: str) -> CustomerSummaryHistory:
    """The stored customer-product summary history after the backlog and the latest extract."""
    orders = keyed_order_table(spark, root, keep=("extract_date",))
    store = CustomerSummaryHistory(spark, scratch_path(spark, "sum_customer_product"))
    for landed_so_far in landed_by_then(orders):
        store.load(landed_so_far)
    return store


def customer_product_summary_history(spark: SparkSession, root: str) -> DataFrame:
    """Customer-product summary history over one load per order extract day."""
    return customer_summary_store(spark, root).history()


def _catalog_with_landing(spark: SparkSession, root: str) -> DataFrame:
    raw = landed(spark, root, "raw_product_catalog")
    return raw.select(F.col("product_code").alias("product_cd"), "product_name", "extract_date")


def product_summary_store(spark: SparkSession, root: str) -> ProductSummaryHistory:
    """The stored product summary history after the backlog and the latest extract."""
    orders = _orders_without_keys(spark, root)
    catalog = _catalog_with_landing(spark, root)
    store = ProductSummaryHistory(spark, scratch_path(spark, "sum_product"))
    for landed_so_far in landed_by_then(orders):
        store.load(catalog, landed_so_far)
    return store


def product_summary_history(spark: SparkSession, root: str) -> DataFrame:
    """Product summary history over one load per order extract day."""
    return product_summary_store(spark, root).history()


def fold_stored_histories(spark: SparkSession, root: str) -> DataFrame:
    """Fold the loads of each stored history into one and report the histories as readers see them."""
    stores = {
        "customer_source_image_history": (customer_image(spark, root), ["id"]),
        "customer_product_summary_history": (customer_summary_store(spark, root), ["customer_key", "product_cd"]),
        "product_summary_history": (product_summary_store(spark, root), ["product_cd", "product_name"])}
    report = None
    for name, (store, keys) in stores.items():
        store.tables.fold()
        store.tables.remove_folded()
        counted = store.history().agg(
            F.count(F.lit(1)).alias("version_count"), F.count_distinct(F.struct(*keys)).alias("key_count"),
            F.count_if(F.col("valid_to") == at(END_OF_TIME)).alias("open_count"))
        rows = counted.select(F.lit(name).alias("table_name"), "version_count", "key_count", "open_count")
        report = rows if report is None else report.unionByName(rows)
    return report


def customer_product_summary_as_of(spark: SparkSession, root: str, t: str = PAST_INSTANT) -> DataFrame:
    """The customer-product summary as it stood at instant ``t``."""
    orders = keyed_order_table(spark, root, keep=("extract_date",))
    return valid_at(plan.customer_product_summary_history(orders), t)


def product_summary_as_of(spark: SparkSession, root: str, t: str = PAST_INSTANT) -> DataFrame:
    """The product summary as it stood at instant ``t``."""
    history = plan.product_summary_history(_catalog_with_landing(spark, root), _orders_without_keys(spark, root))
    return valid_at(history, t)


def product_popularity_rank(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Current products ranked by ordered quantity, ascending and descending."""
    return product_popularity(product_summary(spark, root), as_of)
