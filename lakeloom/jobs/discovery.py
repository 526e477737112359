"""Jobs that build and publish the discovery tables and the payment control table.

``path`` is the table's folder: publishing there again replaces what readers see. By default each call
publishes a table of its own in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.jobs.tables import issued_keys, landed, staged
from lakeloom.plans import discovery as plan
from lakeloom.session import scratch_path
from lakeloom.sources.lake import publish_table


def keyed_customer_table(spark: SparkSession, root: str, run_ts: str = plan.RUN_TS) -> DataFrame:
    keys = issued_keys(spark, root, (plan.RETAIL,), run_ts)
    return plan.keyed_customers(staged(spark, root, "raw_customers"), keys, run_ts)


def keyed_order_table(spark: SparkSession, root: str, run_ts: str = plan.RUN_TS,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    key_by_id = plan.customer_key_by_id(keyed_customer_table(spark, root, run_ts))
    return plan.keyed_orders(landed(spark, root, "raw_orders"), key_by_id, run_ts, keep)


def discover_customers(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Keyed customer table, published as a new version of a lake table."""
    return publish_table(keyed_customer_table(spark, root), path or scratch_path(spark, "disc_customer"))


def discover_orders(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Keyed order table, published as a new version of a lake table."""
    return publish_table(keyed_order_table(spark, root), path or scratch_path(spark, "disc_order"))


def discover_payments(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Keyed payment table, published as a new version of a lake table."""
    key_by_id = plan.customer_key_by_id(keyed_customer_table(spark, root))
    payments = plan.keyed_payments(landed(spark, root, "raw_payments"), key_by_id)
    return publish_table(payments, path or scratch_path(spark, "disc_payment"))


def discover_product_catalog(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Catalogue under standard names, published as a new version of a lake table."""
    return publish_table(plan.product_catalog(landed(spark, root, "raw_product_catalog")),
                         path or scratch_path(spark, "disc_product_catalog"))


def payment_control(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Each landed payment beside its order, published as a new version of a lake table."""
    control = plan.payment_control(landed(spark, root, "raw_payments"), landed(spark, root, "raw_orders"))
    return publish_table(control, path or scratch_path(spark, "cons_payment_control"))
