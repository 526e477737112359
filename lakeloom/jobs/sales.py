"""Jobs that build the sales marts: the star schema, price and value histories and the monthly report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.jobs.history import customer_status_timeline
from lakeloom.jobs.tables import issued_keys, landed, staged
from lakeloom.plans import sales as plan
from lakeloom.plans.discovery import customer_key_by_id, keyed_customers
from lakeloom.plans.images import customer_image_history
from lakeloom.session import scratch_path
from lakeloom.sources.lake import publish_table


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Price timeline of each product, merged from the catalogue's validity days with gaps kept."""
    return plan.price_history(landed(spark, root, "raw_product_catalog"))


def customer_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Surrogate key, name, masked email and account state of each customer over time."""
    return plan.customer_dimension(customer_image_history(staged(spark, root, "raw_customers")), customer_status_timeline(spark, root),
                                   issued_keys(spark, root))


def sales_star_schema(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Publish both dimensions and then the order fact that points to their versions; returns the fact."""
    path = path or scratch_path(spark, "sales")
    customers = publish_table(customer_dimension(spark, root), f"{path}/dim_customer")
    prices = publish_table(product_price_history(spark, root), f"{path}/dim_product")
    return publish_table(plan.order_fact(landed(spark, root, "raw_orders"), customers, prices), f"{path}/fact_order")


def monthly_product_sales(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and returns per month and product, with the share of the month and the month before."""
    return plan.monthly_product_sales(landed(spark, root, "raw_orders"))


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    """Orders and spend to date of each customer after every order."""
    keys = customer_key_by_id(keyed_customers(staged(spark, root, "raw_customers"), issued_keys(spark, root)))
    return plan.lifetime_value(landed(spark, root, "raw_orders"), keys)


def match_orphan_payments(spark: SparkSession, root: str) -> DataFrame:
    """The open order that each payment without a valid order id most likely settles."""
    return plan.match_orphans(landed(spark, root, "raw_payments"), landed(spark, root, "raw_orders"))
