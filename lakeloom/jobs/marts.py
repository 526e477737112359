"""Jobs that build the consumption marts: favourites, suggestions, value, tenure and the profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.jobs.tables import issued_keys, landed, staged
from lakeloom.operators.ranking_approx import approximate_percent_rank
from lakeloom.plans import marts as plan
from lakeloom.plans import summaries
from lakeloom.plans.discovery import (
    RETAIL,
    customer_key_by_id,
    keyed_customers,
    keyed_orders,
    product_catalog,
)
from lakeloom.session import scratch_path
from lakeloom.sources.lake import publish_table

PROFILE_DESCRIPTION = ("Customer profile: per retail customer, sentences on the last order, tenure, "
                       "value score, favourite products and products to try.")
PROFILE_COLUMN_DESCRIPTIONS = {
    "customer_key": "Retail surrogate key of the customer",
    "last_order": "Days since the customer's latest order",
    "customer_since": "Months between the customer's first and latest orders",
    "customer_value": "Spend score out of ten among all customers",
    "customer_favourite_products": "The customer's own top products",
    "everyonelse_favourite_products": "Products the customer never ordered, by overall popularity",
}


class RetailModel:
    """The keyed inputs of the marts, computed once and shared by every mart of one run."""

    def __init__(self, spark: SparkSession, root: str, history: bool = False):
        self.keys = issued_keys(spark, root, (RETAIL,))
        customers = keyed_customers(staged(spark, root, "raw_customers"), self.keys)
        key_by_id = customer_key_by_id(customers)
        orders = keyed_orders(landed(spark, root, "raw_orders"), key_by_id, keep=("extract_date",))
        raw_catalog = landed(spark, root, "raw_product_catalog")
        if history:
            self.customer_summary = summaries.customer_product_summary_history(orders)
            catalog = raw_catalog.select(raw_catalog["product_code"].alias("product_cd"),
                                         "product_name", "extract_date")
            self.product_summary = summaries.product_summary_history(catalog, orders)
        else:
            self.customer_summary = summaries.customer_product_summary(orders)
            self.product_summary = summaries.product_summary(product_catalog(raw_catalog), orders)
        self.customer_summary = self.customer_summary.persist()
        self.product_summary = self.product_summary.persist()

    def customers(self) -> DataFrame:
        return plan.retail_keys(self.keys).select("customer_key")


def favourite_products(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, names of their three lowest-ranked current products."""
    m = RetailModel(spark, root)
    return plan.favourite_products(m.customer_summary, m.product_summary)


def favourite_products_most_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, names of their three most ordered current products."""
    m = RetailModel(spark, root)
    return plan.favourite_products(m.customer_summary, m.product_summary, descending=True)


def recommend_untried_products(spark: SparkSession, root: str) -> DataFrame:
    """Per retail customer, the least ordered current products they never ordered."""
    m = RetailModel(spark, root)
    return plan.recommend_untried(m.customers(), m.customer_summary, m.product_summary)


def recommend_untried_most_ordered(spark: SparkSession, root: str) -> DataFrame:
    """Per retail customer, the most ordered current products they never ordered."""
    m = RetailModel(spark, root)
    return plan.recommend_untried(m.customers(), m.customer_summary, m.product_summary, descending=True)


def customer_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, days since the latest order period and months of tenure."""
    return plan.customer_timeline(RetailModel(spark, root).customer_summary)


def customer_value_rank(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, current spend, its exact percent rank and a score out of ten."""
    return plan.customer_value(RetailModel(spark, root).customer_summary)


def customer_value_rank_approx(spark: SparkSession, root: str) -> DataFrame:
    """Per customer, current spend and its percent rank within 0.01, from a quantile sketch."""
    summary = RetailModel(spark, root).customer_summary
    spend = plan.customer_spend(summary)
    return approximate_percent_rank(spend, "customer_value_amt", "value_rank")


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Flagship profile from single-load summaries, favourites and suggestions by least ordered."""
    m = RetailModel(spark, root)
    return plan.profile_from_summaries(m.keys, m.customer_summary, m.product_summary)


def customer_profile_most_ordered(spark: SparkSession, root: str) -> DataFrame:
    """The profile with favourites and suggestions taken from the most ordered products."""
    m = RetailModel(spark, root)
    return plan.profile_from_summaries(m.keys, m.customer_summary, m.product_summary, descending=True)


def customer_profile_from_history(spark: SparkSession, root: str) -> DataFrame:
    """The profile read from daily-loaded valid-time histories of both summaries."""
    m = RetailModel(spark, root, history=True)
    return plan.profile_from_summaries(m.keys, m.customer_summary, m.product_summary)


def publish_customer_profile(spark: SparkSession, root: str, name: str = "customer_profile",
                             path: str | None = None) -> DataFrame:
    """Publish the profile as a new version of a described lake table and read it back.

    ``name`` is looked up in the session's current database unless it names one.
    """
    if "." not in name:
        name = f"{spark.catalog.currentDatabase()}.{name}"
    return publish_table(customer_profile(spark, root), path or scratch_path(spark, "cons_customer_profile"), name=name,
                         description=PROFILE_DESCRIPTION, column_descriptions=PROFILE_COLUMN_DESCRIPTIONS)
