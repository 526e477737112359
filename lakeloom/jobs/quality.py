"""Jobs that test and validate the landed feeds and the profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeloom.jobs.marts import customer_profile
from lakeloom.jobs.tables import landed
from lakeloom.operators.quality import check_accepted_values, check_not_null
from lakeloom.plans import checks as plan
from lakeloom.session import scratch_path
from lakeloom.sources.lake import publish_table


def duplicate_order_ids(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness test on landed order ids."""
    return plan.duplicate_ids(landed(spark, root, "raw_orders"))


def duplicate_payment_ids(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness test on landed payment ids."""
    return plan.duplicate_ids(landed(spark, root, "raw_payments"))


def duplicate_customer_ids(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness test on landed customer ids, with the number of extracts involved."""
    return plan.duplicate_ids(landed(spark, root, "raw_customers"), count_extracts=True)


def duplicate_catalogue_codes(spark: SparkSession, root: str) -> DataFrame:
    """Uniqueness test on normalized catalogue codes."""
    return plan.duplicate_codes(landed(spark, root, "raw_product_catalog"))


def orders_missing_customer(spark: SparkSession, root: str) -> DataFrame:
    """Not-null test on the ordering customer."""
    return check_not_null(landed(spark, root, "raw_orders"), "customer_id")


def unlisted_order_statuses(spark: SparkSession, root: str) -> DataFrame:
    """Accepted-values test on order status."""
    return check_accepted_values(landed(spark, root, "raw_orders"), "order_status", plan.ORDER_STATUSES)


def unlisted_payment_methods(spark: SparkSession, root: str) -> DataFrame:
    """Accepted-values test on payment method."""
    return check_accepted_values(landed(spark, root, "raw_payments"), "payment_method", plan.PAYMENT_METHODS)


def orphan_orders(spark: SparkSession, root: str) -> DataFrame:
    """Landed orders whose customer id names no landed customer."""
    return plan.orphan_orders(landed(spark, root, "raw_orders"), landed(spark, root, "raw_customers"))


def orphan_payments(spark: SparkSession, root: str) -> DataFrame:
    """Landed payments that match no landed order."""
    return plan.orphan_payments(landed(spark, root, "raw_payments"), landed(spark, root, "raw_orders"))


def uncatalogued_products(spark: SparkSession, root: str) -> DataFrame:
    """Order product codes with no exact catalogue match."""
    return plan.uncatalogued_products(landed(spark, root, "raw_orders"),
                                      landed(spark, root, "raw_product_catalog"))


def normalized_product_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every product code with its comparison form."""
    return plan.normalized_codes(landed(spark, root, "raw_orders"), landed(spark, root, "raw_product_catalog"))


def non_latin_product_names(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue names holding characters outside Latin-1."""
    return plan.non_latin_names(landed(spark, root, "raw_product_catalog"))


def quarantine_invalid_orders(spark: SparkSession, root: str, clean: str | None = None,
                              quarantine: str | None = None) -> DataFrame:
    """Publish valid orders to a clean table and invalid ones, with reasons, to a quarantine table.

    ``clean`` and ``quarantine`` are the tables' paths, by default new ones in the shared folder. Both
    tables together must hold as many rows as landed.
    """
    # The feed is read whole once; the rows that leave are counted while they are written.
    orders = landed(spark, root, "raw_orders")
    checked = publish_table(plan.order_violations(orders, landed(spark, root, "raw_customers")),
                            scratch_path(spark, "checked_orders"))
    written = {"clean": Observation("clean"), "quarantined": Observation("quarantined")}

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.observe(written[name], F.count(F.lit(1)).alias("rows"))

    valid = checked.where(F.size("reasons") == 0).drop("reasons")
    invalid = checked.where(F.size("reasons") > 0).select("id", "extract_date", "location", "reasons")
    publish_table(counted(valid, "clean"), clean or scratch_path(spark, "clean_orders"))
    quarantined = publish_table(counted(invalid, "quarantined"), quarantine or scratch_path(spark, "quarantined_orders"))
    counts = orders.count(), written["clean"].get["rows"], written["quarantined"].get["rows"]
    if counts[0] != counts[1] + counts[2]:
        raise RuntimeError("landed, clean and quarantined orders do not reconcile: %d, %d, %d" % counts)
    return quarantined


def order_payment_balance(spark: SparkSession, root: str) -> DataFrame:
    """Per order, paid against charged."""
    return plan.order_balance(landed(spark, root, "raw_orders"), landed(spark, root, "raw_payments"))


def retail_data_tests(spark: SparkSession, root: str) -> DataFrame:
    """Run the declared data tests on the landed feeds and the profile."""
    return plan.data_test_results(landed(spark, root, "raw_customers"), landed(spark, root, "raw_orders"),
                                  landed(spark, root, "raw_payments"), customer_profile(spark, root))


def late_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and landing day, how many rows landed more than a day after their event."""
    return plan.late_landings({
        "orders": (landed(spark, root, "raw_orders"), "order_tstmp"),
        "payments": (landed(spark, root, "raw_payments"), "payment_tstmp"),
        "customer_status": (landed(spark, root, "customer_status_changes"), "changed_at"),
    })
