"""Jobs about personal data: the audit of exposed identifiers and the erasure of departed customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.jobs.tables import issued_keys, landed, staged
from lakeloom.operators.history import valid_at
from lakeloom.operators.keys import light_integrate
from lakeloom.plans import privacy as plan
from lakeloom.plans.discovery import FAMILIES, RETAIL, customer_key_by_id, keyed_customers, keyed_orders
from lakeloom.plans.images import customer_image_history
from lakeloom.plans.marts import AS_OF, customer_reference
from lakeloom.session import scratch_path


def personal_data_audit(spark: SparkSession, root: str) -> DataFrame:
    """Where emails and last names of known customers appear as plain text, from landing to reference."""
    keys = issued_keys(spark, root, (RETAIL, FAMILIES))
    customers = staged(spark, root, "raw_customers")
    keyed = keyed_customers(customers, keys)
    current = light_integrate(valid_at(customer_image_history(customers), AS_OF), keys, [RETAIL, FAMILIES])
    orders = landed(spark, root, "raw_orders")
    tables = {
        "raw_customers": landed(spark, root, "raw_customers"), "raw_orders": orders,
        "raw_payments": landed(spark, root, "raw_payments"), "discover_customers": keyed,
        "discover_orders": keyed_orders(orders, customer_key_by_id(keyed)),
        "light_integrated_customers": current.select("id", "first_name", "email", "customer_key", "family_key"),
        "customer_reference": customer_reference(keys)}
    return plan.exposed_identifiers(tables, keys, (RETAIL, FAMILIES))


def erase_customer_data(spark: SparkSession, root: str, subjects: list[int] | None = None,
                        path: str | None = None) -> DataFrame:
    """Erase the personal data of customers, by default all whose account is closed, and count what went.

    ``path`` is the folder of the stored records; a new one is filled from the landed feeds first.
    """
    records = plan.CustomerRecords(spark, path or scratch_path(spark, "customer_records"))
    if not records.tables.loads():
        records.store(landed(spark, root, "raw_customers"), landed(spark, root, "raw_orders"), issued_keys(spark, root))
    if subjects is None:
        chosen = plan.departed_customers(landed(spark, root, "customer_status_changes"))
    else:
        chosen = spark.createDataFrame([(i,) for i in subjects], "id long")
    return records.erase(chosen).select("table_name", "column_name", F.col("erased_values").cast("long"))
