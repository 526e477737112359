"""Jobs that issue and use surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.jobs.tables import earlier_keys, issued_keys, landed, staged
from lakeloom.operators.history import valid_at
from lakeloom.operators.keys import light_integrate
from lakeloom.plans.discovery import FAMILIES, RETAIL
from lakeloom.plans.identity import identity_groups
from lakeloom.plans.images import customer_image_history
from lakeloom.plans.marts import AS_OF, customer_reference as reference


def issue_customer_keys(spark: SparkSession, root: str) -> DataFrame:
    """Issue retail keys for new customer emails; returns the whole key table afterwards."""
    return issued_keys(spark, root, (RETAIL,))


def issue_keys_multi_domain(spark: SparkSession, root: str) -> DataFrame:
    """Issue keys for retail customers (email) and families (last name) in one key table."""
    return issued_keys(spark, root, (RETAIL, FAMILIES))


def customers_without_key(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys of landed customers that have no retail key yet: the next load's candidates."""
    customers = landed(spark, root, "raw_customers").withColumn("customer_nk", RETAIL.natural_key())
    known = earlier_keys(spark, root).where(F.col("domain_cd") == RETAIL.domain).select("customer_nk")
    return (customers.join(known, "customer_nk", "left_anti").groupBy("customer_nk")
            .agg(F.count(F.lit(1)).alias("customer_rows"), F.min("extract_date").alias("first_extract")))


def customer_reference(spark: SparkSession, root: str) -> DataFrame:
    """Every retail key with a partly masked email."""
    return reference(earlier_keys(spark, root))


def light_integrated_customers(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Current customer versions with retail and family keys, the masked last name removed."""
    current = valid_at(customer_image_history(staged(spark, root, "raw_customers")), as_of)
    keys = issued_keys(spark, root, (RETAIL, FAMILIES))
    integrated = light_integrate(current, keys, [RETAIL, FAMILIES])
    return integrated.select("id", "first_name", "email", "customer_key", "family_key")


def customer_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """The person behind every retail key, found through shared emails, and how many keys they have."""
    return identity_groups(landed(spark, root, "raw_customers"), issued_keys(spark, root))
