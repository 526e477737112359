"""Who is who: surrogate keys that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.components import linked_groups
from lakeloom.plans.discovery import RETAIL
from lakeloom.plans.marts import retail_keys


def identity_groups(customers: DataFrame, keys: DataFrame) -> DataFrame:
    """Per retail key with a landed email: the person it belongs to and how many keys that person has.

    Customer ids that ever shared an email are one person, directly or through other ids, named by the
    smallest id. Emails compare as natural keys do; missing ones link nothing. Each email links its ids to
    its smallest one, so an email that very many ids share adds one link per id.
    """
    known = customers.select("id", RETAIL.natural_key().alias("email")).where("email != '' and id is not null").distinct()
    least = known.groupBy("email").agg(F.min("id").alias("_least"))
    links = known.join(least, "email").select(F.col("id").alias("a"), F.col("_least").alias("b"))
    groups = linked_groups(links)
    persons = least.join(groups, F.col("_least") == F.col("node"), "left").select(
        "email", F.coalesce("group", "_least").alias("person_id"))
    owned = retail_keys(keys).join(persons, F.col("customer_nk") == F.col("email")).select("customer_key", "person_id")
    return owned.join(owned.groupBy("person_id").agg(F.count(F.lit(1)).alias("key_count")), "person_id").select(
        "customer_key", "person_id", "key_count")
