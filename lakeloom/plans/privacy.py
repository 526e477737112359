"""Personal data in the warehouse: where identifiers still appear, and erasure of departed customers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.columns import END_OF_TIME, at, natural_key
from lakeloom.operators.keys import KeySpec
from lakeloom.plans.discovery import RETAIL
from lakeloom.plans.images import status_timeline
from lakeloom.sources.loads import LoadedTables

ERASED = "ERASED-"


def exposed_identifiers(tables: Mapping[str, DataFrame], keys: DataFrame, roles: Sequence[KeySpec]) -> DataFrame:
    """Per table, text column and key domain: rows that hold an identifier, and keys found that way.

    Identifiers are the non-empty natural keys of ``roles``; a value counts when it is one as a whole, without
    blanks around it. Each table is read once. Equal values are counted before they are compared, so a
    value on very many rows is compared once.
    """
    domains = [role.domain for role in roles]
    identifiers = keys.where(F.col("domain_cd").isin(domains) & (F.col("customer_nk") != "")).select(
        F.col("customer_nk").alias("_nk"), "domain_cd", "customer_key")
    spark, values, cells = keys.sparkSession, None, []
    for table, rows in tables.items():
        columns = [field.name for field in rows.schema.fields if isinstance(field.dataType, T.StringType)]
        cells += [(table, column, domain) for column in columns for domain in domains]
        named = F.array(*(F.struct(F.lit(c).alias("column_name"), F.trim(F.col(c)).alias("_value")) for c in columns))
        counted = (rows.select(F.inline(named)).where(F.col("_value") != "").groupBy("column_name", "_value")
                   .agg(F.count(F.lit(1)).alias("_rows")).withColumn("table_name", F.lit(table)))
        values = counted if values is None else values.unionByName(counted)
    found = (values.join(identifiers, F.col("_value") == F.col("_nk")).groupBy("table_name", "column_name", "domain_cd")
             .agg(F.sum("_rows").alias("exposed_rows"), F.count_distinct("customer_key").alias("exposed_keys")))
    names = ["table_name", "column_name", "domain_cd"]
    return spark.createDataFrame(cells, ", ".join(f"{name} string" for name in names)).join(found, names, "left").select(
        *names, *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("exposed_rows", "exposed_keys")))


def departed_customers(events: DataFrame) -> DataFrame:
    """Ids of customers whose account is closed for good."""
    return status_timeline(events).where((F.col("valid_to") == at(END_OF_TIME)) & (F.col("state") == "closed")).select(
        F.col("customer_id").alias("id"))


class CustomerRecords:
    """Stored customers, orders and keys, from which personal data can be erased.

    All three tables change in one load, so a stop leaves emails and natural keys matching, and a rerun
    erases what is left. Surrogate keys never change, so every summary stays as it was.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.tables = LoadedTables(spark, path, {
            "raw_customers": ["id"], "raw_orders": ["customer_id"], "customer_keys": ["customer_key"]})

    def store(self, customers: DataFrame, orders: DataFrame, keys: DataFrame) -> None:
        with self.tables.load() as load:
            for name, rows in (("raw_customers", customers), ("raw_orders", orders), ("customer_keys", keys)):
                load.write(name, rows)

    def erase(self, subjects: DataFrame) -> DataFrame:
        """Erase the customers with an ``id`` in ``subjects``; returns how many values of each column went.

        Names and delivery addresses become NULL. An email that nobody else has becomes a mark with its
        surrogate key, with the customers and in the key table. Values erased before stay and do not count.
        The load holds the subjects' rows only; folding it removes the old values from storage.
        """
        customers, orders, keys = (self.tables.read(name) for name in ("raw_customers", "raw_orders", "customer_keys"))
        subjects = subjects.select(F.col("id").alias("_subject")).distinct()
        email = natural_key("email")
        owners = customers.select("id", email.alias("_email")).where("_email != ''").distinct().join(
            subjects, F.col("id") == F.col("_subject"), "left")
        own = owners.groupBy("_email").agg(F.every(F.col("_subject").isNotNull()).alias("_own")).where("_own")
        retail = keys.where(F.col("domain_cd") == RETAIL.domain)
        marks = own.join(retail, F.col("_email") == F.col("customer_nk")).select(
            "_email", F.concat(F.lit(ERASED), F.col("customer_key")).alias("_mark"))

        hidden = F.lit(None).cast("string")
        changed = {
            "raw_customers": customers.join(subjects, F.col("id") == F.col("_subject")).join(
                marks, email == F.col("_email"), "left").withColumns({
                    "_new": F.struct(hidden.alias("first_name"), hidden.alias("last_name"),
                                     F.coalesce("_mark", "email").alias("email"))}),
            "raw_orders": orders.join(subjects, F.col("customer_id") == F.col("_subject")).withColumn(
                "_new", F.struct(hidden.alias("delivery_address"))),
            "customer_keys": retail.join(marks, F.col("customer_nk") == F.col("_email")).withColumn(
                "_new", F.struct(F.col("_mark").alias("customer_nk")))}
        columns = {"raw_customers": customers.columns, "raw_orders": orders.columns, "customer_keys": keys.columns}
        report = None
        for table, rows in changed.items():
            names = rows.schema["_new"].dataType.fieldNames()
            counts = [F.struct(F.lit(name).alias("column_name"), F.count_if(
                F.col(name).isNotNull() & ~F.col(name).eqNullSafe(F.col("_new")[name])).alias("erased_values")) for name in names]
            counted = rows.agg(F.array(*counts).alias("_counts")).select(F.lit(table).alias("table_name"), F.inline("_counts"))
            report = counted if report is None else report.unionByName(counted)
        # What went is counted before it goes: fifteen cells at most.
        report = report.sparkSession.createDataFrame(report.collect(), report.schema)
        with self.tables.load() as load:
            for table, rows in changed.items():
                names = rows.schema["_new"].dataType.fieldNames()
                load.write(table, rows.select(*(F.col("_new")[c].alias(c) if c in names else F.col(c) for c in columns[table])))
        self.tables.fold()
        self.tables.remove_folded()
        return report
