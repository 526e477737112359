"""Discovery layer: landed feeds renamed to standard names and keyed with surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.columns import at
from lakeloom.operators.history import latest_rows
from lakeloom.operators.keys import KeySpec, lookup_key

# Run time and the instant at which "current" versions are read, unless a caller passes others.
RUN_TS = "2024-07-01 00:00:00"

# Key roles: retail customers by email; families by last name, whose column is masked.
RETAIL = KeySpec(domain="retail", natural_key_cols="email", key_col="customer_key")
FAMILIES = KeySpec(domain="families", natural_key_cols="last_name", key_col="family_key", mask=True)


def keyed_customers(staged_customers: DataFrame, keys: DataFrame, run_ts: str = RUN_TS) -> DataFrame:
    """Every staged customer row with its retail key (-1 if none) and the load time first."""
    cols = staged_customers.columns
    keyed = lookup_key(staged_customers, keys, RETAIL)
    return keyed.select("customer_key", at(run_ts).alias("customer_update_dttm"), *cols)


def customer_key_by_id(customers: DataFrame) -> DataFrame:
    """One key per source customer id, so that joins on the id never multiply rows.

    The key comes from the id's latest extract; if that extract holds rows with different keys,
    the smallest wins.
    """
    return latest_rows(customers, ["id"], [F.col("extract_date"), -F.col("customer_key")],
                       ["customer_key"])


def keyed_orders(orders: DataFrame, key_by_id: DataFrame, run_ts: str = RUN_TS,
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Orders under standard names with the ordering customer's key (NULL when unknown).

    ``keep`` carries extra landed columns (such as ``extract_date``) after the standard ones.
    """
    lookup = key_by_id.select(F.col("id").alias("_cid"), "customer_key")
    joined = orders.join(lookup, orders["customer_id"] == F.col("_cid"), "left")
    return joined.select(
        F.col("id").alias("order_key"), at(run_ts).alias("order_update_dttm"), "customer_key",
        F.col("product_code").alias("product_cd"), "order_status", "checkout_sum",
        "delivery_address", "unit_price", "quantity", F.col("order_tstmp").alias("order_dttm"),
        *keep)


def keyed_payments(payments: DataFrame, key_by_id: DataFrame, run_ts: str = RUN_TS) -> DataFrame:
    """Payments under standard names with the key of the payment's own customer id."""
    lookup = key_by_id.select(F.col("id").alias("_cid"), "customer_key")
    joined = payments.join(lookup, payments["customer_id"] == F.col("_cid"), "left")
    return joined.select(
        F.col("id").alias("payment_key"), at(run_ts).alias("payment_update_dttm"),
        "payment_amount", "customer_key", F.col("order_id").alias("order_key"),
        F.col("payment_tstmp").alias("payment_dttm"))


def product_catalog(catalog: DataFrame, run_ts: str = RUN_TS) -> DataFrame:
    """Catalogue rows under standard names; validity dates are carried, not applied."""
    return catalog.select(F.col("product_code").alias("product_cd"),
                          at(run_ts).alias("order_update_dttm"), "product_name", "unit_price",
                          "start_date", "end_date")


def latest_order_rows(orders: DataFrame) -> DataFrame:
    """Each order id's row from its latest extract (one of them if that extract differs)."""
    keep = ["order_tstmp", "checkout_sum", "order_status", "extract_date"]
    return latest_rows(orders, ["id"], ["extract_date", "order_status", "checkout_sum", "order_tstmp"],
                       keep)


def beside_orders(payments: DataFrame, latest: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each payment beside the time, checkout sum and status of its order in ``latest_order_rows``."""
    order = latest.select(F.col("id").alias("_oid"), F.col("order_tstmp").alias("order_dttm"),
                          F.col("checkout_sum").alias("order_checkout_sum"), "order_status")
    joined = payments.join(order, payments["order_id"] == F.col("_oid"), "left")
    return joined.select(F.col("payment_tstmp").alias("payment_dttm"), "order_dttm",
                         "payment_amount", "order_checkout_sum", "order_status",
                         F.col("id").alias("source_system_payment_id"),
                         *[payments[c] for c in keep])


def payment_control(payments: DataFrame, orders: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each landed payment beside its order's time, checkout sum and status.

    Orders are reduced to one row per id first, so re-delivered orders never multiply payments.
    ``keep`` carries extra payment columns (such as ``extract_date``) at the end.
    """
    return beside_orders(payments, latest_order_rows(orders), keep)
