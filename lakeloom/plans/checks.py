"""Data tests and validations of the landed feeds and the profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.columns import code_form, first_non_latin, has_non_latin
from lakeloom.operators.quality import check_unique, count_failures
from lakeloom.plans.discovery import latest_order_rows

# Values the source systems are meant to send.
ORDER_STATUSES = ["placed", "shipped", "completed", "return_pending", "returned"]
PAYMENT_METHODS = ["credit_card", "coupon", "bank_transfer", "gift_card"]


def duplicate_ids(df: DataFrame, count_extracts: bool = False) -> DataFrame:
    """Non-NULL ids on two or more rows, with the row count (and distinct extract days)."""
    extra = {"extract_count": F.count_distinct("extract_date")} if count_extracts else None
    return check_unique(df, "id", extra)


def duplicate_codes(catalog: DataFrame) -> DataFrame:
    """Normalized catalogue codes held by two or more rows, with their distinct spellings."""
    return (catalog.groupBy(code_form("product_code").alias("product_cd"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("product_code").alias("spellings"))
            .where(F.col("row_count") > 1))


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose non-NULL customer id names no landed customer."""
    ids = customers.select(F.col("id").alias("_cid")).distinct()
    return (orders.where(F.col("customer_id").isNotNull())
            .join(ids, F.col("customer_id") == F.col("_cid"), "left_anti")
            .select("id", "customer_id", "order_tstmp", "extract_date"))


def orphan_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Payments without an order id, or naming no landed order, with the reason."""
    ids = orders.select(F.col("id").alias("_oid")).distinct()
    unknown = (payments.where(F.col("order_id").isNotNull())
               .join(ids, F.col("order_id") == F.col("_oid"), "left_anti")
               .withColumn("reason", F.lit("unknown order")))
    missing = payments.where(F.col("order_id").isNull()).withColumn("reason", F.lit("no order id"))
    return (missing.unionByName(unknown)
            .select("id", "order_id", "payment_amount", "payment_tstmp", "extract_date", "reason"))


def uncatalogued_products(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Order product codes with no exact catalogue match, and whether their normalized form has one."""
    exact = catalog.select(F.col("product_code").alias("_c")).distinct()
    normal = catalog.select(code_form("product_code").alias("_n")).distinct()
    per_code = (orders.where(F.col("product_code").isNotNull()).groupBy("product_code")
                .agg(F.count(F.lit(1)).alias("order_rows"),
                     F.sum("quantity").cast("long").alias("quantity_sum")))
    missing = per_code.join(exact, F.col("product_code") == F.col("_c"), "left_anti")
    return (missing.join(normal, code_form("product_code") == F.col("_n"), "left")
            .select("product_code", "order_rows", "quantity_sum",
                    F.col("_n").isNotNull().alias("normalized_match")))


def normalized_codes(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every distinct code on orders or in the catalogue with its comparison form and origins."""
    codes = (orders.select("product_code", F.lit(False).alias("_cat"), F.lit(True).alias("_ord"))
             .unionByName(catalog.select("product_code", F.lit(True).alias("_cat"), F.lit(False).alias("_ord")))
             .where(F.col("product_code").isNotNull())
             .groupBy("product_code").agg(F.max("_cat").alias("in_catalogue"), F.max("_ord").alias("on_orders")))
    return codes.select("product_code", code_form("product_code").alias("product_cd"),
                        has_non_latin("product_code").alias("non_latin"), "in_catalogue", "on_orders")


def non_latin_names(catalog: DataFrame) -> DataFrame:
    """Catalogue (code, name) pairs whose name holds a character outside Latin-1."""
    return (catalog.where(has_non_latin("product_name"))
            .groupBy("product_code", "product_name").agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("first_char", first_non_latin("product_name")))


def order_violations(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with the names of the rules they fail, in rule order (empty list when valid)."""
    ids = customers.select(F.col("id").alias("_cid")).distinct()
    checked = orders.join(ids, F.col("customer_id") == F.col("_cid"), "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("customer_id").isNull(), F.lit("missing_customer")),
        F.when(F.col("customer_id").isNotNull() & F.col("_cid").isNull(), F.lit("unknown_customer")),
        F.when(F.col("order_status").isNotNull() & ~F.col("order_status").isin(ORDER_STATUSES),
               F.lit("unlisted_status"))))
    return checked.withColumn("reasons", reasons).drop("_cid")


def order_balance(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order id, paid against charged: payments summed per order before the join."""
    latest = latest_order_rows(orders).select(F.col("id").alias("order_id"), "checkout_sum", "order_status")
    paid = (payments.where(F.col("order_id").isNotNull()).distinct().groupBy("order_id")
            .agg(F.count_distinct("id").alias("payment_count"),
                 F.sum("payment_amount").alias("_paid")))
    joined = latest.join(paid, "order_id", "left")
    paid_amount = F.coalesce(F.col("_paid"), F.lit(0)).cast("decimal(28,2)")
    return joined.select("order_id", "checkout_sum", "order_status",
                         F.coalesce("payment_count", F.lit(0)).cast("long").alias("payment_count"),
                         paid_amount.alias("paid_amount"),
                         (paid_amount - F.col("checkout_sum")).cast("decimal(29,2)").alias("balance"))


def data_test_results(customers: DataFrame, orders: DataFrame, payments: DataFrame,
                      profile: DataFrame) -> DataFrame:
    """One row per declared data test with its failure count; each table is read once."""
    results = {
        "customers": count_failures(customers, ["id"], ["id"]),
        "orders": count_failures(orders, ["id"], ["id"], {"order_status": ORDER_STATUSES}),
        "payments": count_failures(payments, ["id"], ["id"], {"payment_method": PAYMENT_METHODS}),
        "customer_profile": count_failures(profile, ["customer_key"], ["customer_key"]),
    }
    out = None
    for table, counted in results.items():
        rows = counted.select(F.concat(F.lit(f"{table}."), "test").alias("test_name"), "failures",
                              (F.col("failures") == 0).alias("passed"))
        out = rows if out is None else out.unionByName(rows)
    return out


def late_landings(feeds: dict[str, tuple[DataFrame, str]], allowed_days: int = 1) -> DataFrame:
    """Per feed and landing day: rows, rows landed more than ``allowed_days`` after their event,
    and the largest delay in days. ``feeds`` maps a feed name to (rows, event-time column).
    Rows without an event time are counted but never late."""
    out = None
    for name, (df, event_col) in feeds.items():
        delay = F.datediff(F.col("extract_date"), F.to_date(event_col))
        report = (df.groupBy("extract_date")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.count(F.when(delay > allowed_days, True)).alias("late_rows"),
                       F.max(delay).alias("max_days_late"))
                  .select(F.lit(name).alias("feed"), "extract_date", "rows", "late_rows",
                          F.col("max_days_late").cast("int").alias("max_days_late")))
        out = report if out is None else out.unionByName(report)
    return out
