"""Reuse layer: customer-product and product summaries, as one open period or as daily history.

A single load gives each key one period that opens at its latest order. A daily load schedule
(one load per order extract day) gives a valid-time history; it is computed here in one pass
from running totals per key, which equals applying the daily loads one by one (each load's
change point is the running total up to its day, and a day without new rows for a key repeats
the previous change point, which changes nothing).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.columns import END_OF_TIME, at, code_form, cut_text
from lakeloom.operators.history import resolve_change_points, timeline

CUSTOMER_SUMMARY_COLUMNS = ["customer_key", "product_cd", "valid_from", "valid_to",
                            "customer_order_cnt", "customer_order_amt"]
PRODUCT_SUMMARY_COLUMNS = ["product_cd", "product_name", "valid_from", "valid_to",
                           "product_order_cnt", "product_order_amt"]
NAME_LENGTH = 200


def customer_product_summary(orders: DataFrame) -> DataFrame:
    """Per customer key and normalized code: distinct-quantity sum, spend and latest order.

    ``customer_order_cnt`` sums each distinct quantity once (2, 2, 3 gives 5). A NULL customer
    key is a group of its own. Every row is one period open from the latest order. Quantities are
    collected as a set, so that orders are shuffled once; ``sum_distinct`` shuffles them twice.
    """
    quantities = F.collect_set("quantity")
    return (orders.groupBy("customer_key", code_form("product_cd").alias("product_cd"))
            .agg(F.max("order_dttm").alias("valid_from"),
                 F.when(F.size(quantities) > 0, F.aggregate(quantities, F.lit(0).cast("long"), lambda total, q: total + q))
                 .alias("customer_order_cnt"),
                 F.sum("checkout_sum").cast("decimal(28,2)").alias("customer_order_amt"))
            .select("customer_key", "product_cd", "valid_from", at(END_OF_TIME).alias("valid_to"),
                    "customer_order_cnt", "customer_order_amt"))


def orders_by_code(orders: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Order totals per raw product code (and extra keys), aggregated before any join."""
    return (orders.groupBy("product_cd", *extra_keys)
            .agg(F.sum("quantity").cast("long").alias("_qty"),
                 F.count("quantity").alias("_nq"),
                 F.sum("checkout_sum").cast("decimal(28,2)").alias("_amt"),
                 F.count("checkout_sum").alias("_na"),
                 F.max("order_dttm").alias("_last")))


def product_group() -> dict[str, Column]:
    """What makes catalogue rows one product of the summary: normalized code and case-folded name."""
    return {"_group_cd": code_form("product_cd"), "_group_name": F.lower(cut_text("product_name", NAME_LENGTH))}


def _catalogue_groups(catalog: DataFrame) -> DataFrame:
    """Catalogue rows with their group: normalized code and case-folded name cut to 200."""
    return catalog.select(F.col("product_cd").alias("_code"), *(
        [F.col("extract_date")] if "extract_date" in catalog.columns else []),
        *[column.alias(name) for name, column in product_group().items()],
        cut_text("product_name", NAME_LENGTH).alias("_name"))


def product_summary(catalog: DataFrame, orders: DataFrame) -> DataFrame:
    """Per normalized code and name: ordered quantity, spend and latest order, from the catalogue.

    Each catalogue row pairs with the orders of exactly its code, so repeated catalogue rows
    multiply sums; a row without orders keeps NULL sums and a NULL period. Orders are summed
    per code before the join, which keeps the join as small as the catalogue.
    """
    return product_summary_from_totals(catalog, orders_by_code(orders))


def product_summary_from_totals(catalog: DataFrame, by_code: DataFrame) -> DataFrame:
    """The product summary from the catalogue and order totals per raw code (``orders_by_code``)."""
    groups = _catalogue_groups(catalog)
    joined = groups.join(by_code, groups["_code"] == by_code["product_cd"], "left")
    summary = (joined.groupBy("_group_cd", "_group_name")
               .agg(F.min("_name").alias("product_name"),
                    F.max("_last").alias("valid_from"),
                    F.sum("_qty").cast("long").alias("product_order_cnt"),
                    F.sum("_amt").cast("decimal(28,2)").alias("product_order_amt")))
    return summary.select(F.col("_group_cd").alias("product_cd"), "product_name", "valid_from",
                          F.when(F.col("valid_from").isNotNull(), at(END_OF_TIME)).alias("valid_to"),
                          "product_order_cnt", "product_order_amt")


def customer_product_summary_history(orders: DataFrame) -> DataFrame:
    """Valid-time history of the customer-product summary over one load per extract day.

    ``orders`` are keyed orders that still carry their raw ``extract_date``. For each key the
    running totals after each extract day with new rows form that day's change point; at an
    equal start the later day wins, and equal neighbours merge.
    """
    keyed = orders.select("customer_key", code_form("product_cd").alias("product_cd"),
                          "extract_date", "quantity", "checkout_sum", "order_dttm")
    keys = ["customer_key", "product_cd"]
    daily = (keyed.groupBy(*keys, "extract_date")
             .agg(F.max("order_dttm").alias("_last"),
                  F.sum("checkout_sum").alias("_amt")))
    first_seen = (keyed.where(F.col("quantity").isNotNull())
                  .groupBy(*keys, "quantity").agg(F.min("extract_date").alias("extract_date"))
                  .groupBy(*keys, "extract_date").agg(F.sum("quantity").alias("_new_qty")))
    cond = (daily["customer_key"].eqNullSafe(first_seen["customer_key"])
            & daily["product_cd"].eqNullSafe(first_seen["product_cd"])
            & (daily["extract_date"] == first_seen["extract_date"]))
    days = daily.join(first_seen, cond, "left").select(daily["*"], first_seen["_new_qty"])
    w = Window.partitionBy(*keys).orderBy("extract_date").rowsBetween(Window.unboundedPreceding, 0)
    points = days.select(
        *keys, "extract_date",
        F.max("_last").over(w).alias("valid_from"),
        F.sum("_new_qty").over(w).cast("long").alias("customer_order_cnt"),
        F.sum("_amt").over(w).cast("decimal(28,2)").alias("customer_order_amt"))
    payload = ["customer_order_cnt", "customer_order_amt"]
    resolved = resolve_change_points(points, keys, "valid_from", ["extract_date"], payload)
    return timeline(resolved, keys, "valid_from", payload).select(*CUSTOMER_SUMMARY_COLUMNS)


def product_summary_history(catalog: DataFrame, orders: DataFrame,
                            load_days: DataFrame | None = None) -> DataFrame:
    """Valid-time history of the product summary over one load per order extract day.

    A load on day ``d`` sees the catalogue rows and orders landed by ``d``. A catalogue row takes
    effect at the first load on or after its landing day. Its orders landed up to then count at
    that load, and later ones at their own day, so each group's running totals can be built from
    per-code daily totals in one pass. ``load_days`` names the days with a load where ``orders``
    holds only some products' orders.
    """
    if load_days is None:
        load_days = orders.select("extract_date").distinct()
    groups = _catalogue_groups(catalog)
    effective = _first_load_on_or_after(groups.select("extract_date").distinct(), load_days)
    rows = (groups.join(effective, "extract_date")
            .select("_code", "_group_cd", "_group_name", "_name", F.col("_load").alias("_eff")))
    daily = orders_by_code(orders, ("extract_date",))
    contrib = (rows.join(daily, rows["_code"] == daily["product_cd"], "inner")
               .select("_group_cd", "_group_name",
                       F.greatest("_eff", "extract_date").alias("_day"),
                       F.lit(None).cast("string").alias("_name"),
                       "_qty", "_nq", "_amt", "_na", "_last"))
    arrivals = rows.select("_group_cd", "_group_name", F.col("_eff").alias("_day"), "_name",
                           F.lit(None).cast("long").alias("_qty"), F.lit(0).cast("long").alias("_nq"),
                           F.lit(None).cast("decimal(28,2)").alias("_amt"),
                           F.lit(0).cast("long").alias("_na"),
                           F.lit(None).cast("timestamp_ntz").alias("_last"))
    per_day = (contrib.unionByName(arrivals)
               .groupBy("_group_cd", "_group_name", "_day")
               .agg(F.min("_name").alias("_name"), F.sum("_qty").alias("_qty"),
                    F.sum("_nq").alias("_nq"), F.sum("_amt").alias("_amt"),
                    F.sum("_na").alias("_na"), F.max("_last").alias("_last")))
    w = (Window.partitionBy("_group_cd", "_group_name").orderBy("_day")
         .rowsBetween(Window.unboundedPreceding, 0))
    running = per_day.select(
        F.col("_group_cd").alias("product_cd"), F.min("_name").over(w).alias("product_name"),
        "_day", F.max("_last").over(w).alias("valid_from"),
        F.when(F.sum("_nq").over(w) > 0, F.sum("_qty").over(w)).cast("long").alias("product_order_cnt"),
        F.when(F.sum("_na").over(w) > 0, F.sum("_amt").over(w)).cast("decimal(28,2)")
        .alias("product_order_amt"))
    points = running.where(F.col("valid_from").isNotNull())
    keys = ["product_cd", "product_name"]
    payload = ["product_order_cnt", "product_order_amt"]
    resolved = resolve_change_points(points, keys, "valid_from", ["_day"], payload)
    return timeline(resolved, keys, "valid_from", payload).select(*PRODUCT_SUMMARY_COLUMNS)


def _first_load_on_or_after(days: DataFrame, load_days: DataFrame) -> DataFrame:
    """Map each day to the first load day on or after it (days after the last load drop out).

    Both inputs are sets of calendar days, so this window over their union stays small.
    """
    tagged = (days.select("extract_date", F.lit(None).cast("date").alias("_l"))
              .unionByName(load_days.select("extract_date", F.col("extract_date").alias("_l"))))
    after = Window.orderBy("extract_date").rowsBetween(0, Window.unboundedFollowing)
    return (tagged.select("extract_date", F.min("_l").over(after).alias("_load"))
            .where(F.col("_load").isNotNull())
            .groupBy("extract_date").agg(F.min("_load").alias("_load")))
