"""Sales marts: the order fact with its customer and product dimensions, and reports over orders.

Every mart counts an order once, with its row from the latest extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.columns import END_OF_TIME, at, code_form, mask_email, natural_key
from lakeloom.operators.history import latest_rows, timeline
from lakeloom.operators.keys import lookup_key
from lakeloom.plans.discovery import RETAIL

# Of differing rows in an order's latest extract the greatest in these columns counts.
ORDER_CHOICE = ["extract_date", "order_status", "checkout_sum", "quantity", "customer_id", "product_code",
                "delivery_address", "unit_price", "order_tstmp", "location"]
PAYMENT_CHOICE = ["extract_date", "order_id", "customer_id", "payment_amount", "payment_tstmp", "payment_method", "location"]
DIMENSION_PAYLOAD = ["customer_key", "first_name", "last_name", "email", "state"]
START_OF_TIME = "0001-01-01 00:00:00"
LAST_DAY = "9999-12-30"


def order_rows(orders: DataFrame) -> DataFrame:
    """One row per order id: its row from the latest extract."""
    return latest_rows(orders, ["id"], ORDER_CHOICE, [c for c in orders.columns if c != "id"])


def price_history(catalog: DataFrame) -> DataFrame:
    """Price periods per exact product code, merged from the validity days of catalogue rows.

    Where rows overlap, the latest start wins, then the latest extract, then the greatest price.
    Adjoining days of equal price are one period, and days that no row covers stay a gap.
    """
    until = F.date_add(F.least(F.coalesce("end_date", F.lit(LAST_DAY).cast("date")),
                               F.lit(LAST_DAY).cast("date")), 1)
    rows = (catalog.select("product_code", "start_date", until.alias("until"), "extract_date", "unit_price")
            .where(F.col("start_date") < F.col("until"))
            .groupBy("product_code", "start_date", "until")
            .agg(F.max(F.struct("extract_date", "unit_price")).alias("best")))
    # Between two neighbouring starts or ends of a code's rows nothing changes.
    by_day = Window.partitionBy("product_code").orderBy("day")
    spans = (rows.select("product_code", F.explode(F.array("start_date", "until")).alias("day")).distinct()
             .withColumn("next_day", F.lead("day").over(by_day)).where(F.col("next_day").isNotNull()))
    cover = rows.select(F.col("product_code").alias("code"), "start_date", "until", "best")
    priced = (spans.join(cover, (F.col("product_code").eqNullSafe(F.col("code"))) & (F.col("start_date") <= F.col("day"))
                         & (F.col("day") < F.col("until")))
              .groupBy("product_code", "day", "next_day").agg(F.max(F.struct("start_date", "best")).alias("won"))
              .select("product_code", "day", "next_day", F.col("won.best.unit_price").alias("unit_price")))
    before = F.lag(F.struct("next_day", "unit_price")).over(by_day)
    continues = before.isNotNull() & (before["next_day"] == F.col("day")) & before["unit_price"].eqNullSafe(
        F.col("unit_price"))
    period = F.sum((~continues).cast("int")).over(by_day)
    return (priced.withColumn("_period", period)
            .groupBy("product_code", "_period", "unit_price")
            .agg(F.min("day").alias("valid_from"), F.max("next_day").alias("valid_to"))
            .select("product_code", "unit_price", "valid_from", "valid_to"))


def customer_dimension(image: DataFrame, states: DataFrame, keys: DataFrame) -> DataFrame:
    """Customer versions from the name and email history and the account-state history.

    The dimension covers exactly the time the image covers; the state is NULL before the first one
    is known. A version starts only when one of its values changes.
    """
    known = states.select(F.col("customer_id").alias("id"), "state", F.col("valid_from").alias("_from"),
                          F.col("valid_to").alias("_to"))
    ids = image.select("id").distinct()
    first = known.groupBy("id").agg(F.min("_from").alias("_to"))
    unknown = ids.join(first, "id", "left").select(
        "id", F.lit(None).cast("string").alias("state"), at(START_OF_TIME).alias("_from"),
        F.coalesce("_to", at(END_OF_TIME)).alias("_to"))
    # States follow each other without gaps, so each image version meets one or more of them.
    met = image.join(known.unionByName(unknown), "id").where(
        (F.col("_from") < F.col("valid_to")) & (F.col("valid_from") < F.col("_to")))
    keyed = lookup_key(met, keys, RETAIL)
    points = keyed.select("id", "customer_key", "first_name", "last_name",
                          mask_email(natural_key("email")).alias("email"), "state",
                          F.greatest("valid_from", "_from").alias("_at"))
    return timeline(points, ["id"], "_at", DIMENSION_PAYLOAD, split_keys=True)


def order_fact(orders: DataFrame, customers: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per order with the customer and price versions in force when it was placed.

    An order older than its customer's first version gets that version. An order without a known
    customer has key -1.
    """
    first = customers.groupBy("id").agg(F.min("valid_from").alias("_first"))
    versions = customers.join(first, "id").select(
        F.col("id").alias("_cid"), "customer_key", F.col("valid_from").alias("customer_valid_from"),
        F.when(F.col("valid_from") == F.col("_first"), at(START_OF_TIME)).otherwise(F.col("valid_from")).alias("_cfrom"),
        F.col("valid_to").alias("_cto"))
    listed = prices.select(F.col("product_code").alias("_code"), F.col("valid_from").alias("product_valid_from"),
                           F.col("unit_price").alias("list_price"), F.col("valid_to").alias("_pto"))
    placed, day = F.col("order_tstmp"), F.to_date("order_tstmp")
    return (order_rows(orders)
            .join(versions, (F.col("customer_id") == F.col("_cid")) & (F.col("_cfrom") <= placed)
                  & (placed < F.col("_cto")), "left")
            .join(listed, (F.col("product_code") == F.col("_code")) & (F.col("product_valid_from") <= day)
                  & (day < F.col("_pto")), "left")
            .select(F.col("id").alias("order_key"), placed.alias("order_dttm"),
                    F.coalesce("customer_key", F.lit(-1).cast("long")).alias("customer_key"), "customer_valid_from",
                    "product_code", "product_valid_from", "list_price", "order_status", "quantity", "unit_price",
                    "checkout_sum"))


def monthly_product_sales(orders: DataFrame) -> DataFrame:
    """Orders, quantity, revenue and returns per month and product, with the share of the month.

    Codes count in their comparison form. Sums are NULL where no order has a value.
    """
    month = F.trunc("order_tstmp", "month").alias("month")
    sales = order_rows(orders).groupBy(month, code_form("product_code").alias("product_cd")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("quantity").cast("long").alias("quantity"),
        F.sum("checkout_sum").cast("decimal(28,2)").alias("sales_amt"),
        F.count_if(F.col("order_status") == "returned").alias("returned_count"))
    totals = sales.groupBy(F.col("month").alias("_month")).agg(F.sum("sales_amt").alias("_total"))
    by_month = Window.partitionBy("product_cd").orderBy("month")
    earlier = F.lag(F.struct("month", "sales_amt")).over(by_month)
    share = F.when(F.col("_total") != 0, F.col("sales_amt").cast("double") / F.col("_total").cast("double"))
    # Orders without a time form a month of their own.
    return sales.withColumn("_earlier", earlier).join(totals, F.col("month").eqNullSafe(F.col("_month"))).select(
        "month", "product_cd", "order_count", "quantity", "sales_amt", "returned_count", share.alias("sales_share"),
        F.when(F.add_months("_earlier.month", 1) == F.col("month"), F.col("_earlier.sales_amt")).alias("previous_amt"))


def lifetime_value(orders: DataFrame, key_by_id: DataFrame) -> DataFrame:
    """Orders and spend to date of each customer key after every order time.

    Running totals go over months first and then over each month's order times, so a customer with
    a large share of all orders is spread over many tasks.
    """
    keyed = order_rows(orders).join(key_by_id.select(F.col("id").alias("customer_id"), "customer_key"), "customer_id")
    times = (keyed.where(F.col("customer_key").isNotNull())
             .groupBy("customer_key", F.col("order_tstmp").alias("valid_from"))
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("checkout_sum").alias("_amt"))
             .withColumn("_month", F.trunc("valid_from", "month")))
    months = times.groupBy(F.col("customer_key").alias("_key"), F.col("_month").alias("_in")).agg(
        F.sum("_n").alias("_month_n"), F.sum("_amt").alias("_month_amt"), F.min("valid_from").alias("_first"))
    by_month = Window.partitionBy("_key").orderBy("_in")
    before = by_month.rowsBetween(Window.unboundedPreceding, -1)
    carried = months.select("_key", "_in", F.sum("_month_n").over(before).alias("_n_before"),
                            F.sum("_month_amt").over(before).alias("_amt_before"),
                            F.lead("_first").over(by_month).alias("_next_month"))
    in_month = Window.partitionBy("customer_key", "_month").orderBy("valid_from")
    so_far = in_month.rowsBetween(Window.unboundedPreceding, 0)
    running = times.select("customer_key", "_month", "valid_from", F.lead("valid_from").over(in_month).alias("_next"),
                           F.sum("_n").over(so_far).alias("_n"), F.sum("_amt").over(so_far).alias("_amt"))
    spent = F.coalesce(F.col("_amt_before") + F.col("_amt"), "_amt_before", "_amt")
    return running.join(carried, (F.col("customer_key") == F.col("_key")) & (F.col("_month") == F.col("_in"))).select(
        "customer_key", "valid_from", F.coalesce("_next", "_next_month", at(END_OF_TIME)).alias("valid_to"),
        (F.col("_n") + F.coalesce("_n_before", F.lit(0))).alias("order_count"),
        spent.cast("decimal(28,2)").alias("lifetime_amt"))


def match_orphans(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """For each payment without a valid order id, the open order that it most likely settles.

    An order fits when the customer is the same, its open amount equals the payment and it was placed no
    later. It is assigned only where payment and order fit nothing else; ``fitting_orders`` tells how many
    orders fit. Orders and payments of a customer and amount are counted along time, never paired.
    """
    paid = latest_rows(payments, ["id"], PAYMENT_CHOICE, [c for c in payments.columns if c != "id"])
    placed = order_rows(orders).where("id is not null").select(
        F.col("id").alias("_order"), F.col("customer_id").alias("_customer"), "checkout_sum", "order_tstmp")
    known = paid.join(placed.select("_order"), F.col("order_id") == F.col("_order"), "left")
    orphans = known.where("_order is null").select(
        F.col("id").alias("payment_key"), "customer_id", "payment_amount", F.col("payment_tstmp").alias("_at"),
        F.lit(None).cast("long").alias("_order"), F.lit(True).alias("_orphan"))
    received = paid.groupBy(F.col("order_id").alias("_paid_order")).agg(F.sum("payment_amount").alias("_paid"))
    left = (F.col("checkout_sum") - F.coalesce("_paid", F.lit(0))).cast("decimal(28,2)")
    unpaid = placed.join(received, F.col("_order") == F.col("_paid_order"), "left").select(
        F.lit(None).cast("long").alias("payment_key"), F.col("_customer").alias("customer_id"), left.alias("payment_amount"),
        F.col("order_tstmp").alias("_at"), "_order", F.lit(False).alias("_orphan")).where(
        "payment_amount > 0 and customer_id is not null and _at is not null")
    same = Window.partitionBy("customer_id", "payment_amount")
    # Rows of the same time see each other.
    so_far = same.orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = orphans.unionByName(unpaid).withColumns({
        "fitting_orders": F.count("_order").over(so_far), "_first": F.min("_order").over(so_far)})
    # A payment that fits one order fits the first; so does every other payment that fits any.
    rivals = F.count_if(F.col("_orphan") & (F.col("fitting_orders") > 0)).over(same)
    return counted.withColumn("_rivals", rivals).where("_orphan").select(
        "payment_key", "customer_id", F.col("payment_amount").cast("decimal(18,2)").alias("payment_amount"), "fitting_orders",
        F.when((F.col("fitting_orders") == 1) & (F.col("_rivals") == 1), F.col("_first")).alias("order_key"))
