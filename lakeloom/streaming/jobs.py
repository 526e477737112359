"""Streaming jobs: tables kept current as landed files arrive.

Each job reads a landing folder as a stream and keeps a stored result under ``workdir``; the
query checkpoint is kept there too, so running the job again resumes after the last processed
file. Each returns the stored result once every available file has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.columns import END_OF_TIME, at, code_form
from lakeloom.operators.history import rows_of_latest_day
from lakeloom.operators.keys import issue_keys
from lakeloom.plans import marts, summaries
from lakeloom.plans.discovery import RETAIL, RUN_TS, beside_orders, keyed_orders, latest_order_rows, product_catalog
from lakeloom.plans.images import status_store
from lakeloom.sources.key_store import KeyStore
from lakeloom.sources.loads import Load, LoadedTables
from lakeloom.streaming.feeds import StreamedTables, landing_stream, run_until_caught_up


def status_timeline_stream(spark: SparkSession, landing: str, workdir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the account-state timeline current from the change feed.

    Each micro-batch is merged into stored change points and history, rewriting only customers
    in the batch. Winners are decided by landing day and event id, so the final timeline does not
    depend on arrival order or batch sizes, and a replayed batch changes nothing.
    """
    store = status_store(spark, f"{workdir}/status")
    events = landing_stream(spark, landing, "customer_status_changes", max_files_per_trigger)
    run_until_caught_up(events, f"{workdir}/_checkpoint", lambda batch, _: store.apply(batch))
    return store.history()


def keys_stream(spark: SparkSession, landing: str, store: KeyStore, run_ts: str = RUN_TS,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Issue retail keys per micro-batch of landed customer files; returns the key table."""
    customers = landing_stream(spark, landing, "raw_customers", max_files_per_trigger)

    def issue(batch: DataFrame, _: int) -> None:
        issue_keys(store, [(RETAIL, batch)], run_ts, owner=f"{store.path}_checkpoint")

    run_until_caught_up(customers, f"{store.path}_checkpoint", issue)
    return store.read()


def keyed_orders_stream(spark: SparkSession, landing: str, key_by_id: DataFrame, workdir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the keyed order table current: per order key, the rows of its latest landing day.

    Micro-batches only add their own rows; readers take each key's latest day.
    """
    tables = StreamedTables(spark, f"{workdir}/orders", "orders")
    orders = landing_stream(spark, landing, "raw_orders", max_files_per_trigger)
    lookup = key_by_id.persist()

    def add(batch: DataFrame, _: int) -> None:
        tables.add(batch, lambda load, rows: load.write("orders", keyed_orders(rows, lookup, keep=("extract_date",))))

    run_until_caught_up(orders, f"{workdir}/_checkpoint", add)
    lookup.unpersist()
    return rows_of_latest_day(tables.read("orders"), "order_key").drop("extract_date")


def payment_control_stream(spark: SparkSession, landing: str, orders: DataFrame, workdir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the payment control table current: per payment id, rows of its latest landing day.

    Orders are loaded in full beforehand and reduced to one row per order id.
    """
    tables = StreamedTables(spark, f"{workdir}/payment_control", "payments")
    latest = latest_order_rows(orders).drop("extract_date").persist()
    payments = landing_stream(spark, landing, "raw_payments", max_files_per_trigger)

    def add(batch: DataFrame, _: int) -> None:
        tables.add(batch, lambda load, rows: load.write("payments", beside_orders(rows, latest, keep=("extract_date",))))

    run_until_caught_up(payments, f"{workdir}/_checkpoint", add)
    latest.unpersist()
    return rows_of_latest_day(tables.read("payments"), "source_system_payment_id").drop("extract_date")


def _customer_summary_state(keyed: DataFrame) -> DataFrame:
    """Running customer-product aggregates, kept in the streaming state store."""
    return (keyed.groupBy("customer_key", code_form("product_cd").alias("product_cd"))
            .agg(F.max("order_dttm").alias("valid_from"),
                 F.collect_set("quantity").alias("_quantities"),
                 F.sum("checkout_sum").alias("_amt")))


def _customer_summary_rows(state: DataFrame) -> DataFrame:
    distinct_sum = F.aggregate("_quantities", F.lit(0).cast("long"), lambda acc, q: acc + q)
    return state.select(
        "customer_key", "product_cd", "valid_from", at(END_OF_TIME).alias("valid_to"),
        F.when(F.size("_quantities") > 0, distinct_sum).cast("long").alias("customer_order_cnt"),
        F.col("_amt").cast("decimal(28,2)").alias("customer_order_amt"))


def customer_summary_stream(spark: SparkSession, landing: str, key_by_id: DataFrame, workdir: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the customer-product summary current from order files.

    The aggregation state (latest order, set of distinct quantities, spend) lives in Spark's
    state store and is checkpointed with the query; each micro-batch emits the groups it
    changed, which replace their stored rows.
    """
    tables = LoadedTables(spark, f"{workdir}/customer_summary", {"summary": ["customer_key", "product_cd"]})
    orders = landing_stream(spark, landing, "raw_orders", max_files_per_trigger)
    lookup = key_by_id.persist()

    def replace(changed: DataFrame, _: int) -> None:
        with tables.load() as load:
            load.write("summary", _customer_summary_rows(changed))

    run_until_caught_up(_customer_summary_state(keyed_orders(orders, lookup)), f"{workdir}/_checkpoint", replace,
                        output_mode="update")
    lookup.unpersist()
    return tables.read("summary")


def profile_stream(spark: SparkSession, landing: str, keys: DataFrame, key_by_id: DataFrame,
                   catalog: DataFrame, workdir: str, as_of: str = marts.AS_OF,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the customer profile current while order files stream in.

    Each micro-batch adds its own partial sums to two summaries: per customer and code (latest order,
    set of distinct quantities, spend) and per raw product code (order totals). The profile is a view over
    them, so reading it at any time covers the batches finished so far. Once a run has caught up, the
    partial sums are folded.
    """
    tables = StreamedTables(spark, f"{workdir}/state", "customers", "codes")
    lookup = key_by_id.persist()
    orders = landing_stream(spark, landing, "raw_orders", max_files_per_trigger)

    def add(batch: DataFrame, _: int) -> None:
        def write(load: Load, rows: DataFrame) -> None:
            keyed = keyed_orders(rows, lookup)
            load.write("customers", _customer_summary_state(keyed))
            load.write("codes", summaries.orders_by_code(keyed))

        tables.add(batch, write)

    run_until_caught_up(orders, f"{workdir}/_checkpoint", add)
    lookup.unpersist()
    tables.fold({"customers": _add_up_customers, "codes": _add_up_codes})
    product_summary = summaries.product_summary_from_totals(product_catalog(catalog), _add_up_codes(tables.read("codes")))
    return marts.profile_from_summaries(
        keys, _customer_summary_rows(_add_up_customers(tables.read("customers"))), product_summary, as_of)


def _add_up_customers(partial: DataFrame) -> DataFrame:
    return (partial.groupBy("customer_key", "product_cd")
            .agg(F.max("valid_from").alias("valid_from"),
                 F.array_distinct(F.flatten(F.collect_list("_quantities"))).alias("_quantities"),
                 F.sum("_amt").cast("decimal(28,2)").alias("_amt")))


def _add_up_codes(partial: DataFrame) -> DataFrame:
    return (partial.groupBy("product_cd")
            .agg(F.sum("_qty").alias("_qty"), F.sum("_nq").alias("_nq"), F.sum("_amt").cast("decimal(28,2)").alias("_amt"),
                 F.sum("_na").alias("_na"), F.max("_last").alias("_last")))
