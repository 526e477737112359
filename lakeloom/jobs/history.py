"""Jobs that keep source images, account-state histories and upserted tables.

The feeds land once a day, and each of these tables is defined by applying the days' extracts in
ascending order. Every rule below decides winners by landing day and ids, never by arrival, so
several pending extracts applied at once give the same table as one by one. A new table therefore
takes the whole backlog as one load, and the latest extract is merged into what is stored, as on
every later day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.jobs.tables import issued_keys, landed, staged
from lakeloom.operators.history import delta_after, rows_of_latest_day, valid_at
from lakeloom.plans import images as plan
from lakeloom.plans.discovery import customer_key_by_id, keyed_customers, keyed_orders, payment_control
from lakeloom.plans.images import HistoryStore
from lakeloom.session import scratch_path
from lakeloom.sources.loads import LoadedTables, append_rows, delete_insert

STATUS_CUTOFF = "2024-03-31"
IMAGE_CUTOFF = "2023-12-31"
STATUS_INSTANT = "2024-01-01 00:00:00"


class SourceImage:
    """Append-only source image of a staged feed with landing-time delta capture."""

    def __init__(self, spark: SparkSession, path: str, exclude: tuple[str, ...] = ()):
        self.tables, self.exclude = LoadedTables(spark, path, {"image": []}), exclude

    def read(self) -> DataFrame | None:
        return self.tables.read("image")

    def load(self, staged_rows: DataFrame, disable_delta: bool = False) -> None:
        """Append staged rows landed after the image's latest landing.

        All rows are appended to an empty image and where the landing time is excluded. A load that stops
        leaves none of its rows, so the next one takes them all.
        """
        rows = staged_rows.drop(*self.exclude)
        if not disable_delta and "last_update_ts" not in self.exclude:
            rows = delta_after(rows, self.read(), "last_update_ts", "last_update_ts")
        append_rows(rows, self.tables, "image")


def customer_status_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's account-state periods rebuilt from all change events."""
    return plan.status_timeline(landed(spark, root, "customer_status_changes"))


def customer_status_as_of(spark: SparkSession, root: str, t: str = STATUS_INSTANT) -> DataFrame:
    """Each customer's account state in force at instant ``t``."""
    return valid_at(customer_status_timeline(spark, root), t)


def customer_status_delta(spark: SparkSession, root: str, cutoff: str = STATUS_CUTOFF) -> DataFrame:
    """Change events landed after the latest landing already applied to the stored history."""
    events = landed(spark, root, "customer_status_changes")
    applied = events.where(F.col("extract_date") <= F.lit(cutoff).cast("date"))
    return delta_after(events, applied, "extract_date", "extract_date")


def _status_store(spark: SparkSession, events: DataFrame) -> HistoryStore:
    store = plan.status_store(spark, scratch_path(spark, "customer_status_history"))
    store.apply(events)
    return store


def backdated_status_merge(spark: SparkSession, root: str, cutoff: str = STATUS_CUTOFF) -> DataFrame:
    """Merge the events landed after ``cutoff`` into the history stored up to it."""
    events = landed(spark, root, "customer_status_changes")
    day = F.lit(cutoff).cast("date")
    store = _status_store(spark, events.where(F.col("extract_date") <= day))
    store.apply(events.where(F.col("extract_date") > day))
    return store.history()


def customer_status_history_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Status history kept extract by extract: the first day creates it, a catch-up merges the rest."""
    events = landed(spark, root, "customer_status_changes")
    first_day = events.agg(F.min("extract_date")).first()[0]
    if first_day is None:
        return plan.status_timeline(events)
    store = _status_store(spark, events.where(F.col("extract_date") == F.lit(first_day)))
    store.apply(events.where(F.col("extract_date") > F.lit(first_day)))
    return store.history()


def _load_mirror(image: SourceImage, rows: DataFrame) -> DataFrame:
    """Load the backlog, then the latest extract with everything before it still in the landing area."""
    for landed_so_far in landed_by_then(rows):
        image.load(landed_so_far)
    return image.read()


def customer_source_image(spark: SparkSession, root: str, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Append-only customer image loaded with a landing-time delta."""
    return _load_mirror(SourceImage(spark, scratch_path(spark, "si_customer"), exclude), staged(spark, root, "raw_customers"))


def payment_source_image(spark: SparkSession, root: str) -> DataFrame:
    """Append-only payment image loaded with a landing-time delta."""
    return _load_mirror(SourceImage(spark, scratch_path(spark, "si_payment")), staged(spark, root, "raw_payments"))


def accumulate_staged_orders(spark: SparkSession, root: str) -> DataFrame:
    """Persistent staging table of every landed order extract, each appended once."""
    return _load_mirror(SourceImage(spark, scratch_path(spark, "stg_orders")), staged(spark, root, "raw_orders"))


def landed_by_then(rows: DataFrame, day: str = "extract_date") -> list[DataFrame]:
    """What had landed before the latest day, and what has landed by now; one part for a single day or none."""
    first, last = rows.agg(F.min(day), F.max(day)).first()
    return [rows] if first == last else [rows.where(F.col(day) < F.lit(last)), rows]


def _load_image(store: HistoryStore, rows: DataFrame) -> HistoryStore:
    for landed_so_far in landed_by_then(rows):
        store.load_new(landed_so_far)
    return store


def customer_image(spark: SparkSession, root: str) -> HistoryStore:
    """The stored history of source customers after the backlog and the latest extract."""
    store = plan.customer_image_store(spark, scratch_path(spark, "si_customer_history"))
    return _load_image(store, staged(spark, root, "raw_customers"))


def customer_source_image_history(spark: SparkSession, root: str) -> DataFrame:
    """Valid-time versions of each source customer id, stored and merged load by load."""
    return customer_image(spark, root).history()


def order_source_image_history(spark: SparkSession, root: str) -> DataFrame:
    """Valid-time versions of each source order id, stored and merged load by load."""
    store = plan.order_image_store(spark, scratch_path(spark, "si_order_history"))
    return _load_image(store, staged(spark, root, "raw_orders")).history()


def order_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Each landed change of an order's status, with the days spent in the previous one."""
    return plan.status_transitions(plan.order_image_history(staged(spark, root, "raw_orders")))


def order_status_as_of(spark: SparkSession, root: str, t: str = STATUS_INSTANT) -> DataFrame:
    """Each order's landed state in force at instant ``t``."""
    return valid_at(plan.order_image_history(staged(spark, root, "raw_orders")), t)


def customer_image_delta_by_landing(spark: SparkSession, root: str, cutoff: str = IMAGE_CUTOFF) -> DataFrame:
    """Staged customers landed after the latest landing of an image loaded up to ``cutoff``."""
    rows = staged(spark, root, "raw_customers")
    image = rows.where(F.col("extract_date") <= F.lit(cutoff).cast("date"))
    return delta_after(rows, image, "last_update_ts", "last_update_ts")


def customer_image_delta_by_valid_from(spark: SparkSession, root: str, cutoff: str = IMAGE_CUTOFF) -> DataFrame:
    """Staged customers landed after the latest period start of a history loaded up to ``cutoff``."""
    rows = staged(spark, root, "raw_customers")
    image = plan.customer_image_history(rows.where(F.col("extract_date") <= F.lit(cutoff).cast("date")))
    return delta_after(rows, image, "last_update_ts", "valid_from")


class UpsertedTable:
    """A table kept by deleting and inserting landed extracts on ``key``, in ascending order of their days.

    A load writes the new days' rows and keys only; days that the table covers already are skipped, so
    replaying an extract changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, day: str = "extract_date"):
        self.tables, self.key, self.day = LoadedTables(spark, path, {"rows": [key]}), key, day

    def read(self) -> DataFrame | None:
        return self.tables.read("rows")

    def load(self, landed_so_far: DataFrame) -> None:
        fresh = delta_after(landed_so_far, self.tables.appended("rows"), self.day, self.day)
        delete_insert(rows_of_latest_day(fresh, self.key, self.day), self.tables, "rows")


def _upsert_all(rows: DataFrame, path: str, key: str) -> DataFrame:
    table = UpsertedTable(rows.sparkSession, path, key)
    for landed_so_far in landed_by_then(rows):
        table.load(landed_so_far)
    return table.read().drop("extract_date")


def upsert_orders_by_extract(spark: SparkSession, root: str) -> DataFrame:
    """Keyed order table maintained by delete-insert on ``order_key``, extract by extract."""
    keys = issued_keys(spark, root)
    key_by_id = customer_key_by_id(keyed_customers(staged(spark, root, "raw_customers"), keys))
    orders = keyed_orders(landed(spark, root, "raw_orders"), key_by_id, keep=("extract_date",))
    return _upsert_all(orders, scratch_path(spark, "disc_order_upserted"), "order_key")


def upsert_payment_control(spark: SparkSession, root: str) -> DataFrame:
    """Payment control table maintained by delete-insert on the payment id, extract by extract."""
    control = payment_control(landed(spark, root, "raw_payments"), landed(spark, root, "raw_orders"),
                              keep=("extract_date",))
    return _upsert_all(control, scratch_path(spark, "payment_control_upserted"), "source_system_payment_id")
