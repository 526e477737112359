"""Source images and account-state timelines: persistent mirrors of feeds, with or without history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.functions.columns import END_OF_TIME, at
from lakeloom.operators.history import delta_after, rebuild_touched, resolve_change_points, timeline, touched
from lakeloom.sources.loads import LoadedTables

STATUS_KEYS = ["customer_id"]
STATUS_WINNER = ["extract_date", "event_id"]
STATUS_PAYLOAD = ["state"]
STATUS_COLUMNS = ["customer_id", "state", "valid_from", "valid_to"]

CUSTOMER_PAYLOAD = ["first_name", "last_name", "email"]
CUSTOMER_WINNER = ["email", "last_name", "first_name"]
ORDER_PAYLOAD = ["customer_id", "product_code", "order_status", "checkout_sum", "delivery_address",
                 "unit_price", "quantity", "order_tstmp"]
ORDER_WINNER = ["order_status", "checkout_sum", "quantity", "customer_id", "product_code",
                "delivery_address", "unit_price", "order_tstmp"]


def status_change_points(events: DataFrame) -> DataFrame:
    """Winning status event per customer and instant, keeping what later merges compare.

    Events without ``changed_at`` are left out. At one instant the event from the latest
    extract wins, then the greatest ``event_id``. Exact copies are one event.
    """
    timed = events.where(F.col("changed_at").isNotNull())
    winner = resolve_change_points(timed, STATUS_KEYS, "changed_at", STATUS_WINNER,
                                   [*STATUS_WINNER, *STATUS_PAYLOAD])
    return winner.select(*STATUS_KEYS, "changed_at", *STATUS_WINNER, *STATUS_PAYLOAD)


def status_timeline(events: DataFrame) -> DataFrame:
    """Each customer's account-state periods: consecutive equal states merge, never overlap."""
    points = status_change_points(events)
    return _status_history(points)


def _status_history(points: DataFrame) -> DataFrame:
    # Instants are free-form, so one customer may hold any share of all points: split such keys.
    return (timeline(points, STATUS_KEYS, "changed_at", STATUS_PAYLOAD, split_keys=True)
            .select(*STATUS_COLUMNS))


def customer_image_history(staged: DataFrame) -> DataFrame:
    """Valid-time versions of each source customer id, one change point per landing.

    The payload is the name and email; landing columns are ignored. If one extract holds
    differing rows for an id, the greatest (email, last name, first name) wins.
    """
    points = resolve_change_points(staged, ["id"], "last_update_ts", CUSTOMER_WINNER, CUSTOMER_PAYLOAD)
    return (timeline(points, ["id"], "last_update_ts", CUSTOMER_PAYLOAD)
            .select("id", *CUSTOMER_PAYLOAD, "valid_from", "valid_to"))


def order_image_history(staged: DataFrame) -> DataFrame:
    """Valid-time versions of each source order id as re-deliveries change it."""
    points = resolve_change_points(staged, ["id"], "last_update_ts", ORDER_WINNER, ORDER_PAYLOAD)
    return (timeline(points, ["id"], "last_update_ts", ORDER_PAYLOAD)
            .select("id", *ORDER_PAYLOAD, "valid_from", "valid_to"))


def latest_customer_rows(customers: DataFrame) -> DataFrame:
    """Latest landed attributes per customer id and how many extracts the id landed in."""
    best = (customers.groupBy("id")
            .agg(F.max(F.struct(F.col("extract_date").alias("d"), *[F.col(c) for c in CUSTOMER_WINNER]))
                 .alias("_b"),
                 F.count_distinct("extract_date").alias("extract_count")))
    return best.select("id", F.col("_b.first_name").alias("first_name"),
                       F.col("_b.last_name").alias("last_name"), F.col("_b.email").alias("email"),
                       F.col("_b.d").alias("extract_date"), "extract_count")


class HistoryStore:
    """A stored valid-time history, merged batch by batch.

    A load writes the versions of only the keys it holds, and a replayed batch changes nothing. At most one
    row per key and instant ``ts`` counts: the greatest in ``winner`` order. Rows without an instant are
    left out.

    With ``late`` batches may hold rows of any instant, wherever in a stored period they fall; the change
    points behind the versions are then kept too, and ``winner`` may name columns beside the payload.
    Otherwise every batch must be later than all before. ``split_keys`` is for instants of any number per key.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], ts: str, winner: list[str],
                 payload: list[str], late: bool = False, split_keys: bool = False):
        self.tables = LoadedTables(spark, path, {"history": keys, **({"changes": keys} if late else {})})
        self.keys, self.ts, self.winner, self.payload = keys, ts, winner, payload
        self.late, self.split_keys = late, split_keys

    def history(self) -> DataFrame | None:
        return self.tables.read("history")

    def _change_points(self) -> DataFrame | None:
        if self.late:
            return self.tables.read("changes")
        history = self.history()
        return None if history is None else history.withColumnRenamed("valid_from", self.ts)

    def apply(self, batch: DataFrame) -> None:
        """Merge a batch of landed rows."""
        carried = list(dict.fromkeys([*self.winner, *self.payload]))
        points = resolve_change_points(batch.where(F.col(self.ts).isNotNull()), self.keys, self.ts,
                                       self.winner, carried)
        stored = self._change_points()
        if stored is not None:
            points = rebuild_touched(stored, points, self.keys, self.ts, self.winner, self.payload)
        with self.tables.load() as load:
            if self.late:
                points = load.write("changes", points)
            load.write("history", timeline(points, self.keys, self.ts, self.payload, split_keys=self.split_keys))

    def load_new(self, staged: DataFrame) -> None:
        """Merge the staged rows landed after the history's latest period start."""
        self.apply(delta_after(staged, self.tables.appended("history"), self.ts, "valid_from"))


def status_store(spark: SparkSession, path: str) -> HistoryStore:
    """Account-state history, for events of any instant that may land late."""
    return HistoryStore(spark, path, STATUS_KEYS, "changed_at", STATUS_WINNER, STATUS_PAYLOAD, late=True, split_keys=True)


def customer_image_store(spark: SparkSession, path: str) -> HistoryStore:
    """Historical source image of customers, one change point per landing."""
    return HistoryStore(spark, path, ["id"], "last_update_ts", CUSTOMER_WINNER, CUSTOMER_PAYLOAD)


def order_image_store(spark: SparkSession, path: str) -> HistoryStore:
    """Historical source image of orders, one change point per landing."""
    return HistoryStore(spark, path, ["id"], "last_update_ts", ORDER_WINNER, ORDER_PAYLOAD)


def status_transitions(order_history: DataFrame) -> DataFrame:
    """Each change of an order's landed status, with the days spent in the previous status.

    Versions of one order are at most one per landing day, so the window per order stays small.
    The first version of an order has no previous status and is not a transition.
    """
    w = Window.partitionBy("id").orderBy("valid_from")
    versions = order_history.select(
        "id", "order_status", "valid_from",
        F.lag("order_status").over(w).alias("from_status"),
        F.row_number().over(w).alias("_n"))
    # A status lasts through later versions that change other columns only.
    begun = versions.where((F.col("_n") == 1) | ~F.col("from_status").eqNullSafe(F.col("order_status")))
    changed = begun.withColumn("_since", F.lag("valid_from").over(w)).where(F.col("_n") > 1)
    return changed.select(F.col("id").alias("order_id"), "from_status",
                          F.col("order_status").alias("to_status"), F.col("valid_from").alias("changed_at"),
                          F.datediff(F.to_date("valid_from"), F.to_date("_since")).alias("days_in_previous"))


def full_extract_history(rows: DataFrame, instants: DataFrame, ts: str, payload: list[str]) -> DataFrame:
    """Versions per ``id`` from full extracts, in which a missing id counts as deleted.

    ``rows`` holds each extract's rows (one per id) with its instant ``ts``; ``instants`` lists all
    extracts, also empty ones. A version ends at the next extract that shows other values or lacks
    the id; an id that returns starts a new version.
    """
    # One row per extract, so this window stays small.
    following = instants.select(ts).distinct().select(ts, F.lead(ts).over(Window.orderBy(ts)).alias("_next"))
    w = Window.partitionBy("id").orderBy(ts)
    same = F.lag("_next").over(w).eqNullSafe(F.col(ts))
    for column in payload:
        same = same & F.lag(column).over(w).eqNullSafe(F.col(column))
    shown = rows.join(following, ts).withColumn("_new", (~same).cast("int"))
    return (shown.withColumn("_version", F.sum("_new").over(w)).groupBy("id", "_version", *payload)
            .agg(F.min(ts).alias("valid_from"), F.max(F.coalesce("_next", at(END_OF_TIME))).alias("valid_to"))
            .select("id", *payload, "valid_from", "valid_to"))


def merge_full_extract(history: DataFrame, extract: DataFrame, instant: str, payload: list[str]) -> DataFrame:
    """Merge the next full extract, taken at ``instant``, into a history of full extracts.

    Open versions that the extract no longer shows end at its instant; new values open a version.
    Merging the latest extract again changes nothing.
    """
    end = at(END_OF_TIME)
    still_open, closed = history.where(F.col("valid_to") == end), history.where(F.col("valid_to") != end)
    columns = ["id", *payload]
    shown = touched(still_open, extract, columns, "left_semi")
    gone = touched(still_open, extract, columns, "left_anti").withColumn("valid_to", at(instant))
    fresh = touched(extract.select(*columns), still_open, columns, "left_anti").select(
        *columns, at(instant).alias("valid_from"), end.alias("valid_to"))
    return closed.unionByName(shown).unionByName(gone).unionByName(fresh)
