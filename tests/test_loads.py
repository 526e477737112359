"""Tables that grow load by load: stops between files, merging on read, folding, and replayed streams."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeloom.jobs.history import SourceImage, UpsertedTable
from lakeloom.jobs.tables import landed
from lakeloom.operators.keys import KeySpec, issue_keys
from lakeloom.plans.discovery import payment_control
from lakeloom.plans.images import customer_image_history, customer_image_store, status_store
from lakeloom.sources.key_store import KeyStore
from lakeloom.sources.landing import KEY_TABLE_SCHEMA
from lakeloom.sources.loads import LoadedTables, append_rows, delete_insert
from lakeloom.streaming import feeds
from lakeloom.streaming import jobs as streams

RUN = "2024-07-01 00:00:00"


def scratch() -> str:
    return tempfile.mkdtemp(prefix="lakeloom-test-")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def parquet_files(path: str) -> int:
    return sum(name.endswith(".parquet") for _, _, names in os.walk(path) for name in names)


def stopping(df, column: str):
    """The same rows in one file each, of which the last cannot be written: a made-up stop for the test."""
    last = df.agg(F.max(column)).first()[0]
    broken = F.when(F.col(column) < F.lit(last), F.col(column)).otherwise(
        F.raise_error(F.concat(F.lit("made-up stop for the test"), F.uuid())).cast(df.schema[column].dataType))
    return df.repartitionByRange(4, column).withColumn(column, broken)


def stop_after_files(tables: LoadedTables, name: str, df) -> None:
    """Leave a load whose files are all written but which was never finished."""
    with pytest.raises(RuntimeError):
        with tables.load() as load:
            load.write(name, df)
            raise RuntimeError("made-up stop for the test")
    assert parquet_files(tables.path)


def test_stopped_appends_leave_nothing_and_run_again(spark):
    day = F.make_date(F.lit(2024), F.lit(1), (F.col("id") % 3 + 1).cast("int"))
    staged = spark.range(12).withColumn("last_update_ts", day.cast("timestamp_ntz"))
    image = SourceImage(spark, scratch() + "/image")
    with pytest.raises(Exception, match="made-up stop"):
        append_rows(stopping(staged, "id"), image.tables, "image")
    stop_after_files(image.tables, "image", staged.where("id < 6"))
    assert image.read() is None
    image.load(staged.where("day(last_update_ts) < 3"))
    stop_after_files(image.tables, "image", staged)
    for _ in range(2):
        image.load(staged)
        assert rows(image.read()) == rows(staged)


def test_stopped_seed_and_key_load_repeat_no_key(spark):
    earlier = spark.createDataFrame([(i, f"k{i}", "retail", dt.datetime(2022, 1, 1)) for i in range(1, 11)], KEY_TABLE_SCHEMA)
    names = spark.createDataFrame([(f"k{i}",) for i in range(5, 16)], "email string")
    retail = KeySpec("retail", "email")

    def issued(store):
        store.seed(earlier)
        return rows(issue_keys(store, [(retail, names)], RUN))

    clean = issued(KeyStore(spark, scratch() + "/keys"))
    store = KeyStore(spark, scratch() + "/keys")
    with pytest.raises(Exception, match="made-up stop"):
        store.seed(stopping(earlier, "customer_key"))
    stop_after_files(store.tables, "keys", earlier.where("customer_key < 5"))
    store.seed(earlier)
    stop_after_files(store.tables, "keys", earlier.withColumn("customer_key", F.col("customer_key") + 10))
    assert issued(store) == clean and issued(store) == clean


def test_delete_insert_stores_the_batch_only(spark):
    tables = LoadedTables(spark, scratch() + "/table", {"rows": ["k"]})
    delete_insert(spark.createDataFrame([(k, "old") for k in (1, 1, 2, 3, None)], "k int, v string"), tables, "rows")
    delete_insert(spark.createDataFrame([(1, "new"), (1, "new"), (4, "new"), (None, "new")], "k int, v string"), tables, "rows")
    expected = [(1, "new"), (1, "new"), (2, "old"), (3, "old"), (4, "new"), (None, "new"), (None, "old")]
    assert rows(tables.read("rows")) == expected
    assert spark.read.parquet(f"{tables.path}/{tables.loads()[-1]}/rows").count() == 4
    tables.fold()
    assert rows(tables.read("rows")) == expected and len(tables.loads()) == 1
    files = parquet_files(tables.path)
    assert tables.remove_folded() == [] and parquet_files(tables.path) < files
    delete_insert(spark.createDataFrame([(2, "newer")], "k int, v string"), tables, "rows")
    assert rows(tables.read("rows")) == sorted([*(r for r in expected if r[0] != 2), (2, "newer")], key=repr)
    stranger = LoadedTables(spark, tables.path, tables.keys)
    stranger.fold()
    assert len(stranger.remove_folded()) == 2


def test_one_key_load_writes_that_key_only(spark, data_dir):
    staged = landed(spark, f"{data_dir}/sf0.001", "raw_customers").withColumn(
        "last_update_ts", F.col("extract_date").cast("timestamp_ntz"))
    store = customer_image_store(spark, scratch() + "/image")
    store.load_new(staged)
    changed = staged.limit(1).withColumns({"last_name": F.lit("Changed"), "last_update_ts": F.lit(RUN).cast("timestamp_ntz")})
    everything = staged.unionByName(spark.createDataFrame(changed.collect(), changed.schema))
    for _ in range(2):
        store.load_new(everything)
        assert rows(store.history()) == rows(customer_image_history(everything))
    written = spark.read.parquet(f"{store.tables.path}/{store.tables.loads()[1]}/history")
    assert written.select("id").distinct().count() == 1
    store.tables.fold()
    store.load_new(everything)
    assert rows(store.history()) == rows(customer_image_history(everything))


def test_late_events_of_a_null_key_split_their_period(spark):
    store = status_store(spark, scratch() + "/status")
    schema = "customer_id long, state string, changed_at timestamp_ntz, extract_date date, event_id long"

    def event(customer, state, day, number):
        return customer, state, dt.datetime(2024, 1, day), dt.date(2024, 2, 1), number

    store.apply(spark.createDataFrame([event(None, "a", 1, 1), event(None, "a", 5, 2), event(7, "a", 1, 3)], schema))
    store.apply(spark.createDataFrame([event(None, "b", 3, 4)], schema))
    got = [(r["customer_id"], r["state"], r["valid_from"].day) for r in store.history().collect()]
    assert sorted(got, key=repr) == [(7, "a", 1), (None, "a", 1), (None, "a", 5), (None, "b", 3)]


def test_upserted_extract_is_skipped_when_replayed(spark):
    table = UpsertedTable(spark, scratch() + "/orders", "k")
    first = spark.createDataFrame([(1, "a", dt.date(2024, 1, 1)), (None, "a", dt.date(2024, 1, 1))], "k int, v string, extract_date date")
    second = spark.createDataFrame([(1, "b", dt.date(2024, 1, 2)), (None, "b", dt.date(2024, 1, 2))], first.schema)
    for batch in (first, first, first.unionByName(second), second):
        table.load(batch)
    assert [r[:2] for r in rows(table.read())] == [(1, "b"), (None, "a"), (None, "b")]


@pytest.fixture(scope="module")
def unnamed_landing(spark, data_dir):
    """Landing folders whose files hold no ``location`` column."""
    folders = {}
    for feed in ("raw_orders", "raw_payments"):
        folders[feed] = f"{scratch()}/{feed}"
        landed(spark, f"{data_dir}/sf0.001", feed).drop("location").repartition(6, "extract_date").write.parquet(folders[feed])
    return folders


def test_streams_without_location_survive_stops_and_replays(spark, data_dir, unnamed_landing, monkeypatch):
    root, work = f"{data_dir}/sf0.001", scratch()
    orders, payments = landed(spark, root, "raw_orders"), landed(spark, root, "raw_payments")
    control = payment_control(payments, orders, keep=("extract_date",))
    latest = control.groupBy("source_system_payment_id").agg(F.max("extract_date").alias("extract_date"))
    expected = rows(control.join(latest, ["source_system_payment_id", "extract_date"], "left_semi").select(control.columns).drop("extract_date"))

    real_add, seen = feeds.StreamedTables.add, []

    def add_then_stop(self, batch, write):
        real_add(self, batch, write)
        seen.append(batch)
        if len(seen) == 2:
            # The load is finished, but the stream does not learn of it and runs the batch again.
            raise RuntimeError("made-up stop for the test")

    monkeypatch.setattr(feeds.StreamedTables, "add", add_then_stop)
    with pytest.raises(Exception):
        streams.payment_control_stream(spark, unnamed_landing["raw_payments"], orders, work, 2)
    assert rows(streams.payment_control_stream(spark, unnamed_landing["raw_payments"], orders, work, 2)) == expected
    # A lost checkpoint delivers every file again.
    os.rename(f"{work}/_checkpoint", f"{work}/lost")
    assert rows(streams.payment_control_stream(spark, unnamed_landing["raw_payments"], orders, work)) == expected


def test_profile_and_orders_do_not_change_on_replay(spark, data_dir, unnamed_landing):
    root = f"{data_dir}/sf0.001"
    keys = spark.createDataFrame([(i, f"{i}@mail.example", "retail", None) for i in range(1, 60)], KEY_TABLE_SCHEMA)
    key_by_id = spark.range(100, 159).select("id", (F.col("id") - 99).alias("customer_key"))
    catalog = landed(spark, root, "raw_product_catalog")
    for stream in (lambda work: streams.keyed_orders_stream(spark, unnamed_landing["raw_orders"], key_by_id, work, 3),
                   lambda work: streams.profile_stream(spark, unnamed_landing["raw_orders"], keys, key_by_id, catalog, work,
                                                       max_files_per_trigger=3)):
        work = scratch()
        first = rows(stream(work))
        os.rename(f"{work}/_checkpoint", f"{work}/lost")
        assert first and rows(stream(work)) == first


def test_streamed_rows_name_their_landing_file(spark):
    landing = scratch() + "/customers"
    spark.createDataFrame([(1, "a", "b", "c", dt.date(2024, 1, 1))],
                          "id long, first_name string, last_name string, email string, extract_date date").write.partitionBy(
        "extract_date").parquet(landing)
    seen = []
    feeds.run_until_caught_up(feeds.landing_stream(spark, landing, "raw_customers"), scratch(),
                              lambda batch, _: seen.extend(batch.collect()))
    assert [r["location"].startswith("customers/extract_date=2024-01-01/part-") for r in seen] == [True]
