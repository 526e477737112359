"""Stored state: key issuance, versioned publishing, batch merges and jobs without reference SQL."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeloom.jobs import history, marts, staging
from lakeloom.jobs.tables import landed
from lakeloom.operators.keys import KeySpec, issue_keys, lookup_key
from lakeloom.plans.images import status_store, status_timeline
from lakeloom.sources.key_store import KeyStore
from lakeloom.sources.lake import publish_table, read_published
from lakeloom.sources.landing import KEY_TABLE_SCHEMA

RUN = "2024-07-01 00:00:00"


def scratch() -> str:
    return tempfile.mkdtemp(prefix="lakeloom-test-")


def nks(spark, values, col="email"):
    return spark.createDataFrame([(v,) for v in values], f"{col} string")


def key_map(keys):
    return {(r.customer_nk, r.domain_cd): r.customer_key for r in keys.collect()}


def test_keys_continue_from_maximum_and_rerun_adds_nothing(spark):
    store = KeyStore(spark, scratch() + "/keys")
    store.seed(spark.createDataFrame([], KEY_TABLE_SCHEMA))
    retail = KeySpec("retail", "email")
    issue_keys(store, [(retail, nks(spark, ["b", "a", "a"]))], RUN)
    keys = issue_keys(store, [(retail, nks(spark, ["c", "a", " a ", None]))], RUN)
    got = key_map(keys)
    assert got[("a", "retail")] == 1 and got[("b", "retail")] == 2
    assert got[("", "retail")] == 3 and got[("c", "retail")] == 4
    assert got[("UNKNOWN", "")] == -1
    again = issue_keys(store, [(retail, nks(spark, ["c", "a"]))], RUN)
    assert again.count() == keys.count() == 5
    families = KeySpec("families", "last_name", key_col="family_key", mask=True)
    both = issue_keys(store, [(retail, nks(spark, ["d"])), (families, nks(spark, ["a"], "last_name"))], RUN)
    assert key_map(both)[("d", "retail")] == 5 and key_map(both)[("a", "families")] == 6
    looked = lookup_key(nks(spark, ["zz", "a"]), both, retail).collect()
    assert sorted(r.customer_key for r in looked) == [-1, 1]


def test_key_table_has_one_writer(spark):
    store = KeyStore(spark, scratch() + "/keys")
    with store.lock():
        with pytest.raises(RuntimeError):
            with store.lock():
                pass


def test_writer_restarted_after_a_stop_takes_over_its_own_lock(spark):
    store = KeyStore(spark, scratch() + "/keys")
    with open(store.path + ".lock", "w") as left_behind:
        left_behind.write("run-1")
    with pytest.raises(RuntimeError):
        with store.lock("run-2"):
            pass
    with store.lock("run-1"):
        pass


def test_failed_publish_keeps_previous_version(spark):
    path = scratch() + "/table"
    publish_table(spark.range(3), path)
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id"))
                                   .otherwise(F.raise_error(F.lit("made-up failure for the test"))).alias("id"))
    with pytest.raises(Exception):
        publish_table(broken, path)
    assert read_published(spark, path).count() == 3
    publish_table(spark.range(7), path)
    assert read_published(spark, path).count() == 7


@pytest.mark.parametrize("cuts", [["2022-06-30"], ["2021-12-31", "2023-01-31", "2024-03-31"]])
def test_status_batches_in_any_grouping_equal_one_pass(spark, data_dir, cuts):
    events = landed(spark, f"{data_dir}/sf0.001", "customer_status_changes")
    store = status_store(spark, scratch() + "/status")
    bounds = [None, *[dt.date.fromisoformat(c) for c in cuts], None]
    for low, high in zip(bounds, bounds[1:]):
        batch = events
        if low is not None:
            batch = batch.where(F.col("extract_date") > F.lit(low))
        if high is not None:
            batch = batch.where(F.col("extract_date") <= F.lit(high))
        store.apply(batch)
    expected = sorted(map(tuple, status_timeline(events).collect()), key=repr)
    assert sorted(map(tuple, store.history().collect()), key=repr) == expected
    store.apply(events.where(F.col("extract_date") > F.lit(bounds[-2])))
    assert sorted(map(tuple, store.history().collect()), key=repr) == expected


def test_value_rank_approx_within_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = {r.customer_key: r.value_rank for r in marts.customer_value_rank(spark, root).collect()}
    approx = marts.customer_value_rank_approx(spark, root).collect()
    assert len(approx) == len(exact)
    assert max(abs(r.value_rank - exact[r.customer_key]) for r in approx) <= 0.01


def test_registered_feeds_reconcile_with_landed_rows(spark, data_dir):
    root = f"{data_dir}/odd"
    inventory = staging.register_landing_feeds(spark, root)
    totals = {r.feed: r.n for r in inventory.groupBy("feed").agg(F.sum("row_count").alias("n")).collect()}
    for name, feed in staging.FEED_NAMES.items():
        assert totals[name] == landed(spark, root, feed).count() == spark.table(name).count()


def test_sample_and_preview_are_drawn_from_the_input(spark, data_dir):
    root = f"{data_dir}/odd"
    customers = [tuple(r) for r in landed(spark, root, "raw_customers").collect()]
    sample = [tuple(r) for r in staging.sample_customers(spark, root).collect()]
    assert len(sample) == min(1000, len(customers))
    assert all(sample.count(r) <= customers.count(r) for r in set(sample))
    assert staging.preview_orders(spark, root).count() == 100
    assert staging.preview_orders(spark, root, None).count() == landed(spark, root, "raw_orders").count()


def test_payment_control_upsert_keeps_latest_extract_rows(spark, data_dir):
    root = f"{data_dir}/odd"
    upserted = history.upsert_payment_control(spark, root)
    payments = landed(spark, root, "raw_payments")
    latest = payments.groupBy("id").agg(F.max("extract_date").alias("d"))
    expected = payments.join(latest, "id").where(F.col("extract_date") == F.col("d")).count()
    assert upserted.count() == expected
    assert upserted.select("source_system_payment_id").distinct().count() == latest.count()


def test_named_version_is_written_once_and_resumes(spark):
    path = scratch() + "/table"
    first = publish_table(spark.range(3), path, version="run-1")
    again = publish_table(spark.range(9), path, version="run-1")
    assert first.count() == again.count() == 3
    assert publish_table(spark.range(9), path, version="run-2").count() == 9
    assert read_published(spark, path).count() == 9


def test_warehouse_rerun_gives_one_runs_result(spark, data_dir):
    from lakeloom.jobs.warehouse import RetailWarehouse

    root = f"{data_dir}/sf0.001"
    warehouse = RetailWarehouse(spark, scratch() + "/warehouse", RUN)
    first = sorted(map(tuple, warehouse.run(root).collect()), key=repr)
    keys = sorted(map(tuple, warehouse.keys.read().collect()), key=repr)
    again = sorted(map(tuple, RetailWarehouse(spark, warehouse.path, RUN).run(root).collect()), key=repr)
    assert again == first
    assert sorted(map(tuple, warehouse.keys.read().collect()), key=repr) == keys


def test_warehouse_stopped_midway_then_rerun_equals_one_run(spark, data_dir, monkeypatch):
    from lakeloom.jobs import warehouse as wh

    root = f"{data_dir}/sf0.001"
    whole = wh.RetailWarehouse(spark, scratch() + "/whole", RUN)
    expected = sorted(map(tuple, whole.run(root).collect()), key=repr)
    expected_keys = sorted(map(tuple, whole.keys.read().collect()), key=repr)

    stopped = wh.RetailWarehouse(spark, scratch() + "/stopped", RUN)
    real_publish = wh.RetailWarehouse.publish

    def publish_until_summary(self, table, df):
        if table == "sum_product":
            raise RuntimeError("made-up stop for the test")
        return real_publish(self, table, df)

    monkeypatch.setattr(wh.RetailWarehouse, "publish", publish_until_summary)
    with pytest.raises(RuntimeError):
        stopped.run(root)
    monkeypatch.setattr(wh.RetailWarehouse, "publish", real_publish)
    resumed = wh.RetailWarehouse(spark, stopped.path, RUN).run(root)
    assert sorted(map(tuple, resumed.collect()), key=repr) == expected
    assert sorted(map(tuple, stopped.keys.read().collect()), key=repr) == expected_keys


def test_register_feed_as_catalog_table_over_file_and_day_folders(spark, data_dir):
    from lakeloom.sources.landing import register_feed

    root = f"{data_dir}/sf0.001"
    database = "lakeloom_test_landing"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{scratch()}/db'")
    rows = landed(spark, root, "raw_customers")
    as_file = register_feed(spark, "customers_file", f"{root}/raw_customers.parquet", "raw_customers", database)
    assert sorted(map(tuple, as_file.select(*rows.columns).collect()), key=repr) == \
        sorted(map(tuple, rows.collect()), key=repr)
    folders = scratch() + "/customers"
    rows.write.partitionBy("extract_date").parquet(folders)
    as_folders = register_feed(spark, "customers_days", folders, "raw_customers", database)
    assert as_folders.count() == rows.count()
    assert as_folders.select("extract_date").distinct().count() == rows.select("extract_date").distinct().count()
    again = register_feed(spark, "customers_days", folders, "raw_customers", database)
    assert again.count() == rows.count()


def test_warehouse_runs_are_named_after_the_day_by_default(spark):
    from lakeloom.jobs.warehouse import RetailWarehouse

    today = RetailWarehouse(spark, scratch() + "/daily")
    assert today.run_ts > RUN and today.run_ts.endswith(" 00:00:00")
    assert today.run_id != RetailWarehouse(spark, today.path, RUN).run_id
