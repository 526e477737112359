"""Releases, catalog tables, samples, suggestions, data tests and identity groups on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeloom.functions.columns import END_OF_TIME
from lakeloom.jobs import discovery, marts as mart_jobs, staging
from lakeloom.jobs.warehouse import RetailWarehouse
from lakeloom.operators.components import linked_groups
from lakeloom.operators.quality import count_failures
from lakeloom.plans.identity import identity_groups
from lakeloom.plans.marts import recommend_untried
from lakeloom.plans.summaries import customer_product_summary
from lakeloom.sources.lake import committed_versions, publish_table, with_descriptions
from lakeloom.sources.landing import KEY_TABLE_SCHEMA
from lakeloom.sources.releases import Releases

OPEN = dt.datetime.fromisoformat(END_OF_TIME)


def scratch() -> str:
    return tempfile.mkdtemp(prefix="lakeloom-test-")


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_readers_move_to_all_tables_of_a_release_at_once(spark):
    path, releases = scratch(), Releases(spark, scratch())
    with pytest.raises(FileNotFoundError):
        releases.read("orders")
    for name, n in (("run-1", 1), ("run-2", 2), ("run-3", 3)):
        versions = {}
        for table in ("orders", "profile"):
            publish_table(spark.range(n), f"{path}/{table}", version=name)
            versions[table] = committed_versions(spark, f"{path}/{table}")[-1]
            if n > 1:
                # The new orders are written, but readers still see both tables of the release before.
                assert releases.read("orders").count() == releases.read("profile").count() == n - 1
        releases.publish(name, versions)
        assert releases.read("orders").count() == releases.read("profile").count() == n
    releases.publish("run-3", {})
    assert releases.read("orders").count() == 3
    assert len(releases.unread_versions(keep=2)) == 2
    releases.take_back("run-3")
    assert releases.current() == "run-2" and releases.read("profile").count() == 2
    assert releases.read("profile", "run-1").count() == 1
    assert set(releases.unread_versions(keep=1)).isdisjoint(releases.versions("run-2").values())


def test_stopped_warehouse_run_leaves_the_former_release_current(spark, data_dir, monkeypatch):
    root, path = f"{data_dir}/sf0.001", scratch() + "/warehouse"
    first = RetailWarehouse(spark, path, "2024-05-31 00:00:00")
    first.run(root, until="2024-05-31")
    orders = first.releases.read("disc_order").count()
    second = RetailWarehouse(spark, path, "2024-07-01 00:00:00")
    real_publish = RetailWarehouse.publish

    def publish_until_profile(self, table, df):
        if table == "cons_customer_profile":
            raise RuntimeError("made-up stop for the test")
        return real_publish(self, table, df)

    monkeypatch.setattr(RetailWarehouse, "publish", publish_until_profile)
    with pytest.raises(RuntimeError):
        second.run(root)
    assert second.releases.current() == first.run_id and second.releases.read("disc_order").count() == orders
    monkeypatch.setattr(RetailWarehouse, "publish", real_publish)
    RetailWarehouse(spark, path, "2024-07-01 00:00:00").run(root)
    assert second.releases.current() == second.run_id and second.releases.read("disc_order").count() > orders


def test_publishing_again_replaces_the_table_and_renews_its_descriptions(spark, data_dir):
    path, name = scratch() + "/table", "default.lakeloom_described_test"
    publish_table(spark.range(3), path, name=name, description="Old", column_descriptions={"id": "Number"})
    publish_table(spark.range(4), path, name=name, description="It's new", column_descriptions={"id": "A number's id"})
    assert spark.table(name).count() == 4
    assert [c.description for c in spark.catalog.listColumns(name)] == ["A number's id"]
    assert spark.catalog.getTable(name).description == "It's new"
    wider = with_descriptions(spark.range(2).withColumn("more", F.lit("x")), {"more": "Added"})
    publish_table(wider, path, name=name)
    assert spark.table(name).columns == ["id", "more"] and spark.table(name).count() == 2
    assert [c.description or "" for c in spark.catalog.listColumns(name)] == ["", "Added"]
    spark.sql(f"DROP TABLE {name}")

    root, path = f"{data_dir}/sf0.001", scratch() + "/catalog"
    for _ in range(2):
        discovery.discover_product_catalog(spark, root, path)
    assert len(committed_versions(spark, path)) == 2
    profile = mart_jobs.publish_customer_profile(spark, root, "lakeloom_profile_test")
    described = {c.name: c.description for c in spark.catalog.listColumns("default.lakeloom_profile_test")}
    assert described == mart_jobs.PROFILE_COLUMN_DESCRIPTIONS and profile.count() > 0
    spark.sql("DROP TABLE default.lakeloom_profile_test")


def test_samples_are_drawn_without_moving_the_table(spark, data_dir, capsys):
    sample = staging.sample_customers(spark, f"{data_dir}/sf0.01", 50, seed=3)
    assert "Exchange" not in plan_of(sample, capsys) and sample.count() == 50
    assert sample.columns == ["id", "first_name", "last_name", "email", "extract_date", "location"]
    assert sample.collect() == staging.sample_customers(spark, f"{data_dir}/sf0.01", 50, seed=3).collect()
    assert sample.collect() != staging.sample_customers(spark, f"{data_dir}/sf0.01", 50, seed=4).collect()
    # Exact copies in one file are drawn one by one.
    folder = scratch()
    spark.createDataFrame([(1, "a", "b", "c", dt.date(2024, 1, 1), "x")] * 40,
                          staging.landed(spark, f"{data_dir}/odd", "raw_customers").schema).coalesce(1).write.parquet(
        f"{folder}/raw_customers.parquet")
    assert staging.sample_customers(spark, folder, 25).count() == 25


@pytest.mark.parametrize("descending", [False, True])
def test_suggestions_among_many_ties_equal_the_cross_join(spark, descending):
    pick = random.Random(9)
    products = [(f"P{i}", None if i % 50 == 7 else f"{pick.choice('abcxyz') * pick.randint(1, 30)}{i}", OPEN.replace(year=2020),
                 OPEN, pick.choice([1, 1, 1, 1, 2, 3, None, 500 + i])) for i in range(400)]
    bought = {c: set(pick.sample(range(400), pick.choice([0, 1, 5, 120, 390]))) for c in range(12)}
    summary = spark.createDataFrame([(c, f"P{i}") for c, own in bought.items() for i in own] + [(None, "P1"), (3, "gone")],
                                    "customer_key long, product_cd string")
    got = recommend_untried(spark.range(12).withColumnRenamed("id", "customer_key"), summary, spark.createDataFrame(
        products, "product_cd string, product_name string, valid_from timestamp_ntz, valid_to timestamp_ntz, product_order_cnt long"),
        descending=descending)
    expected = {}
    for customer, own in bought.items():
        def place(n):
            return (0 if n is None else n + 1) if not descending else (-(n or -1) if n is not None else 10**6)

        untried = [p for i, p in enumerate(products) if i not in own]
        top = [p for p in untried if sum(place(q[4]) < place(p[4]) for q in untried) < 3]
        names = [p[1] for p in sorted(top, key=lambda p: (place(p[4]), p[1] or "")) if p[1]]
        if top:
            expected[customer] = "".join(f"{name}," for name in names)[:1000].rstrip(",") if names else None
    found = {r["customer_key"]: r["top_ordered_products"] for r in got.collect()}
    assert {c: v for c, v in found.items() if v} == {c: v for c, v in expected.items() if v}


def test_data_tests_read_a_table_once(spark, capsys):
    folder = scratch() + "/rows"
    spark.createDataFrame([(1, "a"), (1, "a"), (2, "z"), (2, "z"), (None, "y"), (None, None), (3, "b")],
                          "id long, status string").write.parquet(folder)
    counted = count_failures(spark.read.parquet(folder), ["id"], ["id"], {"status": ["a", "b"]})
    assert plan_of(counted, capsys).count("FileScan") == 1
    assert {r["test"]: r["failures"] for r in counted.collect()} == {"id.unique": 2, "id.not_null": 2, "status.accepted": 2}
    empty = count_failures(spark.read.parquet(folder).limit(0), ["id"], ["id"], {"status": ["a"]})
    assert {r["failures"] for r in empty.collect()} == {0} and empty.count() == 3


def test_keys_of_one_person_are_found_through_long_chains_and_common_emails(spark):
    chain = [(i, f"mail{i + d}") for i in range(100, 140) for d in (0, 1)]
    crowd = [(i, " shared ") for i in range(1000, 1400)] + [(1399, "own")]
    others = [(1, None), (2, ""), (3, "alone"), (3, "alone"), (4, "Alone")]
    order = random.Random(10)
    rows = chain + crowd + others
    order.shuffle(rows)
    emails = [f"mail{i}" for i in range(100, 141)] + ["shared", "own", "alone", "Alone", "never landed", ""]
    keys = spark.createDataFrame([(i, nk, "retail", None) for i, nk in enumerate(emails)] + [(99, "alone", "families", None)],
                                 KEY_TABLE_SCHEMA)
    got = {r["customer_key"]: (r["person_id"], r["key_count"])
           for r in identity_groups(spark.createDataFrame(rows, "id long, email string"), keys).collect()}
    assert got == {**{i: (100, 41) for i in range(41)}, 41: (1000, 2), 42: (1000, 2), 43: (3, 1), 44: (4, 1)}
    assert linked_groups(spark.createDataFrame([(1, 1), (None, 2)], "a long, b long")).count() == 0


def test_customer_summary_shuffles_orders_once(spark, capsys):
    orders = spark.createDataFrame(
        [(1, "a", 2), (1, "A", 2), (1, "a", 3), (1, "b", None), (None, "a", 4)], "customer_key long, product_cd string, quantity int"
    ).withColumns({"checkout_sum": F.lit(1).cast("decimal(18,2)"), "order_dttm": F.lit("2024-01-01").cast("timestamp_ntz")})
    summary = customer_product_summary(orders)
    assert plan_of(summary, capsys).count("Exchange hashpartitioning") == 1
    assert sorted((row.customer_key or 0, row.customer_order_cnt or 0) for row in summary.collect()) == [(0, 4), (1, 0), (1, 5)]
