"""Erasure of customers: what goes, what stays, and what a stop or a second run leaves."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from lakeloom.jobs.privacy import erase_customer_data
from lakeloom.jobs.tables import issued_keys, landed
from lakeloom.plans.discovery import customer_key_by_id, keyed_customers, keyed_orders
from lakeloom.plans.privacy import CustomerRecords
from lakeloom.plans.summaries import customer_product_summary
from lakeloom.sources.landing import stage_feed
from lakeloom.sources.loads import Load


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def summary(records: CustomerRecords):
    customers, orders, keys = (records.tables.read(name) for name in ("raw_customers", "raw_orders", "customer_keys"))
    return rows(customer_product_summary(keyed_orders(orders, customer_key_by_id(keyed_customers(stage_feed(customers), keys)))))


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_erasure_keeps_keys_and_summaries_and_a_second_run_finds_nothing(spark, data_dir, scale, monkeypatch):
    root, path = f"{data_dir}/{scale}", tempfile.mkdtemp(prefix="lakeloom-test-") + "/records"
    records = CustomerRecords(spark, path)
    records.store(landed(spark, root, "raw_customers"), landed(spark, root, "raw_orders"), issued_keys(spark, root))
    before = summary(records)

    real_write = Load.write

    def write_until_keys(self, name, df, replaced=None):
        if name == "customer_keys":
            raise RuntimeError("made-up stop for the test")
        return real_write(self, name, df, replaced)

    monkeypatch.setattr(Load, "write", write_until_keys)
    with pytest.raises(RuntimeError):
        erase_customer_data(spark, root, path=path)
    monkeypatch.setattr(Load, "write", real_write)
    assert summary(records) == before

    first = erase_customer_data(spark, root, path=path)
    assert first.count() == 5 and first.agg(F.sum("erased_values")).first()[0] > 0
    assert summary(records) == before
    assert {r["erased_values"] for r in erase_customer_data(spark, root, path=path).collect()} == {0}
    assert records.tables.read("raw_orders").count() == landed(spark, root, "raw_orders").count()
