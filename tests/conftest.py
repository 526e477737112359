"""Shared fixtures: one local Spark session and the test-data folder from TEST_DATA_DIR."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pytest

from lakeloom.session import build_session

TABLES = ["raw_orders", "raw_payments", "raw_customers", "raw_product_catalog",
          "customer_status_changes", "customer_keys"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", shuffle_partitions=8, app="lakeloom-tests")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each landed table registered as a view under its own name."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(values) -> list[tuple]:
    """Rows as normalized tuples in a canonical order, for multiset comparison."""
    out = [tuple(_norm(x) for x in r) for r in values]
    return sorted(out, key=repr)
