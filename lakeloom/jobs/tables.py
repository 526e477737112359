"""Access to a folder of landed tables: ``<root>/<table>.parquet`` (a file or a folder of files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.operators.keys import KeySpec, issue_keys
from lakeloom.plans.discovery import RETAIL, RUN_TS
from lakeloom.session import scratch_path
from lakeloom.sources.key_store import KeyStore
from lakeloom.sources.landing import read_key_table, scan_landing, stage_feed


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def landed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """A landed feed as read from its files, with its declared schema."""
    return scan_landing(spark, table_path(root, feed), feed)


def staged(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """A landed feed with its landing timestamp ``last_update_ts``."""
    return stage_feed(landed(spark, root, feed))


def earlier_keys(spark: SparkSession, root: str) -> DataFrame:
    """The key table as earlier loads left it."""
    return read_key_table(spark, table_path(root, "customer_keys"))


def key_store(spark: SparkSession, root: str) -> KeyStore:
    """A fresh writable key table on top of the earlier loads' keys (read in place)."""
    return KeyStore(spark, scratch_path(spark, "customer_keys"), base=table_path(root, "customer_keys"))


def issued_keys(spark: SparkSession, root: str, specs: tuple[KeySpec, ...] = (RETAIL,),
                run_ts: str = RUN_TS) -> DataFrame:
    """Issue keys for every role over all landed customers and return the whole key table."""
    customers = landed(spark, root, "raw_customers")
    return issue_keys(key_store(spark, root), [(spec, customers) for spec in specs], run_ts)
