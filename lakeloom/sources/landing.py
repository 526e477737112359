"""Landed feeds: declared schemas, scans that record each row's landing file, and staging.

A feed lands as Parquet files under folders named ``extract_date=YYYY-MM-DD``. A scan reads them
with a declared schema (never inferred), keeps the file each row came from as ``location`` and the
extract day as ``extract_date``. Staging adds the landing timestamp and changes nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Payload columns of each feed as the source system sends them.
FEED_PAYLOADS: dict[str, list[tuple[str, T.DataType]]] = {
    "raw_orders": [
        ("id", T.LongType()),
        ("customer_id", T.LongType()),
        ("product_code", T.StringType()),
        ("order_status", T.StringType()),
        ("checkout_sum", T.DecimalType(18, 2)),
        ("delivery_address", T.StringType()),
        ("unit_price", T.DecimalType(18, 2)),
        ("quantity", T.IntegerType()),
        ("order_tstmp", T.TimestampNTZType()),
    ],
    "raw_payments": [
        ("id", T.LongType()),
        ("order_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("payment_amount", T.DecimalType(18, 2)),
        ("payment_tstmp", T.TimestampNTZType()),
        ("payment_method", T.StringType()),
    ],
    "raw_customers": [
        ("id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
    ],
    "raw_product_catalog": [
        ("product_code", T.StringType()),
        ("product_name", T.StringType()),
        ("unit_price", T.DecimalType(18, 2)),
        ("start_date", T.DateType()),
        ("end_date", T.DateType()),
    ],
    "customer_status_changes": [
        ("event_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("state", T.StringType()),
        ("changed_at", T.TimestampNTZType()),
    ],
}

LANDING_COLUMNS: list[tuple[str, T.DataType]] = [
    ("extract_date", T.DateType()),
    ("location", T.StringType()),
]

KEY_TABLE_SCHEMA = T.StructType([
    T.StructField("customer_key", T.LongType()),
    T.StructField("customer_nk", T.StringType()),
    T.StructField("domain_cd", T.StringType()),
    T.StructField("created_ts", T.TimestampNTZType()),
])

EXTRACT_DATE_PATTERN = r"extract_date=(\d{4}-\d{2}-\d{2})"


def feed_schema(feed: str) -> T.StructType:
    """Declared schema of a landed feed: payload columns, then ``extract_date`` and ``location``."""
    fields = FEED_PAYLOADS[feed] + LANDING_COLUMNS
    return T.StructType([T.StructField(name, dtype) for name, dtype in fields])


def payload_columns(feed: str) -> list[str]:
    return [name for name, _ in FEED_PAYLOADS[feed]]


def extract_date_of(location: str | Column) -> Column:
    """The landing day written in a path (``.../extract_date=2024-01-31/...``), else NULL."""
    loc = F.col(location) if isinstance(location, str) else location
    return F.regexp_extract(loc, EXTRACT_DATE_PATTERN, 1).try_cast("date")


def with_location(raw: DataFrame, feed: str, *more: Column) -> DataFrame:
    """A feed's columns as read from files, ``location`` filled from the file's path where it is missing."""
    from_file = F.regexp_extract(F.col("_metadata.file_path"), r"((?:[^/]*/)?extract_date=[^/]+/[^/]+)$", 1)
    location = F.coalesce(F.col("location"), F.when(from_file != "", from_file),
                          F.col("_metadata.file_name"))
    return raw.select(*payload_columns(feed), "extract_date", location.alias("location"), *more)


def scan_landing(spark: SparkSession, path: str, feed: str, *more: Column) -> DataFrame:
    """Read a landed feed with its declared schema and each row's landing file.

    ``path`` may be one file, a folder of ``extract_date=...`` subfolders or a glob. Rows whose
    file carries no ``location`` column get the file's path from ``extract_date=`` on. The landing
    day is read as it is, so that filters on it skip whole folders. ``more`` adds columns, such as parts
    of Spark's ``_metadata``.
    """
    return with_location(spark.read.schema(feed_schema(feed)).parquet(path), feed, *more)


def read_key_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a key table ``(customer_key, customer_nk, domain_cd, created_ts)``."""
    return spark.read.schema(KEY_TABLE_SCHEMA).parquet(path)


def stage_feed(df: DataFrame, ts_col: str | None = "last_update_ts",
               drop: tuple[str, ...] = ()) -> DataFrame:
    """Staged feed: every landed column unchanged, then the landing timestamp.

    The landing timestamp is ``extract_date`` at midnight. An empty ``ts_col`` adds no column.
    ``drop`` removes transport columns a consumer does not want.
    """
    out = df.drop(*drop) if drop else df
    if ts_col:
        out = out.withColumn(ts_col, F.col("extract_date").cast("timestamp_ntz"))
    return out


def _typed(name: str, dtype: str) -> Column:
    """Landed text as ``dtype``; text that does not fit the type stops the load."""
    value = F.col(name).try_cast(dtype)
    message = F.concat(F.lit(f"column {name} does not hold {dtype}: "), F.col(name))
    return F.when(F.col(name).isNotNull() & value.isNull(), F.raise_error(message)).otherwise(value).alias(name)


def stage_text_feed(df: DataFrame, types: dict[str, str], run_ts: str, ts_col: str = "last_update_ts",
                    drop: tuple[str, ...] = ("location",), location: str = "location") -> DataFrame:
    """Staged feed from columns that landed as text.

    Columns named in ``types`` are converted, all others stay as landed, and transport columns in
    ``drop`` are left out. The landing timestamp is the day in the landing path at midnight, or the
    run time where the path holds none.
    """
    landed_at = F.coalesce(extract_date_of(location).cast("timestamp_ntz"), F.lit(run_ts).cast("timestamp_ntz"))
    columns = [_typed(c, types[c]) if c in types else F.col(c) for c in df.columns if c not in drop]
    return df.select(*columns, landed_at.alias(ts_col))


def landing_inventory(df: DataFrame, feed: str) -> DataFrame:
    """One row per landing file of a feed: its path, the day in the path and its row count."""
    return (df.groupBy("location")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(feed).alias("feed"), "location",
                    extract_date_of("location").alias("extract_date"), "row_count"))


def register_feed(spark: SparkSession, name: str, path: str, feed: str,
                  database: str | None = None) -> DataFrame:
    """Make a landed feed queryable by name, replacing any earlier definition.

    Without ``database`` the name is a session view over the scan. With one, the name becomes an
    external catalog table over the landing folder with the declared schema; its date folders
    are discovered with ``recoverPartitions`` so that no landing day is missing. Either way,
    reading the name returns exactly the landed rows with their landing file.
    """
    if not database:
        scan_landing(spark, path, feed).createOrReplaceTempView(name)
        return spark.table(name)
    qualified = f"{database}.{name}"
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    payload = ", ".join(f"`{n}` {t.simpleString()}" for n, t in FEED_PAYLOADS[feed])
    if path.endswith(".parquet"):
        spark.sql(f"CREATE TABLE {qualified} ({payload}, extract_date date, location string) "
                  f"USING parquet LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE {qualified} ({payload}, location string, extract_date date) "
                  f"USING parquet PARTITIONED BY (extract_date) LOCATION '{path}'")
        spark.catalog.recoverPartitions(qualified)
    return spark.table(qualified)
