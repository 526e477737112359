"""Lake tables published as immutable versions.

A published table is a folder of immutable versions. A version becomes visible only once Spark
has committed it (its ``_SUCCESS`` marker exists), and readers always take the newest committed
version. Writing a new version therefore never disturbs readers of the old one, and a failed
write leaves the old version current. This also avoids overwriting a path that the same plan
reads, which Parquet tables do not allow.

With a V2 catalog that supports atomic replacement (e.g. Iceberg), ``publish_table`` writes
through ``DataFrameWriterV2.createOrReplace`` instead.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Committed version folders of a published table, oldest first."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(status.getPath().toString())
    return sorted(out)


def current_version(spark: SparkSession, path: str) -> str | None:
    versions = committed_versions(spark, path)
    return versions[-1] if versions else None


def named_version(spark: SparkSession, path: str, version: str) -> str | None:
    """The folder of the committed version ``version`` of a published table, if there is one."""
    prefix = f"{VERSION_PREFIX}{version}."
    return next((v for v in committed_versions(spark, path) if v.rsplit("/", 1)[-1].startswith(prefix)), None)


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest committed version of a published table."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no committed version under {path}")
    return spark.read.parquet(version)


def with_descriptions(df: DataFrame, columns: dict[str, str] | None) -> DataFrame:
    """Attach column descriptions as schema metadata; Parquet keeps them in its footer."""
    for name, text in (columns or {}).items():
        df = df.withMetadata(name, {**df.schema[name].metadata, "comment": text})
    return df


def publish_table(df: DataFrame, path: str | None = None, *, name: str | None = None,
                  description: str | None = None,
                  column_descriptions: dict[str, str] | None = None,
                  version: str | None = None) -> DataFrame:
    """Replace a lake table with ``df`` so that readers switch only after a complete write.

    ``path`` is the table's folder of versions. ``name`` (``catalog.database.table`` or
    ``database.table``) also registers the table in a catalog: on the session catalog as an
    external Parquet table whose location moves to the new version after it is committed, on
    any other catalog through ``writeTo(...).createOrReplace()``. ``version`` names the
    version (e.g. after a run id): if an attempt at that version is already committed, nothing is
    written, so a run restarted after a stop resumes without rewriting finished tables; an
    interrupted attempt is left alone and a new attempt folder is written. Returns the published
    table read back.
    """
    spark = df.sparkSession
    df = with_descriptions(df, column_descriptions)
    if name and _is_v2_catalog(name):
        writer = df.writeTo(name)
        if description:
            writer = writer.tableProperty("comment", description)
        writer.createOrReplace()
        return spark.table(name)
    if path is None:
        raise ValueError("a path is needed to publish on the session catalog")
    if version is not None:
        done = named_version(spark, path, version)
        if done:
            return spark.read.parquet(done)
        version = f"{path.rstrip('/')}/{VERSION_PREFIX}{version}.{uuid.uuid4().hex[:8]}"
    else:
        version = f"{path.rstrip('/')}/{VERSION_PREFIX}{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(version, compression="zstd")
    if name:
        _point_catalog_table(spark, name, version, df, description)
        return spark.table(name)
    return spark.read.parquet(version)


def _is_v2_catalog(name: str) -> bool:
    parts = name.split(".")
    return len(parts) == 3 and parts[0] != "spark_catalog"


def _point_catalog_table(spark: SparkSession, name: str, version: str, df: DataFrame,
                         description: str | None) -> None:
    """Let a catalog name mean the new version, with its columns and all descriptions as they are now."""
    name = name.removeprefix("spark_catalog.")
    columns = [(field.name, field.dataType.simpleString()) for field in df.schema.fields]
    known = spark.catalog.tableExists(name)
    if known and [(field.name, field.dataType.simpleString()) for field in spark.table(name).schema.fields] != columns:
        # An external table: its files stay.
        spark.sql(f"DROP TABLE {name}")
        known = False
    if known:
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"CREATE TABLE {name} ({', '.join(f'`{column}` {kind}' for column, kind in columns)}) USING parquet "
                  f"LOCATION '{version}'")
    for field in df.schema.fields:
        comment = _quote(field.metadata.get("comment", ""))
        spark.sql(f"ALTER TABLE {name} ALTER COLUMN `{field.name}` COMMENT '{comment}'")
    spark.sql(f"COMMENT ON TABLE {name} IS '{_quote(description or '')}'")


def _quote(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")
