"""Intermediate tables in the cluster's shared folder.

An operator that reads an intermediate result more than once writes it first. A lost executor then
costs a re-read, never a recomputation, and Spark knows the table's size when it plans a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.session import scratch_path


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` under the session's checkpoint folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.options(compression="zstd", **options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """The rows, stored as ``doc``, and a number ``row`` that tells even equal rows apart."""
    return stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "rows")
