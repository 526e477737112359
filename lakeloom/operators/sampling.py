"""Previews and repeatable random samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def limit_rows(df: DataFrame, n: int | None) -> DataFrame:
    """Any ``n`` rows of a table (``TOP n``); ``None`` means all rows."""
    return df if n is None else df.limit(n)


def sample_rows(df: DataFrame, n: int, seed: int = 0, place: Sequence[str] = ()) -> DataFrame:
    """Exactly ``min(n, count)`` rows drawn without replacement, the same for the same seed.

    Each row gets a pseudo-random number from a seeded hash, and the ``n`` smallest are kept. Spark plans
    this as a top-n per task, merged once, so no more than ``n`` rows leave a task. The hash is taken of the
    columns ``place``, which tell every row apart, such as its file and its position there, and are dropped.
    Without them it is taken of the row's content and, among exact copies, its number, which shuffles all rows.
    """
    if place:
        return df.orderBy(F.xxhash64(F.lit(seed), *place), *place).limit(n).drop(*place)
    cols = [F.col(c) for c in df.columns]
    content = df.withColumn("_content", F.xxhash64(*cols))
    copy = F.row_number().over(Window.partitionBy("_content").orderBy(*cols))
    ranked = content.withColumn("_draw", F.xxhash64(F.lit(seed), "_content", copy))
    return ranked.orderBy("_draw", *cols).limit(n).drop("_draw", "_content")
