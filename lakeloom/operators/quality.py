"""Data tests. Each returns the offending rows or values; an empty result passes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, col: str, extra: dict | None = None) -> DataFrame:
    """Non-NULL values that occur on more than one row, with ``row_count``."""
    aggs = [F.count(F.lit(1)).alias("row_count")] + [v.alias(k) for k, v in (extra or {}).items()]
    return (df.where(F.col(col).isNotNull()).groupBy(col).agg(*aggs)
            .where(F.col("row_count") > 1))


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Non-NULL values outside the accepted list, compared exactly, with ``row_count``."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
            .groupBy(col).agg(F.count(F.lit(1)).alias("row_count")))


def count_failures(df: DataFrame, unique: Sequence[str] = (), not_null: Sequence[str] = (),
                   accepted: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Run several data tests on a table in one pass: ``test`` (``column.kind``) and its ``failures``.

    Counts repeated values for ``unique``, rows for ``not_null`` and distinct unlisted values for
    ``accepted``. Values are counted before the shuffle, so a very common one is no burden.
    """
    accepted = accepted or {}
    ids = list(dict.fromkeys([*unique, *not_null]))
    values = [F.struct(F.lit(f"id {c}").alias("_of"), F.col(c).cast("string").alias("_value")) for c in ids]
    values += [F.when(F.col(c).isNotNull() & ~F.col(c).isin(list(listed)),
                      F.struct(F.lit(f"unlisted {c}").alias("_of"), F.col(c).alias("_value"))) for c, listed in accepted.items()]
    counted = (df.select(F.explode(F.array_compact(F.array(*values))).alias("_v")).groupBy("_v._of", "_v._value")
               .agg(F.count(F.lit(1)).alias("_n")))
    tests = ([(f"{c}.unique", (F.col("_of") == f"id {c}") & F.col("_value").isNotNull() & (F.col("_n") > 1), F.lit(1))
              for c in unique]
             + [(f"{c}.not_null", (F.col("_of") == f"id {c}") & F.col("_value").isNull(), F.col("_n")) for c in not_null]
             + [(f"{c}.accepted", F.col("_of") == f"unlisted {c}", F.lit(1)) for c in accepted])
    sums = [F.coalesce(F.sum(F.when(failing, weight)), F.lit(0)).cast("long").alias(name.replace(".", "_"))
            for name, failing, weight in tests]
    rows = [F.struct(F.lit(name).alias("test"), F.col(name.replace(".", "_")).alias("failures")) for name, _, _ in tests]
    return counted.agg(*sums).select(F.inline(F.array(*rows)))
