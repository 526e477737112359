"""Global numbering and ranking without a single-partition window.

``row_number()`` or ``rank()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned on the sort key instead, each range is numbered locally,
and each range is shifted by the number of rows in the ranges before it. Only the per-range
counts (one row per partition) travel to a single place.

The range boundaries come from sampling, so the partitioned rows are checkpointed once: later
stages then see the same boundaries even if a task is re-run after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.session import ensure_checkpoint_dir

_BUCKET = "_range_bucket"


def _num_ranges(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _ranged(df: DataFrame, order: Sequence[Column], num_ranges: int | None) -> DataFrame:
    """Range-partition on ``order``, tag each row with its range, and fix the ranges."""
    ensure_checkpoint_dir(df.sparkSession)
    n = num_ranges or _num_ranges(df)
    return df.repartitionByRange(n, *order).withColumn(_BUCKET, F.spark_partition_id()).checkpoint()


def _range_offsets(ranged: DataFrame, weight: Column) -> DataFrame:
    """Per range, the total weight of all earlier ranges and of all ranges (a handful of rows)."""
    totals = ranged.groupBy(_BUCKET).agg(F.sum(weight).alias("_w"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(_BUCKET, F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_offset"),
                         F.sum("_w").over(Window.partitionBy()).cast("long").alias("_total"))


def dense_sequence(df: DataFrame, order: Sequence[Column], out: str = "seq",
                   start: int | Column = 1, num_ranges: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` with no gaps, across all partitions.

    Rows that tie on ``order`` get distinct numbers in arbitrary order; give a total order for
    a reproducible numbering.
    """
    ranged = _ranged(df, order, num_ranges)
    offsets = _range_offsets(ranged, F.lit(1))
    local = Window.partitionBy(_BUCKET).orderBy(*order)
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (ranged.join(F.broadcast(offsets), _BUCKET)
            .withColumn(out, (F.col("_offset") + F.row_number().over(local) - 1 + start_col).cast("long"))
            .drop(_BUCKET, "_offset", "_total"))


def global_rank(df: DataFrame, value: str, ascending: bool = True, out: str = "rank",
                count_out: str | None = None, num_ranges: int | None = None,
                ties_out: str | None = None) -> DataFrame:
    """SQL ``rank()`` over the whole table by one column: ties share a rank, the next rank skips.

    Ascending order puts NULL first, descending order puts it last. Rows are first counted per
    distinct value (a partial aggregate, so a value held by a third of all rows is one row
    after the map side); only the distinct values are range-numbered, and the ranks are joined
    back on the value. ``count_out`` adds the total row count ``n``, ``ties_out`` the number of
    rows sharing the value. With both, the rank in the opposite order is
    ``n + 2 - rank - ties``.
    """
    key = F.col(value).asc_nulls_first() if ascending else F.col(value).desc_nulls_last()
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    ranged = _ranged(counts, [key], num_ranges)
    offsets = _range_offsets(ranged, F.col("_cnt"))
    local_before = Window.partitionBy(_BUCKET).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    extra = ([F.col("_total").alias(count_out)] if count_out else []) + (
        [F.col("_cnt").alias(ties_out)] if ties_out else [])
    ranks = (ranged.join(F.broadcast(offsets), _BUCKET)
             .select(F.col(value).alias("_v"),
                     (F.col("_offset") + F.coalesce(F.sum("_cnt").over(local_before), F.lit(0)) + 1)
                     .cast("long").alias(out), *extra))
    return df.join(ranks, F.col(value).eqNullSafe(F.col("_v")), "inner").drop("_v")


def percent_rank_from(rank: str | Column, n: str | Column) -> Column:
    """``(rank - 1) / (n - 1)``, and 0 when there is a single row."""
    r = F.col(rank) if isinstance(rank, str) else rank
    cnt = F.col(n) if isinstance(n, str) else n
    return F.when(cnt <= 1, F.lit(0.0)).otherwise((r - 1).cast("double") / (cnt - 1).cast("double"))
