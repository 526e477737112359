"""Per-group rankings and ordered, length-capped name lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.columns import trim_trailing


def order_key(value: str, descending: bool) -> list[Column]:
    """Sort keys: ascending with NULL first, or descending with NULL last."""
    return [F.col(value).desc_nulls_last()] if descending else [F.col(value).asc_nulls_first()]


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int = 3,
                    out: str = "_rank") -> DataFrame:
    """Rows whose ``rank()`` within their group is at most ``k``; ties may keep more than ``k``.

    Spark plans the filter as a window group limit before and after the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, F.rank().over(w)).where(F.col(out) <= k)


def ordered_list(df: DataFrame, keys: Sequence[str], name: str, order: Sequence[Column],
                 out: str, max_len: int = 1000, sep: str = ",") -> DataFrame:
    """Per group, names in ``order`` each followed by ``sep``, cut to ``max_len`` characters,
    trailing separators removed. NULL names are skipped; a group with none has a NULL list.

    Only entries that start within the first ``max_len`` characters can reach the output, so the
    list collected per group never holds more than ``max_len`` names, however many rows tie.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(name).isNull(), *order, F.col(name))
    length_before = F.sum(F.length(F.col(name)) + len(sep)).over(w.rowsBetween(Window.unboundedPreceding, -1))
    bounded = (df.withColumn("_pos", F.row_number().over(w))
               .withColumn("_before", F.coalesce(length_before, F.lit(0)))
               .where((F.col("_pos") == 1) | F.col(name).isNotNull() & (F.col("_before") < max_len)))
    named = F.collect_list(F.when(F.col(name).isNotNull(), F.struct("_pos", name)))
    joined = F.concat(F.array_join(F.transform(F.array_sort(named), lambda x: x[name]), sep), F.lit(sep))
    return bounded.groupBy(*keys).agg(F.when(
        F.count(name) > 0, trim_trailing(F.substring(joined, 1, max_len), sep)).alias(out))
