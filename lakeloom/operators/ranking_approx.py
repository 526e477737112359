"""Approximate percent rank from a quantile sketch, for tables too large to sort.

``percentile_approx`` summarizes the non-NULL values in one partial aggregate. The sketch's
boundaries at ``steps`` evenly spaced fractions are broadcast (their number is fixed, not
data-sized), and each row's fraction of smaller values is read off them with a binary search
(``Bucketizer``), JVM-side. The error is at most ``1/steps + 1/accuracy`` of the non-NULL rows,
rescaled to ``(r-1)/(n-1)``; the result never decreases as the value grows and equal values get
equal ranks. Small inputs (below ``accuracy`` rows) are summarized exactly.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_STEPS = 1000
DEFAULT_ACCURACY = 100_000


def approximate_percent_rank(df: DataFrame, value: str, out: str = "value_rank",
                             steps: int = DEFAULT_STEPS, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Add ``out`` ~ ``(rank - 1) / (n - 1)`` by ``value`` ascending, NULL first."""
    fractions = [i / steps for i in range(1, steps + 1)]
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.count(value).alias("n_values"),
                   F.percentile_approx(F.col(value).cast("double"), fractions, accuracy).alias("q")).first()
    n, n_values, quantiles = stats["n"], stats["n_values"], stats["q"] or []
    n_nulls = n - n_values
    if n <= 1 or not quantiles:
        return df.withColumn(out, F.lit(0.0))
    # Distinct boundaries and, for each, the fraction of values strictly below the next one.
    bounds: list[float] = []
    below: list[float] = []
    for i, q in enumerate(quantiles):
        if bounds and q == bounds[-1]:
            below[-1] = (i + 1) / steps
        else:
            bounds.append(q)
            below.append((i + 1) / steps)
    # Splits just above each boundary: a value's bucket counts the boundaries strictly below it.
    splits = [float("-inf"), *[math.nextafter(b, math.inf) for b in bounds], float("inf")]
    fraction_below = [0.0, *below]
    bucketizer = Bucketizer(splits=splits, inputCol="_v", outputCol="_bucket", handleInvalid="keep")
    tagged = bucketizer.transform(df.withColumn("_v", F.col(value).cast("double")))
    lookup = F.array(*[F.lit(f) for f in fraction_below])
    share = F.element_at(lookup, F.col("_bucket").cast("int") + 1)
    estimate = (F.lit(n_nulls) + F.lit(n_values) * share) / F.lit(n - 1)
    rank = F.when(F.col(value).isNull(), F.lit(0.0)).otherwise(F.least(F.lit(1.0), F.greatest(F.lit(0.0), estimate)))
    return tagged.withColumn(out, rank.cast("double")).drop("_v", "_bucket")
