"""Valid-time history: change points, timelines, merges of late batches and delta selection.

A history is a set of versions ``(key..., payload..., valid_from, valid_to)`` that never overlap
per key. It is derived from *change points*: ``(key, valid_from, payload)`` rows, at most one per
key and start. Keeping the change points beside the history makes late data exact: a batch
rewrites the change points of only the keys it touches and rebuilds their timelines, so an event
that lands inside an already merged period splits it correctly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.columns import END_OF_TIME, at
from lakeloom.session import ensure_checkpoint_dir

_RANGE = "_time_range"


def valid_at(df: DataFrame, instant: str | Column, start: str = "valid_from",
             end: str = "valid_to") -> DataFrame:
    """Versions in force at an instant: ``valid_from <= t < valid_to`` (half-open)."""
    t = at(instant) if isinstance(instant, str) else instant
    return df.where((F.col(start) <= t) & (t < F.col(end)))


def resolve_change_points(events: DataFrame, keys: Sequence[str], ts: str,
                          winner: Sequence[str | Column], payload: Sequence[str]) -> DataFrame:
    """One change point per ``(key, ts)``: the event greatest in ``winner`` order wins.

    ``winner`` columns compare in order, NULL lowest; the payload breaks remaining ties so the
    choice is deterministic. This is an aggregate, so a key holding a large share of all events
    is combined on the map side rather than collected into one task.
    """
    winner_cols = [F.col(c) if isinstance(c, str) else c for c in winner]
    fields = [c.alias(f"_w{i}") for i, c in enumerate(winner_cols)]
    fields += [F.col(p).alias(p) for p in payload]
    best = F.max(F.struct(*fields)).alias("_best")
    return (events.groupBy(*keys, ts).agg(best)
            .select(*keys, ts, *[F.col(f"_best.{p}").alias(p) for p in payload]))


def timeline(change_points: DataFrame, keys: Sequence[str], ts: str, payload: Sequence[str],
             start: str = "valid_from", end: str = "valid_to", split_keys: bool = False,
             num_ranges: int | None = None) -> DataFrame:
    """Turn change points into non-overlapping periods, merging neighbours with equal payloads.

    Per key, in time order, a change point whose payload equals the previous one (NULLs equal)
    continues that period. Each period ends where the next begins; the last is open until
    ``9999-12-31 23:59:59.999999``.

    By default each key's change points are ordered in one window partition, which suits keys
    whose change points are bounded (e.g. one per landing day). With ``split_keys=True`` the
    points are range-partitioned on (key, time) so that a key holding a large share of all
    points is spread over many tasks; neighbours across range boundaries are stitched through a
    small per-range summary.
    """
    if split_keys:
        return _timeline_by_ranges(change_points, keys, ts, payload, start, end, num_ranges)
    w = Window.partitionBy(*keys).orderBy(ts)
    same = F.lit(True)
    for p in payload:
        same = same & F.lag(F.col(p)).over(w).eqNullSafe(F.col(p))
    first = F.row_number().over(w) == 1
    starts = change_points.withColumn("_continues", ~first & same).where(~F.col("_continues"))
    w2 = Window.partitionBy(*keys).orderBy(ts)
    return (starts.select(*keys, *payload, F.col(ts).alias(start),
                          F.coalesce(F.lead(F.col(ts)).over(w2), at(END_OF_TIME)).alias(end)))


def _same_keys(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def _timeline_by_ranges(change_points: DataFrame, keys: Sequence[str], ts: str, payload: Sequence[str],
                        start: str, end: str, num_ranges: int | None) -> DataFrame:
    ensure_checkpoint_dir(change_points.sparkSession)
    n = num_ranges or max(1, int(change_points.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    points = (change_points.select(*keys, ts, *payload).repartitionByRange(n, *keys, ts)
              .withColumn(_RANGE, F.spark_partition_id()).checkpoint())
    part = [_RANGE, *keys]
    # Neighbours inside each range.
    w = Window.partitionBy(*part).orderBy(ts)
    local = points.select(*part, ts, *payload, F.row_number().over(w).alias("_i"),
                          *[F.lag(p).over(w).alias(f"_prev_{p}") for p in payload])
    # The previous range's last point of the same key: at most one row per key and range.
    last = points.groupBy(*part).agg(F.max(F.struct(F.col(ts).alias("_t"), *[F.col(p) for p in payload]))
                                     .alias("_last"))
    by_range = Window.partitionBy(*keys).orderBy(_RANGE)
    carry = last.select(*part, F.lag("_last").over(by_range).alias("_carry"))
    joined = local.join(carry, _same_keys(local, carry, part), "left").select(local["*"], carry["_carry"])
    same_first = F.col("_carry").isNotNull()
    same_next = F.lit(True)
    for p in payload:
        same_first = same_first & F.col(f"_carry.{p}").eqNullSafe(F.col(p))
        same_next = same_next & F.col(f"_prev_{p}").eqNullSafe(F.col(p))
    continues = F.when(F.col("_i") == 1, same_first).otherwise(same_next)
    starts = joined.where(~continues).select(*part, ts, *payload)
    # The next start of the same key: inside the range, else the first start of a later range.
    w2 = Window.partitionBy(*part).orderBy(ts)
    local_next = starts.withColumn("_next", F.lead(ts).over(w2))
    firsts = starts.groupBy(*part).agg(F.min(ts).alias("_first"))
    after = firsts.select(*part, F.lead("_first").over(by_range).alias("_after"))
    stitched = local_next.join(after, _same_keys(local_next, after, part), "left")
    return stitched.select(*[local_next[k] for k in keys], *[local_next[p] for p in payload],
                           local_next[ts].alias(start),
                           F.coalesce(local_next["_next"], after["_after"], at(END_OF_TIME)).alias(end))


def touched(df: DataFrame, batch: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Rows of ``df`` whose key occurs (``left_semi``) or not (``left_anti``) in ``batch``.

    Keys compare NULL-safely, so a NULL key is a key like any other.
    """
    batch_keys = batch.select(*[F.col(k).alias(f"_b_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_b_{k}"))
        cond = term if cond is None else cond & term
    return df.join(batch_keys, cond, how)


def rebuild_touched(changes: DataFrame, batch: DataFrame, keys: Sequence[str], ts: str,
                    winner: Sequence[str | Column], payload: Sequence[str]) -> DataFrame:
    """All change points of the keys in ``batch``, from stored ones and the batch, winners chosen again."""
    cols = [*keys, ts, *[c for c in winner if isinstance(c, str) and c not in (*keys, ts, *payload)], *payload]
    cols = list(dict.fromkeys(cols))
    affected = touched(changes.select(*cols), batch, keys, "left_semi")
    return _resolve_keeping(affected.unionByName(batch.select(*cols)), keys, ts, winner, payload, cols)


def merge_change_points(changes: DataFrame, batch: DataFrame, keys: Sequence[str], ts: str,
                        winner: Sequence[str | Column], payload: Sequence[str],
                        history: DataFrame | None = None,
                        start: str = "valid_from", end: str = "valid_to",
                        split_keys: bool = False) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of change points into stored change points and history.

    Only keys present in the batch are rebuilt: their stored change points are combined with the
    batch, winners are chosen again, and their timeline is rebuilt. All other keys keep their
    rows. Replaying a batch changes nothing. ``changes`` and ``batch`` must both carry the
    ``winner`` columns. Returns ``(changes, history)`` after the merge.
    """
    new_points = rebuild_touched(changes, batch, keys, ts, winner, payload)
    kept_points = touched(changes.select(*new_points.columns), batch, keys, "left_anti")
    new_changes = kept_points.unionByName(new_points)
    rebuilt = timeline(new_points, keys, ts, payload, start, end, split_keys)
    if history is None:
        return new_changes, timeline(new_changes, keys, ts, payload, start, end, split_keys)
    kept_history = touched(history, batch, keys, "left_anti").select(*rebuilt.columns)
    return new_changes, kept_history.unionByName(rebuilt)


def _resolve_keeping(events: DataFrame, keys: Sequence[str], ts: str,
                     winner: Sequence[str | Column], payload: Sequence[str],
                     cols: Sequence[str]) -> DataFrame:
    """Like ``resolve_change_points`` but keeps the winner columns for later merges."""
    winner_cols = [F.col(c) if isinstance(c, str) else c for c in winner]
    fields = [c.alias(f"_w{i}") for i, c in enumerate(winner_cols)]
    rest = [c for c in cols if c not in (*keys, ts)]
    fields += [F.col(c).alias(c) for c in rest]
    best = F.max(F.struct(*fields)).alias("_best")
    return (events.groupBy(*keys, ts).agg(best)
            .select(*keys, ts, *[F.col(f"_best.{c}").alias(c) for c in rest]))


def high_water_mark(target: DataFrame | None, column: str):
    """The greatest value of ``column`` in a target table, or None when it is absent or empty."""
    if target is None:
        return None
    return target.agg(F.max(column)).first()[0]


def delta_after(source: DataFrame, target: DataFrame | None, source_ts: str,
                target_ts: str) -> DataFrame:
    """Source rows strictly later than the greatest ``target_ts`` of the target.

    An absent or empty target selects everything. The high-water mark is one scalar, passed as
    a literal so that the filter reaches the scan and prunes landing folders.
    """
    mark = high_water_mark(target, target_ts)
    if mark is None:
        return source
    return source.where(F.col(source_ts) > F.lit(str(mark)).cast(source.schema[source_ts].dataType))


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                keep: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (NULL lowest), with columns ``keep``.

    Computed as ``max(struct(...))`` so that partial aggregation combines a hot key map-side. Columns
    both ordered by and kept are shuffled once.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    place = {c: f"_o{i}" for i, c in enumerate(order) if isinstance(c, str)}
    fields = [c.alias(f"_o{i}") for i, c in enumerate(order_cols)] + [F.col(k).alias(k) for k in keep if k not in place]
    return (df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
            .select(*keys, *[F.col(f"_best.{place.get(k, k)}").alias(k) for k in keep]))


def rows_of_latest_day(df: DataFrame, key: str, day: str = "extract_date") -> DataFrame:
    """Each key's rows from its latest landing day, copies included; all rows without a key stay."""
    latest = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(day).alias("_latest"))
    kept = df.join(latest, [key], "left")
    return kept.where(F.col(key).isNull() | (F.col(day) == F.col("_latest"))).select(*df.columns)
