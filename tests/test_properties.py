"""Property tests on random small inputs: history invariants and key issuance invariants."""

from __future__ import annotations

import datetime as dt
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from lakeloom.operators.history import merge_change_points, resolve_change_points, timeline
from lakeloom.operators.keys import KeySpec, issue_keys
from lakeloom.sources.key_store import KeyStore
from lakeloom.sources.landing import KEY_TABLE_SCHEMA

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
                       T.StructField("batch", T.IntegerType()), T.StructField("s", T.StringType())])
BASE = dt.datetime(2024, 1, 1)

event = st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 12), st.integers(0, 3),
                  st.sampled_from(["A", "B", None]))
RUNS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def frame(spark, events):
    return spark.createDataFrame([(k, BASE + dt.timedelta(hours=h), b, s) for k, h, b, s in events], SCHEMA)


@RUNS
@given(st.lists(event, min_size=1, max_size=30))
def test_periods_never_overlap_and_neighbours_differ(spark, events):
    df = frame(spark, events)
    points = resolve_change_points(df, ["k"], "ts", ["batch"], ["batch", "s"])
    plain = timeline(points, ["k"], "ts", ["s"])
    assert rows(timeline(points, ["k"], "ts", ["s"], split_keys=True, num_ranges=3)) == rows(plain)
    by_key: dict = {}
    for r in plain.collect():
        by_key.setdefault(r.k, []).append(r)
    for periods in by_key.values():
        periods.sort(key=lambda r: r.valid_from)
        for before, after in zip(periods, periods[1:]):
            assert before.valid_to == after.valid_from
            assert before.s != after.s
        assert all(p.valid_from < p.valid_to for p in periods)


@RUNS
@given(st.lists(event, min_size=1, max_size=30), st.lists(st.integers(0, 2), min_size=30, max_size=30))
def test_any_batching_gives_the_same_history(spark, events, groups):
    whole = frame(spark, events)
    one_pass = timeline(resolve_change_points(whole, ["k"], "ts", ["batch"], ["batch", "s"]), ["k"], "ts", ["s"])
    changes = history = None
    for g in range(3):
        part = [e for e, grp in zip(events, groups) if grp == g]
        if not part:
            continue
        batch = frame(spark, part)
        if changes is None:
            changes, history = merge_change_points(batch.limit(0), batch, ["k"], "ts", ["batch"], ["s"])
        else:
            changes, history = merge_change_points(changes, batch, ["k"], "ts", ["batch"], ["s"], history=history)
        changes, history = changes.cache(), history.cache()
    assert rows(history) == rows(one_pass)


@RUNS
@given(st.lists(st.lists(st.sampled_from(["x", " x", "y", "Y", "", None, "z", "é"]), max_size=6),
                min_size=1, max_size=3))
def test_keys_unique_dense_and_stable(spark, loads):
    store = KeyStore(spark, tempfile.mkdtemp(prefix="lakeloom-prop-") + "/keys")
    store.seed(spark.createDataFrame([(7, "seed", "retail", BASE)], KEY_TABLE_SCHEMA))
    retail = KeySpec("retail", "email")
    issued: dict = {}
    for load in loads:
        keys = issue_keys(store, [(retail, spark.createDataFrame([(v,) for v in load], "email string"))],
                          "2024-07-01 00:00:00").collect()
        current = {r.customer_nk: r.customer_key for r in keys if r.domain_cd == "retail"}
        assert all(current[nk] == key for nk, key in issued.items())
        issued = current
    new_keys = sorted(k for nk, k in issued.items() if nk != "seed")
    assert new_keys == list(range(8, 8 + len(new_keys)))
    expected = {(v or "").strip() for load in loads for v in load} | {"seed"}
    assert set(issued) == expected
