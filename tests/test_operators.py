"""Small, hand-built cases for the generic operators, including odd rows (NULLs, ties, repeats)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions import columns as C
from lakeloom.operators.history import merge_change_points, resolve_change_points, timeline
from lakeloom.operators.lists import order_key, ordered_list, top_k_per_group
from lakeloom.operators.numbering import dense_sequence, global_rank
from lakeloom.operators.ranking_approx import approximate_percent_rank
from lakeloom.operators.sampling import sample_rows
from lakeloom.plans.images import status_transitions
from lakeloom.sources.key_store import KeyStore
from lakeloom.sources.landing import KEY_TABLE_SCHEMA, extract_date_of, scan_landing

END = dt.datetime(9999, 12, 31, 23, 59, 59, 999999)


def t(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day)


def test_natural_key_keeps_positions_of_null_parts(spark):
    df = spark.createDataFrame([(" a ", None, "b")], "x string, y string, z string")
    assert df.select(C.natural_key(["x", "y", "z"])).first()[0] == "a||b"
    assert df.select(C.natural_key("y")).first()[0] == ""


def test_mask_email(spark):
    # Made-up addresses for the test.
    rows = [("alice@x.io",), ("abc@x.io",), ("al@x.io",), ("noat",), (None,), ("",), ("abcd@e@f",)]
    got = [r[0] for r in spark.createDataFrame(rows, "e string").select(C.mask_email("e")).collect()]
    assert got == ["ali***@x.io", "abc***@x.io", "al@x.io", "noat", None, "", "abc***@e@f"]


def test_code_form(spark):
    rows = [("ab-1",), ("AB-1 ",), ("abcdefghijklm",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "c string").select(C.code_form("c")).collect()]
    assert got == ["AB-1", "AB-1", "ABCDEFGHIJ", None]


def test_non_latin(spark):
    rows = [("café",), ("a–b",), ("北京",), (None,)]
    df = spark.createDataFrame(rows, "s string").select(C.has_non_latin("s"), C.first_non_latin("s"))
    assert [tuple(r) for r in df.collect()] == [(False, ""), (True, "–"), (True, "北"), (None, None)]


def test_period_arithmetic_counts_calendar_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31, 23), dt.datetime(2024, 2, 1, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert tuple(df.select(C.days_between("a", "b"), C.months_between_starts("a", "b")).first()) == (1, 1)


@pytest.mark.parametrize("rank,n,expected", [(10, 201, "0.5"), (1, 1, "0.0"), (201, 201, "10.0"),
                                             (2, 3, "5.0"), (1, 2, "0.0")])
def test_score_out_of_ten(spark, rank, n, expected):
    df = spark.createDataFrame([(rank, n)], "r int, n int")
    assert df.select(C.tenths_to_score(C.score_tenths("r", "n")).cast("string")).first()[0] == expected


def test_dense_sequence_is_gapless_in_binary_order(spark):
    values = ["b", "a", "é", "Z", "c", "", "aa"]
    df = spark.createDataFrame([(v,) for v in values], "nk string")
    got = dense_sequence(df, [F.col("nk")], out="k", start=11, num_ranges=3).orderBy("k").collect()
    assert [r.nk for r in got] == sorted(values, key=lambda s: s.encode("utf-8"))
    assert [r.k for r in got] == list(range(11, 18))


def test_global_rank_matches_sql_rank_with_ties_and_nulls(spark):
    values = [10, 20, 20, None, 40, None, 20, 5]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v int")
    ranked = global_rank(df, "v", out="r", count_out="n", num_ranges=3)
    plain = df.withColumn("r2", F.rank().over(Window.orderBy(F.col("v").asc_nulls_first())))
    got = {r.i: (r.r, r.n) for r in ranked.collect()}
    assert {r.i: (r.r2, len(values)) for r in plain.collect()} == got
    desc = global_rank(df, "v", ascending=False, out="r", num_ranges=2)
    plain_desc = df.withColumn("r2", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())))
    expected_desc = {r.i: r.r2 for r in plain_desc.collect()}
    assert {r.i: r.r for r in desc.collect()} == expected_desc
    both = global_rank(df, "v", out="r", count_out="n", ties_out="t", num_ranges=3).collect()
    assert {r.i: r.n + 2 - r.r - r.t for r in both} == expected_desc


def test_approximate_percent_rank_within_bound_and_monotone(spark):
    values = [None, None] + [i % 37 for i in range(500)] + [1000]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v int")
    exact = global_rank(df, "v", out="r", count_out="n").select(
        "i", ((F.col("r") - 1) / (F.col("n") - 1)).alias("exact"))
    approx = approximate_percent_rank(df, "v", "pr").join(exact, "i").collect()
    assert max(abs(r.pr - r.exact) for r in approx) <= 0.01
    by_value = sorted(approx, key=lambda r: (r.v is not None, r.v if r.v is not None else 0))
    assert all(a.pr <= b.pr for a, b in zip(by_value, by_value[1:]))


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([("c", n) for n in [1, 2, 3, 3, 9]], "k string, n int")
    got = sorted(r.n for r in top_k_per_group(df, ["k"], order_key("n", False), 3).collect())
    assert got == [1, 2, 3, 3]


def test_ordered_list_order_skip_nulls_and_cut(spark):
    rows = [("c", "b", 2), ("c", "a", 3), ("c", None, 1), ("c", "c", 2)]
    df = spark.createDataFrame(rows, "k string, name string, n int")
    assert ordered_list(df, ["k"], "name", order_key("n", False), "out").first().out == "b,c,a"
    long_rows = [("c", "x" * 30 + f"{i:03d}", i) for i in range(100)]
    out = ordered_list(spark.createDataFrame(long_rows, "k string, name string, n int"), ["k"], "name",
                       order_key("n", False), "out").first().out
    expected = ("".join(r[1] + "," for r in long_rows))[:1000].rstrip(",")
    assert out == expected


def test_sample_rows_is_exact_size_repeatable_and_contained(spark):
    df = spark.createDataFrame([(i % 7, f"v{i % 5}") for i in range(60)], "a int, b string")
    first = [tuple(r) for r in sample_rows(df, 10, seed=3).collect()]
    again = [tuple(r) for r in sample_rows(df, 10, seed=3).collect()]
    assert len(first) == 10 and sorted(first) == sorted(again)
    pool = [tuple(r) for r in df.collect()]
    for row in set(first):
        assert first.count(row) <= pool.count(row)
    assert sample_rows(df, 1000).count() == 60


EVENT_SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("ts", T.TimestampNTZType()),
                             T.StructField("batch", T.IntegerType()), T.StructField("s", T.StringType())])


def _history(spark, events, split=False):
    df = spark.createDataFrame(events, EVENT_SCHEMA)
    points = resolve_change_points(df, ["k"], "ts", ["batch"], ["batch", "s"])
    out = timeline(points, ["k"], "ts", ["s"], split_keys=split, num_ranges=3 if split else None)
    rows = [(r.k, r.s, r.valid_from, r.valid_to) for r in out.collect()]
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[2]))


def test_split_timeline_equals_one_window_for_a_hot_key(spark):
    states = ["A", "A", "B", None, None, "B", "C", "C", "A", "A", "B", "B", "A", None, "C", "C", "C", "A"]
    events = [("hot", dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), 1, s) for i, s in enumerate(states * 4)]
    events += [("cold", t(2), 1, "A"), ("cold", t(4), 1, "A"), ("cold", t(6), 1, "B"), (None, t(3), 1, "Z")]
    assert _history(spark, events, split=True) == _history(spark, events)


def test_timeline_merges_equal_neighbours(spark):
    got = _history(spark, [("x", t(1), 1, "A"), ("x", t(3), 1, "A"), ("x", t(5), 1, "B")])
    assert got == [("x", "A", t(1), t(5)), ("x", "B", t(5), END)]


def test_timeline_treats_null_state_as_a_value(spark):
    got = _history(spark, [("x", t(1), 1, None), ("x", t(2), 1, None), ("x", t(3), 1, "A")])
    assert got == [("x", None, t(1), t(3)), ("x", "A", t(3), END)]


def test_later_batch_wins_at_equal_start(spark):
    assert _history(spark, [("x", t(1), 1, "A"), ("x", t(1), 2, "B")]) == [("x", "B", t(1), END)]


@pytest.mark.parametrize("stored,late,expected", [
    ([("x", 1, "A"), ("x", 5, "C")], [("x", 3, "B")], [("A", 1, 3), ("B", 3, 5), ("C", 5, None)]),
    ([("x", 1, "A"), ("x", 5, "A")], [("x", 3, "B")], [("A", 1, 3), ("B", 3, 5), ("A", 5, None)]),
])
def test_late_event_splits_merged_period(spark, stored, late, expected):
    first = spark.createDataFrame([(k, t(d), 1, s) for k, d, s in stored], EVENT_SCHEMA)
    batch = spark.createDataFrame([(k, t(d), 2, s) for k, d, s in late]
                                  + [("y", t(2), 2, "Q")], EVENT_SCHEMA)
    untouched = spark.createDataFrame([("z", t(4), 1, "Z")], EVENT_SCHEMA)
    changes, history = merge_change_points(first.unionByName(untouched), first.limit(0), ["k"], "ts",
                                           ["batch"], ["s"])
    changes, history = merge_change_points(changes, batch, ["k"], "ts", ["batch"], ["s"], history=history)
    got = sorted(((r.s, r.valid_from.day, None if r.valid_to == END else r.valid_to.day)
                  for r in history.where("k = 'x'").collect()), key=lambda e: e[1])
    assert got == expected
    assert [(r.s, r.valid_from) for r in history.where("k = 'z'").collect()] == [("Z", t(4))]
    again_changes, again = merge_change_points(changes, batch, ["k"], "ts", ["batch"], ["s"], history=history)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, history.collect()), key=repr)


def test_a_group_of_missing_names_has_a_null_list(spark):
    df = spark.createDataFrame([(1, None, 5), (1, None, 6), (2, None, 1), (2, "b", 2), (2, "a", 3)], "k int, name string, n int")
    got = {r["k"]: r["names"] for r in ordered_list(df, ["k"], "name", [F.col("n")], "names").collect()}
    assert got == {1: None, 2: "b,a"}


def test_days_in_a_status_count_from_its_begin(spark):
    versions = [(1, "placed", "here", t(1)), (1, "placed", "there", t(5)), (1, "shipped", "there", t(10))]
    history = spark.createDataFrame(versions, "id int, order_status string, delivery_address string, valid_from timestamp_ntz")
    got = status_transitions(history).collect()
    assert [(r["from_status"], r["to_status"], r["days_in_previous"]) for r in got] == [("placed", "shipped", 9)]


def test_exact_copies_are_sampled_one_by_one(spark):
    df = spark.createDataFrame([(i // 2,) for i in range(200)], "k int")
    drawn = [r["k"] for r in sample_rows(df, 100, seed=1).collect()]
    assert len(drawn) == 100 and 55 < len(set(drawn)) < 95


def test_filters_on_the_landing_day_skip_folders(spark, tmp_path, capsys):
    rows = spark.createDataFrame([(1, "a", dt.date(2024, 1, 1)), (2, "b", dt.date(2024, 1, 2))],
                                 "id long, first_name string, extract_date date")
    rows.write.partitionBy("extract_date").parquet(str(tmp_path / "feed"))
    late = scan_landing(spark, str(tmp_path / "feed"), "raw_customers").where("extract_date > '2024-01-01'")
    assert [(r["id"], r["location"].split("/")[1]) for r in late.collect()] == [(2, "extract_date=2024-01-02")]
    capsys.readouterr()
    late.explain()
    assert "2024-01-01" in capsys.readouterr().out.split("PartitionFilters: [")[1].split("]")[0]
    undated = spark.createDataFrame([("plain.parquet",)], "location string").select(extract_date_of("location"))
    assert undated.first()[0] is None


def test_a_seed_that_stopped_is_seeded_again(spark, tmp_path):
    store = KeyStore(spark, str(tmp_path / "keys"))
    (tmp_path / "keys" / "_temporary").mkdir(parents=True)
    seed = spark.createDataFrame([(7, "a@b", "retail", dt.datetime(2024, 1, 1))], KEY_TABLE_SCHEMA)
    assert store.read().count() == 0
    store.seed(seed)
    store.seed(seed)
    assert [r["customer_key"] for r in store.read().collect()] == [7]
