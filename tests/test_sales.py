"""Sales marts, price periods, text staging and full extracts on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest

from lakeloom.functions.columns import END_OF_TIME
from lakeloom.operators.history import valid_at
from lakeloom.plans.images import full_extract_history, merge_full_extract
from lakeloom.plans.sales import match_orphans, monthly_product_sales, price_history
from lakeloom.plans.summary_store import CustomerSummaryHistory
from lakeloom.sources.landing import stage_text_feed

DAY = dt.date.fromisoformat
OPEN = dt.datetime.fromisoformat(END_OF_TIME)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_price_periods_keep_gaps_and_later_starts_win(spark):
    catalog = spark.createDataFrame([
        ("a", DAY("2021-01-01"), DAY("2021-01-10"), DAY("2021-01-01"), Decimal("1.00")),
        ("a", DAY("2021-01-11"), DAY("2021-01-20"), DAY("2021-01-01"), Decimal("1.00")),
        ("a", DAY("2021-01-25"), None, DAY("2021-01-01"), Decimal("1.00")),
        ("a", DAY("2021-02-01"), DAY("2021-02-03"), DAY("2021-01-01"), None),
        ("a", DAY("2021-03-05"), DAY("2021-03-01"), DAY("2021-01-01"), Decimal("9.00")),
    ], "product_code string, start_date date, end_date date, extract_date date, unit_price decimal(18,2)")
    price = Decimal("1.00")
    assert sorted(map(tuple, price_history(catalog.unionByName(catalog)).collect()), key=lambda r: r[2]) == [
        ("a", price, DAY("2021-01-01"), DAY("2021-01-21")), ("a", price, DAY("2021-01-25"), DAY("2021-02-01")),
        ("a", None, DAY("2021-02-01"), DAY("2021-02-04")), ("a", price, DAY("2021-02-04"), DAY("9999-12-31"))]


def test_text_feed_is_typed_and_bad_text_stops_the_load(spark):
    text = spark.createDataFrame([("7", " x ", "extract_date=2024-01-31/a"), (None, "", "a")],
                                 "id string, note string, location string")
    staged = stage_text_feed(text, {"id": "bigint"}, "2024-07-01 00:00:00")
    assert set(map(tuple, staged.collect())) == {(7, " x ", dt.datetime(2024, 1, 31)),
                                                 (None, "", dt.datetime(2024, 7, 1))}
    # Made up: text that is no number.
    broken = spark.createDataFrame([("7x", "", "a")], text.schema)
    with pytest.raises(Exception, match="does not hold bigint"):
        stage_text_feed(broken, {"id": "bigint"}, "2024-07-01 00:00:00").collect()


def test_missing_ids_end_their_version_and_a_merged_extract_equals_one_pass(spark):
    days = [dt.datetime(2024, m, 1) for m in (1, 2, 3, 4)]
    shown = [(1, "a", days[0]), (1, "a", days[1]), (1, "a", days[3]), (2, None, days[1]), (2, None, days[2]),
             (3, "b", days[2]), (3, "c", days[3])]
    extracts = spark.createDataFrame(shown, "id long, name string, ts timestamp_ntz")
    instants = spark.createDataFrame([(d,) for d in days], "ts timestamp_ntz")
    expected = sorted([(1, "a", days[0], days[2]), (1, "a", days[3], OPEN), (2, None, days[1], days[3]),
                       (3, "b", days[2], days[3]), (3, "c", days[3], OPEN)], key=repr)
    assert rows(full_extract_history(extracts, instants, "ts", ["name"])) == expected
    last = f"ts = TIMESTAMP_NTZ '{days[3]}'"
    history = full_extract_history(extracts.where(f"not {last}"), instants.where(f"not {last}"), "ts", ["name"])
    for _ in range(2):
        history = merge_full_extract(history, extracts.where(last), str(days[3]), ["name"])
        assert rows(history) == expected


def test_reloaded_day_leaves_nothing_of_its_old_delivery(spark):
    def orders(*values):
        return spark.createDataFrame(
            [(key, code, DAY(day), quantity, Decimal(quantity), dt.datetime.fromisoformat(day))
             for key, code, day, quantity in values],
            "customer_key long, product_cd string, extract_date date, quantity int, checkout_sum decimal(18,2),"
            " order_dttm timestamp_ntz")

    first, second = (1, "a", "2024-01-01", 2), (None, "b", "2024-01-03", 5)
    landed = orders(first, (1, "a", "2024-01-02", 3), (2, "a", "2024-01-02", 4), second)
    delivery = orders((1, "a", "2024-01-02", 7))
    store = CustomerSummaryHistory(spark, tempfile.mkdtemp(prefix="lakeloom-test-") + "/summary")
    clean = CustomerSummaryHistory(spark, tempfile.mkdtemp(prefix="lakeloom-test-") + "/summary")
    clean.load(orders(first, (1, "a", "2024-01-02", 7), second))
    store.load(landed)
    for _ in range(2):
        store.reload_day(landed, DAY("2024-01-02"), delivery)
        assert rows(store.history()) == rows(clean.history())
    later = landed.unionByName(orders((1, "a", "2024-01-04", 1)))
    store.load(later)
    current = valid_at(store.history(), "2024-02-01 00:00:00").where("customer_key = 1").first()
    assert current["customer_order_cnt"] == 10


ORDERS = ("id long, customer_id long, product_code string, order_status string, checkout_sum decimal(18,2), delivery_address string,"
          " unit_price decimal(18,2), quantity int, order_tstmp timestamp_ntz, extract_date date, location string")
PAYMENTS = ("id long, order_id long, customer_id long, payment_amount decimal(18,2), payment_tstmp timestamp_ntz,"
            " payment_method string, extract_date date, location string")


def order(key, customer, total, at):
    at = at and dt.datetime.fromisoformat(at)
    return key, customer, "p", "placed", total and Decimal(total), "-", Decimal(1), 1, at, DAY("2024-01-31"), "-"


def payment(key, order_id, customer, amount, at):
    at = at and dt.datetime.fromisoformat(at)
    return key, order_id, customer, amount and Decimal(amount), at, "card", DAY("2024-01-31"), "-"


def test_orphan_payments_are_assigned_only_without_doubt(spark):
    orders = [order(1, 1, "10.00", "2024-01-02"), order(2, 2, "10.00", "2024-01-02"), order(3, 3, "5.00", "2024-01-01"),
              order(4, 3, "5.00", "2024-01-03"), order(5, 4, "9.00", "2024-01-01"), order(6, None, "7.00", "2024-01-01"),
              order(7, 5, "8.00", None), order(8, 6, None, "2024-01-01")]
    payments = [
        payment(10, None, 1, "10.00", "2024-01-02"),  # placed at the same time: the only candidates
        payment(11, 99, 2, "10.00", "2024-01-03"), payment(12, None, 2, "10.00", "2024-01-04"),  # two for one order
        payment(13, None, 3, "5.00", "2024-01-04"),  # two orders for one payment
        payment(14, 5, 4, "4.00", "2024-01-02"), payment(15, None, 4, "5.00", "2024-01-02"),  # the rest of a part-paid order
        payment(16, None, 4, "9.00", "2024-01-02"), payment(17, None, None, "7.00", "2024-01-02"),
        payment(18, None, 5, "8.00", "2024-01-02"), payment(19, None, 6, None, None),
        payment(20, None, 1, "10.00", "2024-01-01")]  # before the order
    got = match_orphans(spark.createDataFrame(payments, PAYMENTS), spark.createDataFrame(orders, ORDERS))
    assert {r["payment_key"]: (r["fitting_orders"], r["order_key"]) for r in got.collect()} == {
        10: (1, 1), 11: (1, None), 12: (1, None), 13: (2, None), 15: (1, 5), 16: (0, None), 17: (0, None), 18: (0, None),
        19: (0, None), 20: (0, None)}


def test_monthly_report_counts_orders_without_a_time(spark):
    orders = spark.createDataFrame([order(1, 1, "10.00", "2024-01-02"), order(2, 1, "4.00", None), order(3, 1, "4.00", None)], ORDERS)
    got = {r["month"]: (r["order_count"], r["sales_share"]) for r in monthly_product_sales(orders).collect()}
    assert got == {DAY("2024-01-01"): (1, 1.0), None: (2, 1.0)}
