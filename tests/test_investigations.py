"""Bursts, linked accounts, product history and rule limits on small rows made up for the tests."""

import datetime as dt
import random

from orderguard.operators.accounts import linked_accounts, with_group_fraud
from orderguard.operators.bursts import order_bursts
from orderguard.operators.history import product_versions, with_version_at
from orderguard.operators.rule_limits import try_limits
from orderguard.schemas import ORDERS, PRODUCT_FEED, PRODUCTS


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2026-03-{text}")


def test_a_pause_of_exactly_one_hour_keeps_a_run(spark):
    sent = [
        ("ann", "1", "01 09:59:00"), ("ann", "2", "01 10:59:00"), ("ann", "3", "01 11:59:00"), ("ann", "3", "01 12:00:00"),
        ("ann", "4", "01 13:00:01"), ("ann", "5", "01 13:00:02"),  # a second too late, and then only two orders
        ("bob", "6", "01 23:50:00"), ("bob", "6", "02 00:10:00"), ("bob", "7", "02 00:20:00"),  # two orders in three messages
        (None, "8", "01 10:00:00"), (None, "9", "01 10:00:00"), (None, "10", "01 10:00:00"),
    ]
    rows = [(user, order, at(time).replace(tzinfo=dt.timezone.utc), 2_000_000_000, "frauds" if order == "3" else "genuine") for user, order, time in sent]
    messages = spark.createDataFrame(rows, "user_id string, order_id string, received_at timestamp, amount int, status string")
    found = order_bursts(messages).selectExpr("user_id", "date_format(started_at, 'HH:mm')", "date_format(ended_at, 'HH:mm')",
                                              "messages", "orders", "fraud_messages", "total_amount").collect()
    assert [tuple(r) for r in found] == [("ann", "09:59", "12:00", 4, 3, 2, 8_000_000_000)]
    assert order_bursts(messages.limit(0)).count() == 0


def test_accounts_are_linked_through_long_chains(spark):
    names = [f"u{n:02d}" for n in range(30)]
    random.Random(3).shuffle(names)
    chain = [(name, f"{n + k}@x.example") for n, name in enumerate(names) for k in (0, 1)]
    others = [("v1", " Shared@X.example "), ("v2", "shared@x.example"), ("v2", None), ("v3", " "), ("v4", " "), ("v5", None),
              ("V1", "alone@x.example"), (None, "shared@x.example"), ("v1", " Shared@X.example ")]
    groups = linked_accounts(spark.createDataFrame(chain + others, "user_id string, email string"))
    expected = dict.fromkeys(names, "u00") | {"v1": "v1", "v2": "v1", "v3": "v3", "v4": "v4", "v5": "v5", "V1": "V1"}
    assert sorted(map(tuple, groups.collect())) == sorted(expected.items())

    frauds = spark.createDataFrame([("v2", 5), ("v2", None), ("v3", 7), (None, 9), ("gone", 9)], "user_id string, amount int")
    found = {r.user_id: (r.accounts, r.fraud_cases, r.fraud_value) for r in with_group_fraud(groups, frauds).collect()}
    assert len(found) == len(expected)
    assert (found["v1"], found["v2"], found["v3"], found["u07"]) == ((2, 2, 5), (2, 2, 5), (1, 1, 7), (30, 0, 0))


def test_orders_meet_the_version_of_their_moment(spark):
    products = spark.createDataFrame([("p", "Lamp", "home", 10, None)], PRODUCTS)
    feed = spark.createDataFrame([
        (1, at("05 10:00:00"), "p", "Lamp", "home", 20, None), (2, at("05 10:00:00"), "p", None, "home", 21, None),
        (3, at("05 12:00:00"), "p", "Lamp", "home", 30, None), (4, at("05 12:00:00"), "q", "Pen", "desk", 1, None)], PRODUCT_FEED)
    versions = product_versions(products, feed)
    assert versions.where("product_id = 'p'").selectExpr("version", "price", "valid_to is null").orderBy("version").collect() == [
        (1, 10, False), (2, 21, False), (3, 30, True)]

    placed = {"before": ("p", "01 00:00:00"), "same day": ("p", "05 09:59:59"), "that moment": ("p", "05 10:00:00"),
              "later": ("p", "05 23:00:00"), "days later": ("p", "20 08:00:00"), "not yet": ("q", "05 11:00:00"),
              "first": ("q", "06 00:00:00"), "unknown": ("r", "06 00:00:00"), "no product": (None, "06 00:00:00"), "no time": ("p", None)}
    orders = spark.createDataFrame([(order, None, product, 1, 1, None, "ID", time and at(time), "genuine")
                                    for order, (product, time) in placed.items()], ORDERS)
    found = {r.order_id: (r.version, r.product_name, r.price) for r in with_version_at(orders, versions).collect()}
    lamp, nothing = (1, "Lamp", 10), (None, None, None)
    assert found == {"before": lamp, "same day": lamp, "that moment": (2, None, 21), "later": (3, "Lamp", 30), "days later": (3, "Lamp", 30),
                     "not yet": nothing, "first": (1, "Pen", 1), "unknown": nothing, "no product": nothing, "no time": nothing}


def test_all_combinations_of_limits_are_listed_without_orders(spark):
    result = try_limits(spark.createDataFrame([], ORDERS))
    assert result.count() == result.where("best and caught + missed + false_alarms + saved_amount = 0").count() == 512


def test_limits_decide_at_their_own_value(spark):
    rows = [("night", 1, 100_000_001, None, "ID", at("01 03:59:00"), "frauds"), ("limit", 1, 100_000_000, None, "ID", at("01 03:59:00"), "genuine"),
            ("voucher", 1, 5_000_000, "SAVE", "ID", at("01 12:00:00"), "genuine")]
    orders = spark.createDataFrame([(o, None, None, q, a, v, c, t, s) for o, q, a, v, c, t, s in rows], ORDERS)
    found = {tuple(r)[:4]: tuple(r)[4:] for r in try_limits(orders).collect()}
    assert found[4, 100, 100_000_000, 5_000_000] == (1, 0, 0, 100_000_001, True)
    assert found[3, 100, 100_000_000, 5_000_000] == (0, 1, 0, 0, False)
    assert found[4, 100, 50_000_000, 10_000_000] == (1, 0, 2, 100_000_001, False)
