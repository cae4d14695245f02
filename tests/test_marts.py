"""The marts on a small golden set: merged groups, orphans, nulls, no rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderguard.operators import marts

USERS = [("U1", "Ani", "ani@example.com"), ("U2", "Budi", "budi@example.com"),
         ("U3", "Ani", "ani@example.com"), ("U4", "Citra", "citra@example.com")]
PRODUCTS = [("P1", "kabel data", "Elektronik", 50000), ("P2", "panci besar", "Dapur", 200000),
            ("P3", "kabel data", "Elektronik", 75000), ("P4", "topi biru", "Fashion", 60000)]
ORDERS = [("1", "U1", "P1", 100, "SG", "frauds"), ("2", "U1", "P1", 200, "ID", "genuine"),
          ("3", "U3", "P3", 300, "US", "frauds"), ("4", "U2", "P2", 400, None, "frauds"),
          ("5", "U8", "P9", 500, "MY", "frauds"), ("6", "U9", "P2", 600, "MY", "frauds"),
          ("7", "U2", "P4", 700, "ID", "genuine"), ("8", "U2", "P2", 800, "ID", "pending"),
          ("9", "U1", "P1", 900, "SG", "frauds")]
TS = dt.datetime(2026, 3, 1, 12, 0, 0)


def names_of(spark):
    return spark.createDataFrame([p[:3] for p in PRODUCTS], "product_id string, product_name string, category string")


@pytest.fixture()
def golden(spark):
    users = spark.createDataFrame([(*u, TS) for u in USERS],
                                  "user_id string, name string, email string, created_at timestamp")
    products = spark.createDataFrame(
        [(p[0], p[1], p[2], p[3], TS) for p in PRODUCTS],
        "product_id string, product_name string, category string, price bigint, created_at timestamp")
    orders = spark.createDataFrame(
        [(o[0], o[1], o[2], 1, o[3], o[5], o[4], TS) for o in ORDERS],
        "order_id string, user_id string, product_id string, quantity bigint, amount bigint, "
        "status string, country string, created_at timestamp")
    fact = marts.fact_orders(orders, products)
    return fact, users


def test_fact_keeps_every_order(golden):
    fact, _ = golden
    assert fact.count() == len(ORDERS)
    assert fact.columns == marts.FACT_ORDERS
    orphan = fact.where(F.col("order_id") == "5").first()
    assert orphan["category"] is None and orphan["unit_price"] is None


def test_savings_summary(golden):
    fact, _ = golden
    row = tuple(marts.mart_total_saved_grand(fact).first())
    assert row == (2800, 900, 4500, 6, 62.22)


def test_savings_summary_on_no_rows(golden):
    fact, _ = golden
    row = tuple(marts.mart_total_saved_grand(fact.where("false")).collect()[0])
    assert row == (None, None, None, 0, None)


def test_fraud_by_product(golden):
    fact, _ = golden
    rows = {tuple(r) for r in marts.mart_fraud_by_product(fact, names_of(fact.sparkSession)).collect()}
    assert rows == {("Elektronik", "kabel data", 4, 3, 75.0), ("Dapur", "panci besar", 3, 2, 66.67),
                    (None, None, 1, 1, 100.0)}


def test_fraud_by_user(golden):
    fact, users = golden
    rows = {tuple(r) for r in marts.mart_fraud_analysis(fact, users).collect()}
    assert rows == {("Ani", "ani@example.com", 3, 1300, "SG, US"), (None, None, 2, 1100, "MY"),
                    ("Budi", "budi@example.com", 1, 400, None)}


def test_orders_with_users_keeps_unknown_users(golden):
    fact, users = golden
    out = marts.orders_with_users(fact, users)
    assert out.count() == len(ORDERS)
    assert out.where(F.col("user_id") == "U9").first()["name"] is None


def test_fraud_counts_agree_across_marts(golden):
    fact, users = golden
    m1 = marts.mart_total_saved_grand(fact).first()["total_fraud_cases"]
    m2 = marts.mart_fraud_by_product(fact, names_of(fact.sparkSession)).agg(F.sum("total_fraud_cases")).first()[0]
    m3 = marts.mart_fraud_analysis(fact, users).agg(F.sum("total_fraud_attempts")).first()[0]
    assert m1 == m2 == m3 == 6
