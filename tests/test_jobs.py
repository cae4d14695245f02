"""End-to-end jobs on a small made-up shop: the steps each job promises."""

import datetime as dt
import json

import pytest
from helpers import message, messages_frame
from pyspark.sql import functions as F

from orderguard.functions.codec import decode_messages
from orderguard.plans import master_data, messaging, models, streams, warehouse_jobs
from orderguard.schemas import ORDERS, PRODUCTS, USER_FEED, USERS, VOUCHER_FEED, VOUCHERS
from orderguard.session import work_dir

T = dt.datetime(2026, 3, 10, 9, 0, 0)


@pytest.fixture()
def shop(spark):
    """A made-up shop: a few master rows, stored orders and landed messages."""
    root = work_dir(spark, "test-shop")
    spark.createDataFrame([("U1", "Ani", "a@example.com", T), ("U2", "Budi", None, None)],
                          USERS).write.parquet(f"{root}/shop_users.parquet")
    spark.createDataFrame([("P1", "kabel data", "Elektronik", 50000, T)],
                          PRODUCTS).write.parquet(f"{root}/shop_products.parquet")
    spark.createDataFrame([("V1", "Promo", "FIXED", 10, dt.date(2026, 3, 20), T)],
                          VOUCHERS).write.parquet(f"{root}/shop_vouchers.parquet")
    spark.createDataFrame([("S1", "U1", "P1", 1, 10, None, "ID", T, "genuine"),
                           ("S2", "U9", "P1", 1, 20, "", "SG", T, "frauds")],
                          ORDERS).write.parquet(f"{root}/shop_orders.parquet")
    msgs = [message(order_id="A", user_id="U1", voucher_code="V1", amount=10),
            message(order_id="B", user_id="U3", country="SG"),
            message(order_id="S1"), "{broken"]
    messages_frame(spark, msgs).write.parquet(f"{root}/order_messages.parquet")
    spark.createDataFrame([(0, T, "U1", "Other", None, "2026-03-10 09:00:00"),
                           (1, T, "U5", "Eko", None, "2026-03-10 09:00:01"),
                           (2, T, "U5", "Eko 2", None, None)],
                          USER_FEED).write.parquet(f"{root}/user_feed.parquet")
    spark.createDataFrame([(0, T, "V2", "Promo 2", "PERCENT", 5, dt.date(2026, 4, 1))],
                          VOUCHER_FEED).write.parquet(f"{root}/voucher_feed.parquet")
    return root


def test_reader_resumes_without_loss_or_repeat(spark, shop):
    out = work_dir(spark, "test-reader")
    first = streams.delivered_messages(spark, shop, out=out)
    assert first.count() == 4
    more = messages_frame(spark, [message(order_id="C")], start=100)
    more.write.mode("append").parquet(f"{shop}/order_messages.parquet")
    again = streams.delivered_messages(spark, shop, out=out)
    assert sorted(r.msg_offset for r in again.collect()) == [0, 1, 2, 3, 100]


def test_late_landed_messages_are_neither_lost_nor_repeated(spark, shop):
    out = work_dir(spark, "test-late")
    assert streams.delivered_messages(spark, shop, out=out).count() == 4
    # a message received a month earlier lands late, together with a copy of one
    # already delivered
    late = messages_frame(spark, [message(order_id="L")], start=200) \
        .withColumn("received_at", F.col("received_at") - F.expr("interval 30 days"))
    copy = spark.read.parquet(f"{shop}/order_messages.parquet").where("msg_offset = 0")
    late.unionByName(copy).write.mode("append").parquet(f"{shop}/order_messages.parquet")
    again = streams.delivered_messages(spark, shop, out=out)
    assert sorted(r.msg_offset for r in again.collect()) == [0, 1, 2, 3, 200]
    outcomes = streams.screened_message_outcomes(spark, shop, out=work_dir(spark, "test-late2"))
    assert outcomes.count() == 5 and outcomes.select("msg_offset").distinct().count() == 5


def test_savings_resume_without_double_counting(spark, shop):
    out = work_dir(spark, "test-savings")
    first = streams.stream_savings(spark, shop, out=out).first()
    assert first.total_transaction_value == 100010 and first.total_fraud_cases == 2
    again = streams.stream_savings(spark, shop, out=out).first()
    assert tuple(again) == tuple(first)


def test_reference_check_rereads_key_tables_every_batch(spark, shop):
    out = work_dir(spark, "test-refs")
    checks = {r.order_id: r.user_known for r in
              streams.stream_reference_checks(spark, shop, out=out).collect()}
    assert checks == {"A": True, "B": False, "S1": True}
    spark.createDataFrame([("U3", "Citra", None, T)], USERS) \
        .write.mode("append").parquet(f"{shop}/shop_users.parquet")
    messages_frame(spark, [message(order_id="D", user_id="U3")], start=50) \
        .write.mode("append").parquet(f"{shop}/order_messages.parquet")
    checks = {r.order_id: r.user_known for r in
              streams.stream_reference_checks(spark, shop, out=out).collect()}
    assert checks["D"] is True and checks["B"] is False  # earlier batches stay as checked


def test_decision_log_is_a_file_of_json_lines(spark, shop):
    out = work_dir(spark, "test-log")
    rows = {r.order_id: r for r in streams.decision_log(spark, shop, out=out).collect()}
    assert rows["A"].status == "frauds" and rows["A"].reasons == "Voucher Abuse"
    assert rows["S1"].status == "genuine" and rows["S1"].user_id is None
    text = spark.read.text(f"{out}/data").first().value
    assert json.loads(text)["msg_offset"] in (0, 1, 2)


def test_publish_round_trip(spark, shop):
    published = messaging.published_orders(spark, shop)
    decoded = decode_messages(messages_frame(spark, [r.value for r in published.collect()]))
    got = sorted((r.order_id, r.user_id, r.country, r.amount) for r in decoded.collect())
    assert got == [("S1", "U1", "ID", 10), ("S2", "U9", "SG", 20)]


def test_voucher_ingest_stamps_the_load_time(spark, shop):
    rows = master_data.ingest_voucher_feed(spark, shop).collect()
    assert [(r.voucher_code, r.created_date) for r in rows] == [("V2", T)]


def test_user_ingest_first_write_wins(spark, shop):
    rows = master_data.ingest_user_feed(spark, shop).collect()
    assert [(r.user_id, r.name) for r in rows] == [("U5", "Eko")]


def test_daily_load_counts_and_rerun(spark, shop):
    counts = {r.table_name: r.rows_loaded for r in
              warehouse_jobs.daily_load_counts(spark, shop).collect()}
    assert counts == {"users": 1, "products": 1, "vouchers": 1, "orders": 2}
    warehouse = work_dir(spark, "test-load")
    first = warehouse_jobs.load_day(spark, shop, warehouse, "2026-03-10")
    again = warehouse_jobs.load_day(spark, shop, warehouse, "2026-03-10")
    assert first == again
    empty = warehouse_jobs.load_day(spark, shop, warehouse, "2026-03-11")
    assert set(empty.values()) == {0}


def test_models_rebuild_gives_the_same_counts(spark, shop):
    first = sorted(tuple(r) for r in models.built_model_counts(spark, shop).collect())
    again = sorted(tuple(r) for r in models.built_model_counts(spark, shop).collect())
    assert first == again
    assert dict(first)["stg_users"] == 1 and dict(first)["mart_total_saved_grand"] == 1
