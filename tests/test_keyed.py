"""First write wins: in-batch order, stored keys, reruns and replays."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from orderguard.operators.keyed import (
    check_constraints, first_per_key, insert_if_absent, new_keys_only,
)
from orderguard.plans.master_data import FeedIngest
from orderguard.session import work_dir
from orderguard.sources.tables import AppendOnlyTable

SCHEMA = "user_id string, name string"


def test_first_write_wins(spark):
    stored = spark.createDataFrame([("U1", "a")], SCHEMA)
    batch = spark.createDataFrame([(1, "U1", "b"), (2, "U2", "c"), (3, "U2", "d")],
                                  "seq bigint, user_id string, name string")
    new = insert_if_absent(batch, stored, "user_id", "seq")
    assert sorted((r.user_id, r.name) for r in new.collect()) == [("U2", "c")]


def test_broadcast_path_matches_plain_anti_join(spark):
    stored = spark.range(0, 5000).select(F.concat(F.lit("K"), F.col("id").cast("string")).alias("k"))
    batch = spark.range(4990, 5010).select(F.concat(F.lit("K"), F.col("id").cast("string")).alias("k"))
    plain = {r.k for r in new_keys_only(batch, stored, "k").collect()}
    counted = {r.k for r in new_keys_only(batch, stored, "k", batch_key_count=20).collect()}
    assert plain == counted == {f"K{i}" for i in range(5000, 5010)}


def test_hot_key_keeps_lowest_order(spark):
    rows = [(i, "HOT" if i % 3 else f"K{i}", f"v{i}") for i in range(3000)]
    df = spark.createDataFrame(rows, "seq bigint, user_id string, name string").repartition(8)
    first = {r.user_id: r.seq for r in first_per_key(df, "user_id", "seq").collect()}
    assert first["HOT"] == 1
    assert len(first) == 1 + 1000


def test_append_table_rerun_and_replay(spark):
    table = AppendOnlyTable(spark, SCHEMA, [], f"{work_dir(spark, 'test-users')}/users")
    batch = spark.createDataFrame([(1, "U1", "a"), (2, "U1", "b")], "seq bigint, user_id string, name string")
    for attempt in range(2):  # the same batch written twice: a replay
        new = insert_if_absent(batch, table.keys("user_id", except_batch=0), "user_id", "seq")
        table.write_batch(new, 0)
    assert [(r.user_id, r.name) for r in table.read().collect()] == [("U1", "a")]
    new = insert_if_absent(batch, table.keys("user_id", except_batch=1), "user_id", "seq")
    table.write_batch(new, 1)
    assert table.read().count() == 1


def test_constraint_violations_name_every_rule(spark):
    # Feed rows made up for the test: one valid, one breaking three rules.
    feed = spark.createDataFrame(
        [(0, dt.datetime(2026, 3, 1, 8), "U1", "Ani", "a@example.com", "2026-03-01 08:00:00"),
         (1, dt.datetime(2026, 3, 1, 8), None, "x" * 101, None, "2026-02-30 10:00:00"),
         (2, dt.datetime(2026, 3, 1, 8), "U2", None, None, "")],
        "seq bigint, batch_at timestamp_ntz, user_id string, name string, email string, "
        "created_date string")
    valid, rejected = check_constraints(feed, "user_feed")
    assert [r.seq for r in valid.collect()] == [0]
    found = {r.seq: r.violations for r in rejected.collect()}
    assert len(found[1]) == 3 and len(found[2]) == 1


def test_feed_ingest_rerun_adds_nothing(spark, small):
    job = FeedIngest(spark, small, "user_feed", work_dir(spark, f"test-ingest-{uuid.uuid4().hex}"))
    first = job.run()
    assert job.run() == 0
    inserted = job.inserted()
    assert inserted.count() == first
    assert inserted.select("user_id").distinct().count() == first
    stored = spark.read.parquet(f"{small}/shop_users.parquet").select("user_id")
    assert inserted.join(stored, "user_id").count() == 0


def test_feed_hours_add_up_over_new_processes(spark):
    root, out = work_dir(spark, "test-hours"), work_dir(spark, "test-hours-out")
    spark.createDataFrame([], "user_id string, name string, email string, created_date timestamp_ntz").write.parquet(f"{root}/shop_users.parquet")
    feed = "seq bigint, batch_at timestamp_ntz, user_id string, name string, email string, created_date string"
    at, counts = dt.datetime(2026, 3, 1), []
    for hour, users in enumerate([["U1"], ["U1"], ["U1", "U2"]]):
        rows = [(k, at, user, f"hour {hour}", None, None) for k, user in enumerate(users)]
        spark.createDataFrame(rows, feed).write.mode("overwrite").parquet(f"{root}/user_feed.parquet")
        job = FeedIngest(spark, root, "user_feed", out)  # as a new process would
        counts.append(job.run())
    assert counts == [1, 0, 1]
    assert {(r.user_id, r.name) for r in job.inserted().collect()} == {("U1", "hour 0"), ("U2", "hour 2")}


def test_order_constraints(spark):
    from orderguard.schemas import ORDERS

    rows = [("1", "U1", "P1", 1, 10, None, "ID", None, "genuine"),
            (None, "U1", "P1", 1, 10, None, "ID", None, "genuine"),
            ("3", "U" * 51, "P1", 1, 10, None, "ID", None, "x" * 21)]
    valid, rejected = check_constraints(spark.createDataFrame(rows, ORDERS), "orders")
    assert [r.order_id for r in valid.collect()] == ["1"]
    found = sorted(len(r.violations) for r in rejected.collect())
    assert found == [1, 2]


def test_storing_the_same_messages_again_adds_nothing(spark, small):
    from orderguard.operators.rules import score_orders
    from orderguard.plans.inputs import valid_messages
    from orderguard.schemas import ORDER_COLUMNS

    from orderguard.plans.screening import store_message_batch

    first = store_message_batch(spark, small)
    stored = spark.read.parquet(f"{small}/shop_orders.parquet").select("order_id") \
        .unionByName(first.select("order_id"))
    scored = score_orders(valid_messages(spark, small)).select(*ORDER_COLUMNS, "msg_offset")
    assert insert_if_absent(scored, stored, "order_id", "msg_offset").count() == 0
    assert first.count() == first.select("order_id").distinct().count() > 0
