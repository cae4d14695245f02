"""The streaming consumer: several micro-batches, a restart, a replay."""

import json

from helpers import message, messages_frame

from orderguard.functions.codec import decode_messages
from orderguard.operators.rules import score_orders
from orderguard.plans import streams
from orderguard.schemas import ORDER_COLUMNS, ORDERS
from orderguard.session import work_dir
from orderguard.sources.messages import read_order_stream
from orderguard.streaming import consumer


def _land(spark, folder, name, frame):
    frame.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _run(spark, landing, out, store):
    stream = read_order_stream(spark, "parquet", {"maxFilesPerTrigger": "1"},
                               path=f"{landing}/*")
    job = consumer.OrderScreening(spark, f"{out}/tables", [store])
    q = consumer.run_foreach_batch(stream, job, f"{out}/checkpoint")
    q.awaitTermination()
    assert q.exception() is None
    return job


def test_stream_equals_batch_across_batches_and_restart(spark):
    root = work_dir(spark, "test-stream")
    landing, out, store = f"{root}/landing", f"{root}/out", f"{root}/store"
    spark.createDataFrame([("S1", "U1", "P1", 1, 10, None, "ID", None, "genuine")], ORDERS) \
        .write.parquet(store)
    first = [message(order_id="A", country="ID"), message(order_id="B", country="SG"),
             message(order_id="S1"), "{broken"]
    second = [message(order_id="A", country="US"),  # duplicate id, fraudulent: alerts, not stored
              message(order_id="C", created_date="2024-12-01T01:00:00", quantity=120)]
    third = [message(order_id="D", voucher_code="V", amount=10)]
    f1 = messages_frame(spark, first, start=0)
    f2 = messages_frame(spark, second, start=10)
    f3 = messages_frame(spark, third, start=20)
    _land(spark, landing, "part-1", f1)
    _land(spark, landing, "part-2", f2.unionByName(f1.where("msg_offset = 0")))  # a copy lands again
    job = _run(spark, landing, out, store)
    _land(spark, landing, "part-3", f3)
    job = _run(spark, landing, out, store)  # restart from the checkpoint

    stored = {r.order_id: r.status for r in job.orders.appended().collect()}
    assert stored == {"A": "genuine", "B": "frauds", "C": "frauds", "D": "frauds"}
    outcomes = {r.msg_offset: (r.outcome, r.alerted) for r in
                spark.read.parquet(job.path("outcomes")).collect()}
    assert outcomes == {0: ("stored", False), 1: ("stored", True), 2: ("duplicate", False),
                        3: ("quarantined", False), 10: ("duplicate", True),
                        11: ("stored", True), 20: ("stored", True)}
    alerts = spark.read.parquet(job.path("alerts"))
    assert sorted(r.msg_offset for r in alerts.collect()) == [1, 10, 11, 20]
    quarantined = spark.read.parquet(job.path("quarantine")).collect()
    assert [r.msg_offset for r in quarantined] == [3] and quarantined[0].reject_reason

    # batch scoring gives the same verdicts as the stream
    batch = score_orders(decode_messages(f1.unionByName(f2).unionByName(f3)).where("is_valid"))
    stream_status = {r.msg_offset: r.status for r in
                     spark.read.parquet(job.path("outcomes")).where("status is not null").collect()}
    assert stream_status == {r.msg_offset: r.status for r in batch.collect()}


def test_replayed_batch_changes_nothing(spark):
    root = work_dir(spark, "test-replay")
    store = f"{root}/store"
    spark.createDataFrame([], ORDERS).write.parquet(store)
    job = consumer.OrderScreening(spark, f"{root}/tables", [store])
    batch = messages_frame(spark, [message(order_id="A"), message(order_id="A", country="SG")])
    job.process(batch, "0")
    job.process(batch, "0")  # replay after a failure
    job.process(batch, "1")  # the same messages again in a later batch
    rows = job.orders.read().select(*ORDER_COLUMNS).collect()
    assert [(r.order_id, r.status) for r in rows] == [("A", "genuine")]
    alerts = spark.read.parquet(job.path("alerts"))
    assert alerts.where("batch = 0").count() == 1
    savings = consumer.savings_totals(spark.read.parquet(job.path("savings"))).first()
    assert savings.total_revenue == 100000 and savings.total_fraud_cases == 0


def test_new_checkpoint_keeps_what_was_stored(spark):
    root = work_dir(spark, "test-new-checkpoint")
    spark.createDataFrame([], ORDERS).write.parquet(f"{root}/store")
    for k, ids in enumerate(["ABC", "D"]):
        landing = f"{root}/landing{k}"
        _land(spark, landing, "m", messages_frame(spark, [message(order_id=i, country="SG") for i in ids], start=10 * k))
        job = consumer.OrderScreening(spark, f"{root}/tables", [f"{root}/store"])
        stream = read_order_stream(spark, "parquet", path=f"{landing}/*")
        consumer.run_foreach_batch(stream, job, f"{root}/checkpoint{k}").awaitTermination()
    assert {r.order_id for r in job.orders.read().collect()} == set("ABCD")
    for name in ("alerts", "outcomes"):
        assert spark.read.parquet(job.path(name)).count() == 4


def test_alert_document(spark):
    payload = message(order_id="77", user_id=None, country="SG", amount="Rp.1,500")
    scored = score_orders(decode_messages(messages_frame(spark, [payload])).where("is_valid"))
    doc = json.loads(consumer.alerts_of(scored).first().payload)
    embed = doc["embeds"][0]
    assert embed["title"] == "FRAUD DETECTED: 77" and embed["color"] == 15548997
    assert embed["fields"] == [
        {"name": "User", "value": None, "inline": True},
        {"name": "Amount", "value": "Rp.1,500", "inline": True},
        {"name": "Reason", "value": "Foreign Location"},
    ]


def test_alert_delivery_is_best_effort(spark):
    root = work_dir(spark, "test-send")
    store = f"{root}/store"
    spark.createDataFrame([], ORDERS).write.parquet(store)
    calls = spark.sparkContext.accumulator(0)

    def send(row):  # a made-up webhook that fails for every other alert
        calls.add(1)
        if int(row.order_id) % 2:
            raise ConnectionError("webhook down")

    job = consumer.OrderScreening(spark, f"{root}/tables", [store], send=send)
    batch = messages_frame(spark, [message(order_id=str(i), country="SG") for i in range(6)])
    job.process(batch, "0")
    assert calls.value == 6
    assert spark.read.parquet(job.path("alerts")).count() == 6
    assert job.orders.appended().count() == 6


def test_topic_positions_are_unique_across_partitions(spark):
    from pyspark.sql import functions as F

    from orderguard.sources.messages import topic_position

    rows = [(p, o) for p in range(3) for o in range(4)]
    df = spark.createDataFrame(rows, "partition int, offset bigint")
    got = df.select(topic_position(F.col("partition"), F.col("offset")).alias("pos")).collect()
    assert len({r.pos for r in got}) == len(rows)
    assert df.where("partition = 0").select(
        topic_position(F.col("partition"), F.col("offset"))).collect()[3][0] == 3


def test_first_landing_counts_in_any_grouping_of_files(spark):
    """Offset 5 lands twice with other payloads, and old messages land after newer ones."""
    root = work_dir(spark, "test-landing")
    spark.createDataFrame([("S", "U1", "P1", 1, 10, None, "ID", None, "genuine")], ORDERS).write.parquet(f"{root}/store")
    landings = [  # (landing_id, offset, payload); two rows are a file
        (0, 9, message(order_id="A")), (1, 5, message(order_id="B", country="SG")),
        (2, 5, message(order_id="C")), (3, 2, message(order_id="A", country="SG")),
        (4, 1, "{made up junk"), (5, 7, message(order_id="C")),
        (6, 9, message(order_id="A")), (7, 0, message(order_id="S"))]
    expected = {(9, "stored", "genuine", 0), (5, "stored", "frauds", 1), (2, "duplicate", "frauds", 3), (1, "quarantined", None, 4),
                (7, "stored", "genuine", 5), (0, "duplicate", "genuine", 7)}
    schema = "landing_id bigint, msg_offset bigint, payload string, received_at timestamp"
    for name, groups in {"alone": [[0, 1], [2, 3], [4, 5], [6, 7]], "together": [[0, 1, 2, 3, 4, 5, 6, 7]], "stopped": [[0, 1, 2], [3, 4, 5, 6, 7]]}.items():
        for k, group in enumerate(groups):
            _land(spark, f"{root}/{name}", f"f{k}", spark.createDataFrame([(*landings[i], None) for i in group], schema))
            job = consumer.OrderScreening(spark, f"{root}/{name}-out", [f"{root}/store"], arrival="landing_id", carry="landing_id bigint")
            streams.screen_stream(spark.readStream.schema(schema).parquet(f"{root}/{name}/*"), job, f"{root}/{name}-checkpoint", merge=name == "alone")
        assert {(r.msg_offset, r.outcome, r.status, r.landing_id) for r in job.outcomes.read().collect()} == expected, name
        assert sorted(r.order_id for r in job.orders.read().collect()) == ["A", "B", "C", "S"]


def test_small_batch_leaves_few_files(spark):
    root = work_dir(spark, "test-few-files")
    spark.createDataFrame([], ORDERS).write.parquet(f"{root}/store")
    job = consumer.OrderScreening(spark, f"{root}/tables", [f"{root}/store"])
    batch = messages_frame(spark, [message(order_id=f"A{k}") for k in range(300)])
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        job.process(batch, "0")
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    cores = spark.sparkContext.defaultParallelism
    for name in ("orders", "outcomes"):
        written = spark.read.parquet(job.path(name))
        assert written.count() == 300 and len(written.inputFiles()) <= cores
