"""Streaming jobs over the order topic.

Offline the topic is the folder of landed messages, read as a file stream;
each job runs until the available messages are processed
(``availableNow``), then returns what its output holds.  Checkpoints live
next to the outputs, so calling a job again with the same folder resumes
where the previous run stopped.  Every output is written once per message
offset, however late or often a message lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderguard.functions.codec import decode_messages, encode_orders
from orderguard.operators.classifier import reviewed_orders, score_with_model, train_fraud_model
from orderguard.operators.rules import score_orders
from orderguard.plans.inputs import tables
from orderguard.plans.screening import DECODED_MESSAGES_CTE, STORED_MESSAGE_BATCH_SQL
from orderguard.schemas import MESSAGES, ORDER_COLUMNS
from orderguard.session import work_dir
from orderguard.sources.messages import land_orders, publish_orders, read_order_stream
from orderguard.sources.tables import column_names, read_table, table_path
from orderguard.streaming import consumer

#: Seconds between two merges of the orders table's files.
MERGE_SECONDS = 30

SCORED = ("msg_offset bigint, order_id string, user_id string, product_id string, "
          "quantity int, amount int, voucher_code string, country string, "
          "created_date timestamp_ntz, status string, reasons array<string>")
DECISIONS = "msg_offset bigint, order_id string, status string, user_id string, reasons string"


def order_stream(spark: SparkSession, root: str, options: dict | None = None) -> DataFrame:
    """The landed messages as a stream, oldest files first."""
    tables(spark, root, "order_messages")  # pins the session zone
    return read_order_stream(spark, "parquet", options, path=table_path(root, "order_messages"))


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _once_per_offset(spark: SparkSession, root: str, out: str, transform, schema: str,
                     fmt: str = "parquet") -> DataFrame:
    sink = consumer.OncePerOffset(spark, transform, schema, f"{out}/data", fmt)
    _await(consumer.run_foreach_batch(order_stream(spark, root), sink, f"{out}/checkpoint"))
    return sink.read().select(*column_names(schema))


def delivered_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every message once, from the earliest offset; resumable from ``out``."""
    out = out or work_dir(spark, "order-stream")
    return _once_per_offset(spark, root, out, lambda batch: batch, MESSAGES)


def _scored(batch: DataFrame) -> DataFrame:
    return score_orders(decode_messages(batch).where(F.col("is_valid")))


def scored_once(spark: SparkSession, root: str, out: str, schema: str) -> DataFrame:
    """The columns of ``schema`` of every valid streamed message with its verdict, stored once each."""
    return _once_per_offset(spark, root, out, lambda b: _scored(b).select(*column_names(schema)), schema)


def scored_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stateless scoring of every valid streamed message."""
    return scored_once(spark, root, out or work_dir(spark, "scored-stream"), SCORED)


def _decisions(batch: DataFrame) -> DataFrame:
    fraud = F.col("status") == F.lit("frauds")
    return _scored(batch).select(
        "msg_offset", "order_id", "status",
        F.when(fraud, F.col("user_id")).alias("user_id"),
        F.when(fraud, F.col("reasons_text")).alias("reasons"))


def decision_log(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One verdict per valid message, written as JSON-lines files."""
    out = out or work_dir(spark, "decision-log")
    return _once_per_offset(spark, root, out, _decisions, DECISIONS, fmt="json")


SCORED_BY_MODEL = ("msg_offset bigint, order_id string, fraud_score double, "
                   "predicted_status string")


def model_scored_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Learn a fraud score from the reviewed stored orders, then score every
    valid streamed message with it, once per offset."""
    model = train_fraud_model(reviewed_orders(tables(spark, root, "shop_orders")))
    out = out or work_dir(spark, "model-scored-stream")
    cols = column_names(SCORED_BY_MODEL)

    def score(batch: DataFrame) -> DataFrame:
        valid = decode_messages(batch).where(F.col("is_valid"))
        return score_with_model(model, valid).select(*cols)

    return _once_per_offset(spark, root, out, score, SCORED_BY_MODEL)


def screen_stream(stream: DataFrame, job: consumer.OrderScreening, checkpoint: str, merge: bool = False) -> None:
    """Run a consumer over the messages that are available, from where it last stopped.

    With ``merge``, the small files that it leaves in the orders table are merged while it
    runs and once more at its end.
    """
    query = consumer.run_foreach_batch(stream, job, checkpoint)
    if merge:
        while not query.awaitTermination(MERGE_SECONDS):
            job.orders.merge()
        job.orders.merge()
        job.orders.remove_replaced()
    _await(query)


def run_screening(spark: SparkSession, root: str, out: str,
                  outputs=consumer.OUTPUTS, send=None) -> consumer.OrderScreening:
    """Run the consumer over the available messages; resumable from ``out``."""
    job = consumer.OrderScreening(spark, f"{out}/tables", [table_path(root, "shop_orders")],
                                  outputs=outputs, send=send)
    q = consumer.run_foreach_batch(order_stream(spark, root), job, f"{out}/checkpoint")
    _await(q)
    return job


def _read_output(spark: SparkSession, job: consumer.OrderScreening, name: str,
                 schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch string").parquet(job.path(name)).drop("batch")


def publish_and_screen(orders: DataFrame, out: str, fmt: str, options: dict[str, str]) -> consumer.OrderScreening:
    """Publish orders to a topic and screen all its messages into an empty store below ``out``.

    The topic is named by a format and options: ``kafka`` with its servers, or a file format
    with the ``path`` of the folder where messages land.
    """
    spark = orders.sparkSession
    messages, options = encode_orders(orders), dict(options)
    path = options.pop("path", None)
    if fmt == "kafka":
        publish_orders(messages, fmt, options)
    else:
        land_orders(messages, path, fmt, options)
    job = consumer.OrderScreening(spark, f"{out}/tables", [])
    screen_stream(read_order_stream(spark, fmt, options, path), job, f"{out}/checkpoint")
    return job


def replayed_orders(spark: SparkSession, root: str) -> DataFrame:
    """All stored orders published anew and screened: what the current rules say of history."""
    out = work_dir(spark, "replay")
    job = publish_and_screen(tables(spark, root, "shop_orders"), out, "parquet", {"path": f"{out}/topic"})
    return replay_outcomes(spark, job)


def replay_outcomes(spark: SparkSession, job: consumer.OrderScreening) -> DataFrame:
    """One row per published order: the outcome of its first message."""
    ids = _read_output(spark, job, "quarantine", consumer.QUARANTINE).select(
        "msg_offset", F.from_json("payload", "order_id string")["order_id"].alias("rejected_id"))
    first = F.min_by(F.struct("outcome", "status", "alerted"), "msg_offset")
    return (job.outcomes.read().join(ids, "msg_offset", "left").groupBy(F.coalesce("order_id", "rejected_id").alias("order_id"))
            .agg(first.alias("first")).select("order_id", "first.*"))


def stored_stream_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Orders the stream appended to the orders table, one per new order id."""
    out = out or work_dir(spark, "store-stream")
    job = run_screening(spark, root, out, outputs=("orders", "outcomes"))
    return job.orders.appended().select(*ORDER_COLUMNS)


def stream_alerts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One alert per fraudulent streamed message, stored by batch."""
    out = out or work_dir(spark, "alert-stream")
    alerts = lambda batch: consumer.alerts_of(_scored(batch))
    return _once_per_offset(spark, root, out, alerts, consumer.ALERTS)


def quarantined_messages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every rejected message of the stream, with fixed codes of what is wrong."""
    out = out or work_dir(spark, "quarantine-stream")
    rejected = lambda batch: consumer.quarantined(decode_messages(batch))
    return _once_per_offset(spark, root, out, rejected, consumer.QUARANTINE).drop("reject_reason")


def screened_message_outcomes(spark: SparkSession, root: str,
                              out: str | None = None) -> DataFrame:
    """The whole consumer; the fate of every distinct message."""
    out = out or work_dir(spark, "screen-stream")
    job = run_screening(spark, root, out)
    return _read_output(spark, job, "outcomes", consumer.OUTCOMES)


def stream_savings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The savings summary over the orders the stream stored."""
    out = out or work_dir(spark, "savings-stream")
    job = run_screening(spark, root, out, outputs=("orders", "savings"))
    return consumer.savings_totals(_read_output(spark, job, "savings", consumer.SAVINGS))


def stream_reference_checks(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each streamed order checked against key tables re-read every batch."""
    out = out or work_dir(spark, "reference-stream")
    handler = consumer.StreamReferenceCheck(
        lambda: read_table(spark, root, "shop_users"),
        lambda: read_table(spark, root, "shop_products"),
        lambda: read_table(spark, root, "shop_vouchers"),
        f"{out}/checks")
    _await(consumer.run_foreach_batch(order_stream(spark, root), handler, f"{out}/checkpoint"))
    return spark.read.schema(f"{consumer.REFERENCE_CHECKS}, batch string") \
        .parquet(f"{out}/checks").drop("batch")


# --- reference SQL (DuckDB) over the same tables ---------------------------

DELIVERED_MESSAGES_SQL = DECODED_MESSAGES_CTE + """
select msg_offset, received_at, payload from distinct_messages
"""

SCORED_STREAM_SQL = DECODED_MESSAGES_CTE + """
select msg_offset, order_id, user_id, product_id, quantity, amount, voucher_code, country,
  created_date, status, reasons
from verdicts
"""

STORED_STREAM_ORDERS_SQL = STORED_MESSAGE_BATCH_SQL

STREAM_ALERTS_SQL = DECODED_MESSAGES_CTE + """
select msg_offset, order_id, user_id, amount_text, reasons_text as reason,
  cast(json_object('embeds', json_array(json_object(
    'title', 'FRAUD DETECTED: ' || order_id, 'color', 15548997,
    'fields', json_array(
      json_object('name', 'User', 'value', user_id, 'inline', true),
      json_object('name', 'Amount', 'value', amount_text, 'inline', true),
      json_object('name', 'Reason', 'value', reasons_text))))) as varchar) as payload
from verdicts where status = 'frauds'
"""

DECISION_LOG_SQL = DECODED_MESSAGES_CTE + """
select msg_offset, order_id, status,
  case when status = 'frauds' then user_id end as user_id,
  case when status = 'frauds' then reasons_text end as reasons
from verdicts
"""

STREAM_REFERENCE_CHECKS_SQL = DECODED_MESSAGES_CTE + """
, checked as (
  select v.msg_offset, v.order_id,
    exists (select 1 from shop_users u where u.user_id = v.user_id) as user_known,
    exists (select 1 from shop_products p where p.product_id = v.product_id) as product_known,
    coalesce(v.voucher_code, '') = '' or exists (
      select 1 from shop_vouchers s where s.voucher_code = v.voucher_code
        and s.valid_until >= cast(timezone('UTC', v.received_at) as date)) as voucher_ok
  from valid v
)
select *, user_known and product_known and voucher_ok as is_valid from checked
"""

SCREENED_MESSAGE_OUTCOMES_SQL = DECODED_MESSAGES_CTE + """
, firsts as (
  select order_id, min(msg_offset) as first_offset from valid group by order_id
)
select d.msg_offset, v.order_id,
  case when not d.is_valid then 'quarantined'
       when v.msg_offset = f.first_offset
            and v.order_id not in (select order_id from shop_orders) then 'stored'
       else 'duplicate' end as outcome,
  v.status, coalesce(v.status = 'frauds', false) as alerted
from decoded d
left join verdicts v on v.msg_offset = d.msg_offset
left join firsts f on f.order_id = v.order_id
"""

STREAM_SAVINGS_SQL = DECODED_MESSAGES_CTE + """
, stored as (
  select * from verdicts v
  where msg_offset = (select min(msg_offset) from valid w where w.order_id = v.order_id)
    and order_id not in (select order_id from shop_orders)
), totals as (
  select cast(sum(case when status = 'frauds' then amount else 0 end) as bigint) as saved,
    cast(sum(case when status = 'genuine' then amount else 0 end) as bigint) as revenue,
    cast(sum(amount) as bigint) as total,
    count(*) filter (where status = 'frauds') as fraud_cases
  from stored
)
select saved as total_saved_amount, revenue as total_revenue,
  total as total_transaction_value, fraud_cases as total_fraud_cases,
  case when total <> 0 then sign(saved) * sign(total)
    * ((abs(cast(saved as hugeint)) * 20000 + abs(total)) // (2 * abs(total))) / 100.0
  end as saved_rate_percentage
from totals
"""
