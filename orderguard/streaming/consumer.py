"""Screening the order stream with Structured Streaming.

The stream is read from the order topic (or landed files) and every
micro-batch is handled inside ``foreachBatch``.  :class:`OrderScreening`:

1. drops messages whose offset was already handled (a message landed twice);
2. decodes each message; invalid ones go to a quarantine table with a reason;
3. scores the valid ones against the rules;
4. writes one alert per fraudulent message (and optionally delivers it);
5. appends orders whose id is new, first write wins, to the orders table;
6. records the fate of every message (the outcomes table).

There is no watermark anywhere: orders can be days late and messages can land
late, and both are handled like any other.  The tables themselves are the
memory: the orders table of which ids exist, the outcomes table of which
offsets were handled, so state does not grow in the streaming engine.  Every
output is written per stream and batch with a dynamic partition overwrite, and each
batch compares itself with every other batch only, so a batch replayed after
a failure rewrites the same rows instead of adding new ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderguard.config import DEFAULT_RULES, FRAUD, RuleConfig
from orderguard.functions.codec import alert_payload, decode_messages, rejection_codes
from orderguard.functions.numbers import conditional_count, conditional_sum
from orderguard.operators.keyed import first_per_key, insert_if_absent, new_keys_only, split_checked, with_violations
from orderguard.operators.references import check_references
from orderguard.operators.rules import score_orders
from orderguard.schemas import ORDER_COLUMNS, ORDERS
from orderguard.session import checkpoint_root
from orderguard.sources.compaction import CompactedTable
from orderguard.sources.tables import AppendOnlyTable, column_names

QUARANTINE = ("msg_offset bigint, received_at timestamp, payload string, reject_reason string, "
              "reasons array<string>")
ALERTS = ("msg_offset bigint, order_id string, user_id string, amount_text string, "
          "reason string, payload string")
OUTCOMES = "msg_offset bigint, order_id string, outcome string, status string, alerted boolean"
SAVINGS = ("saved bigint, revenue bigint, total bigint, fraud_cases bigint, stored bigint")
REFERENCE_CHECKS = ("msg_offset bigint, order_id string, user_known boolean, "
                    "product_known boolean, voucher_ok boolean, is_valid boolean")

OUTPUTS = ("orders", "quarantine", "alerts", "outcomes", "savings")

#: Messages that are worth a task of their own.
MESSAGES_PER_TASK = 50_000


def scored_messages(decoded_valid: DataFrame, cfg: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Valid decoded messages with status, reasons and reasons_text."""
    return score_orders(decoded_valid, cfg)


def alerts_of(scored: DataFrame) -> DataFrame:
    """One alert row per fraudulent message, with its JSON document."""
    frauds = scored.where(F.col("status") == F.lit(FRAUD))
    return frauds.select(
        "msg_offset", "order_id", "user_id", "amount_text",
        F.col("reasons_text").alias("reason"),
        alert_payload(F.col("order_id"), F.col("user_id"), F.col("amount_text"),
                      F.col("reasons_text")).alias("payload"),
    )


def quarantined(decoded: DataFrame) -> DataFrame:
    """The invalid messages, with what is wrong in words and as fixed codes."""
    return decoded.where(~F.col("is_valid")).select(
        "msg_offset", "received_at", "payload", "reject_reason",
        rejection_codes(F.col("payload")).alias("reasons"))


def batch_name(spark: SparkSession, batch_id: int) -> str:
    """The name a micro-batch's rows are stored under.

    Batch numbers start again at 0 with every new checkpoint, so the name holds
    the stream's own id, which its checkpoint keeps over restarts.  Outside a
    stream it is the number alone.
    """
    stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{stream}-{batch_id}" if stream else str(batch_id)


def _write_batch(df: DataFrame, path: str, batch_id: str, fmt: str = "parquet") -> None:
    (df.withColumn("batch", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").format(fmt).save(path))


def spread(batch: DataFrame) -> DataFrame:
    """A micro-batch read from few files, spread over every core."""
    cores = batch.sparkSession.sparkContext.defaultParallelism
    return batch.repartition(cores) if batch.rdd.getNumPartitions() < cores else batch


def gathered(rows: DataFrame, n_messages: int) -> DataFrame:
    """What a shuffle made of ``n_messages`` messages, in no more tasks than they need.

    A shuffle deals even a small micro-batch to ``spark.sql.shuffle.partitions`` tasks.  Adaptive
    execution leaves it so where rows are persisted or checkpointed, and then every later step
    has as many tasks, and every output as many files.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(cores, n_messages // MESSAGES_PER_TASK))


def unseen_messages(batch: DataFrame, seen_offsets: DataFrame, arrival: str = "msg_offset") -> DataFrame:
    """Messages of a batch whose offset no other batch has handled.

    Copies inside the batch are identical rows and go with ``distinct``, or,
    where another column holds the order of arrival, all but the first go;
    copies handled by earlier batches go with an anti join on the offsets
    already recorded (never those of this batch, so a replay sees the same
    rows).  Only recorded offsets inside the batch's own offset range can
    match; that range filter reaches the Parquet scan, so files of earlier
    batches (offsets grow with arrival) are skipped by their statistics.
    The batch's row count bounds its offsets and decides the broadcast.
    """
    rows = batch.distinct() if arrival == "msg_offset" else first_per_key(batch, "msg_offset", arrival)
    low, high, n = batch.agg(F.min("msg_offset"), F.max("msg_offset"), F.count(F.lit(1))).first()
    if not n:
        return rows
    nearby = seen_offsets.where(F.col("msg_offset").between(low, high))
    return gathered(new_keys_only(rows, nearby, "msg_offset", batch_key_count=n), n)


class OrderScreening:
    """The per-micro-batch work of the consumer (use as ``foreachBatch``).

    ``out_root`` receives one folder per output: ``orders`` (appended new
    orders; the table's base is ``store_base_paths``), ``quarantine``,
    ``alerts``, ``savings`` (per-batch sums over newly stored orders) and
    ``outcomes`` (the fate of every message, always written: it is also the
    record of handled offsets).  ``send`` is an optional best-effort delivery
    of alert rows, called once per partition; errors are swallowed and a
    replay may deliver twice.

    Messages count in the order of ``arrival``, by default their offset.  For
    topics whose messages can land out of order, or again with another payload,
    it names a column of the stream that grows with every landing.  ``carry``
    lists further columns of the stream to keep in the outcomes.
    """

    def __init__(self, spark: SparkSession, out_root: str, store_base_paths: list[str],
                 cfg: RuleConfig = DEFAULT_RULES, outputs: Iterable[str] = OUTPUTS,
                 send: Callable | None = None, arrival: str = "msg_offset", carry: str = ""):
        self.spark = spark
        self.arrival = arrival
        self.carry = column_names(carry) if carry else []
        self.outcome_schema = f"{OUTCOMES}, {carry}" if carry else OUTCOMES
        self.out_root = out_root.rstrip("/")
        self.cfg = cfg
        self.outputs = set(outputs) | {"outcomes"}
        self.send = send
        self.orders = CompactedTable(spark, ORDERS, store_base_paths, self.path("orders"))
        self.outcomes = AppendOnlyTable(spark, self.outcome_schema, [], self.path("outcomes"))

    def path(self, name: str) -> str:
        return f"{self.out_root}/{name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, batch_name(self.spark, batch_id))

    def process(self, batch: DataFrame, batch_id: str) -> None:
        checkpoint_root(self.spark)
        seen = self.outcomes.keys("msg_offset", except_batch=batch_id)
        fresh = unseen_messages(spread(batch), seen, self.arrival)
        extra = [c for c in dict.fromkeys([self.arrival, *self.carry]) if c not in ("msg_offset", "received_at")]
        # Only the payloads of invalid messages are needed again, so only they are kept.
        payload = F.when(~F.col("is_valid"), F.col("payload"))
        decoded = decode_messages(fresh, extra).withColumn("payload", payload).persist()
        try:
            # Valid messages bound the batch's distinct order ids from above.
            n, n_valid = decoded.agg(F.count(F.lit(1)), F.count_if("is_valid")).first()
            if n:  # batches without new messages write nothing
                self._process(decoded, batch_id, n_valid)
        finally:
            decoded.unpersist()

    def _process(self, decoded: DataFrame, batch_id: str, n_valid: int) -> None:
        if "quarantine" in self.outputs:
            _write_batch(quarantined(decoded), self.path("quarantine"), batch_id)

        scored = scored_messages(decoded.where(F.col("is_valid")), self.cfg)
        if "alerts" in self.outputs or self.send is not None:
            alerts = alerts_of(scored)
            if "alerts" in self.outputs:
                _write_batch(alerts, self.path("alerts"), batch_id)
            if self.send is not None:
                send = self.send

                def deliver(rows):
                    for row in rows:
                        try:
                            send(row)
                        except Exception:  # delivery is best effort
                            pass

                alerts.foreachPartition(deliver)

        candidates = scored.select(*ORDER_COLUMNS, *dict.fromkeys(["msg_offset", self.arrival]))
        stored_keys = self.orders.keys("order_id", except_batch=batch_id)
        new_rows = insert_if_absent(candidates, stored_keys, "order_id", self.arrival,
                                    batch_key_count=n_valid)
        # The new rows are derived from the orders table they go to.  Writing a
        # table makes Spark recompute cached plans that read it, from a listing
        # taken before the write, so the rows are checkpointed (lineage cut,
        # kept on reliable storage) before the table is written.  The outcomes
        # are only read by their own write, which comes last.
        # The table's constraints are checked once more before the append (decoding
        # already enforces them, so this normally rejects nothing), and what they
        # find is kept with the rows, for all the writes below.
        checked = gathered(with_violations(new_rows, "orders"), n_valid).checkpoint(eager=True)
        new_rows, rejected = split_checked(checked)
        if "quarantine" in self.outputs:
            _write_batch(rejected.select("msg_offset", F.array_join("violations", "; ")
                                         .alias("violations")),
                         self.path("rejected_orders"), batch_id)
        if "savings" in self.outputs:
            _write_batch(savings_of(new_rows), self.path("savings"), batch_id)
        if "orders" in self.outputs:
            self.orders.write_batch(new_rows, batch_id)
        outcomes = outcomes_of(decoded, scored, new_rows, self.carry)
        self.outcomes.write_batch(outcomes, batch_id)  # last: the batch is now handled


def savings_of(stored: DataFrame) -> DataFrame:
    """Partial savings sums of one batch of newly stored orders."""
    status = F.col("status")
    return stored.agg(
        conditional_sum(status == F.lit(FRAUD), F.col("amount").cast("bigint")).alias("saved"),
        conditional_sum(status == F.lit("genuine"), F.col("amount").cast("bigint")).alias("revenue"),
        F.sum(F.col("amount").cast("bigint")).alias("total"),
        conditional_count(status == F.lit(FRAUD)).alias("fraud_cases"),
        F.count(F.lit(1)).alias("stored"),
    )


def outcomes_of(decoded: DataFrame, scored: DataFrame, stored: DataFrame, carry: Iterable[str] = ()) -> DataFrame:
    """The fate of every message: quarantined, stored or duplicate."""
    stored_offsets = stored.select("msg_offset", F.lit(True).alias("_stored"))
    valid = scored.select("msg_offset", "order_id", "status", *carry).join(
        stored_offsets, "msg_offset", "left")
    valid = valid.select(
        "msg_offset", "order_id",
        F.when(F.col("_stored"), F.lit("stored")).otherwise(F.lit("duplicate")).alias("outcome"),
        "status",
        (F.col("status") == F.lit(FRAUD)).alias("alerted"), *carry,
    )
    invalid = decoded.where(~F.col("is_valid")).select(
        "msg_offset", F.lit(None).cast("string").alias("order_id"),
        F.lit("quarantined").alias("outcome"), F.lit(None).cast("string").alias("status"),
        F.lit(False).alias("alerted"), *carry,
    )
    return valid.unionByName(invalid)


def savings_totals(parts: DataFrame) -> DataFrame:
    """Fold per-batch savings sums into the one-row savings summary."""
    from orderguard.functions.numbers import percentage

    total = parts.agg(
        F.sum("saved").alias("total_saved_amount"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("total").alias("total_transaction_value"),
        F.coalesce(F.sum("fraud_cases"), F.lit(0)).cast("bigint").alias("total_fraud_cases"),
    )
    return total.withColumn(
        "saved_rate_percentage",
        percentage(F.col("total_saved_amount"), F.col("total_transaction_value")),
    )


class StreamReferenceCheck:
    """``foreachBatch`` that checks each message against the key tables.

    The user, product and voucher tables are read afresh for every batch, so
    keys added while the stream runs are seen by the next batch.  A
    message's voucher must still be valid on the UTC day it was received.
    The output holds one row per valid message and doubles as the record of
    handled offsets (an invalid message's copies are invalid too).
    """

    def __init__(self, read_users: Callable[[], DataFrame],
                 read_products: Callable[[], DataFrame],
                 read_vouchers: Callable[[], DataFrame], out_path: str):
        self.read_users = read_users
        self.read_products = read_products
        self.read_vouchers = read_vouchers
        self.out_path = out_path
        self.table = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.table is None:
            self.table = AppendOnlyTable(batch.sparkSession, REFERENCE_CHECKS, [], self.out_path)
        batch_id = batch_name(batch.sparkSession, batch_id)
        seen = self.table.keys("msg_offset", except_batch=batch_id)
        decoded = decode_messages(unseen_messages(spread(batch), seen))
        valid = decoded.where(F.col("is_valid"))
        checked = check_references(
            valid, self.read_users(), self.read_products(), self.read_vouchers(),
            as_of=F.to_date(F.col("received_at")))
        out = checked.select("msg_offset", "order_id", "user_known", "product_known",
                             "voucher_ok", "is_valid").persist()
        try:
            if out.count() > 0:
                self.table.write_batch(out, batch_id)
        finally:
            out.unpersist()


class OncePerOffset:
    """``foreachBatch`` writing ``transform(new messages)`` once per offset.

    For outputs keyed by message: the output itself records which offsets
    were handled, so ``transform`` must keep ``msg_offset`` and be a function
    of each message alone (a message absent from the output, such as an
    invalid one, has copies that are absent too).  ``fmt`` is the file format
    of the output folder, one partition per batch.
    """

    def __init__(self, spark: SparkSession, transform: Callable[[DataFrame], DataFrame],
                 schema: str, out_path: str, fmt: str = "parquet"):
        self.spark = spark
        self.transform = transform
        self.schema = schema
        self.out_path = out_path.rstrip("/")
        self.fmt = fmt
        spark.createDataFrame([], f"{schema}, batch string").write.mode("ignore") \
            .partitionBy("batch").format(fmt).save(self.out_path)

    def read(self, except_batch: str | None = None) -> DataFrame:
        df = self.spark.read.schema(f"{self.schema}, batch string").format(self.fmt) \
            .load(self.out_path)
        if except_batch is not None:
            df = df.where(F.col("batch") != F.lit(str(except_batch)))
        return df

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch_id = batch_name(self.spark, batch_id)
        seen = self.read(except_batch=batch_id).select("msg_offset")
        out = self.transform(unseen_messages(spread(batch), seen)).persist()
        try:
            if out.count() > 0:
                _write_batch(out, self.out_path, batch_id, self.fmt)
        finally:
            out.unpersist()


def run_foreach_batch(stream: DataFrame, handler: Callable, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Start ``handler`` as the stream's ``foreachBatch`` sink."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
