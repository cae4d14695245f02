"""Runs of orders that one user sends in quick succession."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderguard.operators.aggregates import is_fraud

MAX_GAP_SECONDS = 3600
MIN_ORDERS = 3


def order_bursts(messages: DataFrame, max_gap: int = MAX_GAP_SECONDS, min_orders: int = MIN_ORDERS) -> DataFrame:
    """Runs with at least ``min_orders`` different orders; one row each.

    A message belongs to the run of the user's message before it if it was received at most
    ``max_gap`` seconds later.  Time is cut into slots of that length: a user's messages of
    one slot always belong together, so each slot is reduced to one row before the slots are
    put in order.  A user who sends a large share of all messages, or one endless run, thus
    costs the window a row per slot and not a row per message.
    """
    slot = F.floor(F.unix_micros("received_at") / F.lit(max_gap * 1_000_000))
    per_order = messages.where("user_id is not null").groupBy("user_id", slot.alias("slot"), "order_id").agg(
        F.min("received_at").alias("started_at"), F.max("received_at").alias("ended_at"), F.count("*").alias("messages"),
        F.count_if(is_fraud()).alias("fraud_messages"), F.sum(F.col("amount").cast("bigint")).alias("total_amount"))
    totals = [F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
              *[F.sum(c).cast("bigint").alias(c) for c in ("messages", "fraud_messages", "total_amount")]]
    in_order = Window.partitionBy("user_id").orderBy("slot")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    slots = (per_order.groupBy("user_id", "slot").agg(*totals)
             .withColumn("starts_run", F.coalesce(pause > max_gap * 1_000_000, F.lit(True)).cast("int"))
             .withColumn("run", F.sum("starts_run").over(in_order)))
    orders = (per_order.select("user_id", "slot", "order_id").join(slots.select("user_id", "slot", "run"), ["user_id", "slot"])
              .groupBy("user_id", "run").agg(F.count_distinct("order_id").alias("orders")).where(F.col("orders") >= min_orders))
    return slots.groupBy("user_id", "run").agg(*totals).join(orders, ["user_id", "run"]).select(
        "user_id", "started_at", "ended_at", "messages", "orders", "fraud_messages", "total_amount")
