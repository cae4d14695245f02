"""Operational reports over orders, messages and master data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderguard.operators.aggregates import fraud_measures_by, is_fraud
from orderguard.operators.references import no_voucher

# Sketch size for distinct counts: 2^14 registers keep the relative standard
# error near 0.8% and count small groups exactly.
HLL_LG_K = 14
# Rank accuracy of approximate quantiles: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def orphan_order_report(orders: DataFrame, users: DataFrame, products: DataFrame) -> DataFrame:
    """Per order day: orders, and those with an unknown user or product.

    Orders are first reduced to one row per (day, user) and (day, product)
    pair, so each join sees distinct keys rather than every order.
    """
    dated = orders.where(F.col("created_date").isNotNull()).withColumn(
        "order_day", F.to_date("created_date"))

    def unknown_per_day(key: str, master: DataFrame, out: str) -> DataFrame:
        pairs = dated.groupBy("order_day", key).agg(F.count(F.lit(1)).alias("_n"))
        known = master.select(key, F.lit(True).alias("_known"))
        return (
            pairs.join(known, key, "left")
            .groupBy("order_day")
            .agg(F.sum(F.when(F.col("_known").isNull(), F.col("_n")).otherwise(0))
                 .cast("bigint").alias(out))
        )

    totals = dated.groupBy("order_day").agg(F.count(F.lit(1)).alias("orders"))
    return (
        totals.join(unknown_per_day("user_id", users, "unknown_user"), "order_day")
        .join(unknown_per_day("product_id", products, "unknown_product"), "order_day")
        .select("order_day", "orders", "unknown_user", "unknown_product")
    )


def daily_fraud_rate(stg: DataFrame) -> DataFrame:
    """Per UTC day of ``created_at``: orders, fraud cases, fraud value, rate."""
    return fraud_measures_by(
        stg.withColumn("order_day", F.to_date("created_at")), ["order_day"]
    ).select("order_day", "orders", "fraud_cases", "fraud_value", "fraud_rate")


def voucher_usage(orders: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Per voucher code used in orders: orders, fraud cases, whether the code
    is known, and orders placed after the voucher expired.

    Orders are reduced to (code, day) pairs before the join with vouchers.
    """
    used = orders.where(~no_voucher(F.col("voucher_code")))
    per_day = used.groupBy("voucher_code", F.to_date("created_date").alias("_day")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(is_fraud(), 1)).alias("_f"),
    )
    v = vouchers.select("voucher_code", F.lit(True).alias("_known"), "valid_until")
    late = F.col("_day").isNotNull() & F.col("valid_until").isNotNull() & (
        F.col("_day") > F.col("valid_until"))
    return (
        per_day.join(v, "voucher_code", "left")
        .groupBy("voucher_code")
        .agg(
            F.sum("_n").cast("bigint").alias("orders"),
            F.sum("_f").cast("bigint").alias("fraud_cases"),
            F.coalesce(F.max("_known"), F.lit(False)).alias("known"),
            F.sum(F.when(late, F.col("_n")).otherwise(0)).cast("bigint").alias("after_expiry"),
        )
    )


def duplicate_order_report(valid: DataFrame, stored: DataFrame) -> DataFrame:
    """Order ids in two or more valid messages, or in one and the store.

    ``valid`` holds one row per valid message with ``order_id`` and
    ``payload_digest``, a SHA-256 digest of the payload text: payloads can be
    long (notes), so only digests are shuffled.  Counting per order id and
    digest first spreads a very frequent order id over many tasks.
    """
    counts = (valid.groupBy("order_id", "payload_digest").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("order_id").agg(F.sum("n").alias("messages"), F.count("payload_digest").alias("distinct_payloads")))
    in_store = stored.select("order_id", F.lit(True).alias("in_store"))
    joined = (
        counts.join(in_store, "order_id", "left")
        .withColumn("in_store", F.coalesce(F.col("in_store"), F.lit(False)))
    )
    return joined.where((F.col("messages") >= 2) | F.col("in_store")).select(
        "order_id", "messages", "distinct_payloads", "in_store")


def late_order_report(valid: DataFrame) -> DataFrame:
    """Valid messages whose order day precedes their UTC day of receipt."""
    days_late = F.datediff(F.to_date("received_at"), F.to_date("created_date"))
    return valid.withColumn("days_late", days_late).where(F.col("days_late") > 0).select(
        "msg_offset", "order_id", F.col("days_late").cast("int"))


def quarantine_report(decoded: DataFrame) -> DataFrame:
    """Per UTC day of receipt: distinct messages and those quarantined."""
    return decoded.groupBy(F.to_date("received_at").alias("received_day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(~F.col("is_valid"), 1)).alias("quarantined"),
    )


def approx_distinct_users(valid: DataFrame, key: str = "country",
                          lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct buyers per group with mergeable HLL sketches.

    Each task builds one small sketch per group and only sketches are
    shuffled; small groups are counted exactly (the sketch keeps a list of
    hashes until it fills).
    """
    return valid.groupBy(key).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("user_id"), lg_k)).alias("users"))


def approx_amount_quantiles(fact: DataFrame, key: str = "category",
                            accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles and 99th percentile of amount per group.

    Each value is an amount of the group whose rank is within n / accuracy
    of the exact rank; the summaries are merged map-side.
    """
    q = F.percentile_approx("amount", [0.25, 0.5, 0.75, 0.99], accuracy)
    return fact.groupBy(key).agg(q.alias("_q")).select(
        key, *[F.col("_q")[i].cast("bigint").alias(n)
               for i, n in enumerate(["p25", "p50", "p75", "p99"])])
