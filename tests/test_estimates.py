"""Approximate answers against brute force, and the learned score on held-out rows."""

from pyspark.sql import functions as F

from orderguard.operators.classifier import (
    reviewed_orders, score_with_model, train_fraud_model,
)
from orderguard.operators.reports import approx_amount_quantiles, approx_distinct_users
from orderguard.plans import models, screening
from orderguard.plans.inputs import tables


def test_distinct_buyers_within_five_percent(spark, medium):
    approx = {r.country: r.users for r in screening.distinct_buyers_by_country(spark, medium).collect()}
    exact = {r.country: r.n for r in screening.valid_messages(spark, medium)
             .groupBy("country").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert approx[k] == n, k
        else:
            assert abs(approx[k] - n) <= 0.05 * n, k


def test_distinct_buyers_small_groups_exact(spark):
    rows = [(f"C{g}", f"U{u}") for g in range(1, 120) for u in range(g)] + [("C0", None)]
    df = spark.createDataFrame(rows, "country string, user_id string")
    got = {r.country: r.users for r in approx_distinct_users(df).collect()}
    assert got == {f"C{g}": g for g in range(0, 120)}


def test_quantiles_rank_within_one_percent(spark, medium):
    fact = models._fact(spark, medium)
    got = {r.category: r for r in approx_amount_quantiles(fact).collect()}
    groups = {}
    for r in fact.select("category", "amount").collect():
        groups.setdefault(r.category, []).append(r.amount)
    for cat, amounts in groups.items():
        amounts.sort()
        n = len(amounts)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            value = getattr(got[cat], name)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert ranks, (cat, name)
            assert min(abs(r - q * n) for r in ranks) <= max(0.01 * n, 1), (cat, name)


def test_fraud_score_beats_the_majority_class_on_held_out_orders(spark, medium):
    reviewed = reviewed_orders(tables(spark, medium, "shop_orders"))
    # a deterministic split by order id: one order in five is held out
    held_out = F.pmod(F.xxhash64("order_id"), F.lit(5)) == 0
    train, test = reviewed.where(~held_out), reviewed.where(held_out)
    model = train_fraud_model(train)
    scored = score_with_model(model, test)
    n = scored.count()
    correct = scored.where(F.col("predicted_status") == F.col("status")).count()
    frauds = test.where(F.col("status") == "frauds").count()
    majority = max(frauds, n - frauds)
    assert correct / n > majority / n + 0.05, (correct / n, majority / n)


def test_duplicate_orders_are_counted_exactly_for_a_hot_key(spark):
    from orderguard.operators.reports import duplicate_order_report

    rows = [("HOT", f"p{i % 700}") for i in range(5000)] + [("K1", "a"), ("K1", "a"), ("K2", "a"), ("K3", "a")]
    valid = spark.createDataFrame(rows, "order_id string, payload_digest string")
    stored = spark.createDataFrame([("K2",), ("K9",)], "order_id string")
    got = {tuple(r) for r in duplicate_order_report(valid, stored).collect()}
    assert got == {("HOT", 5000, 700, False), ("K1", 2, 1, False), ("K2", 1, 1, True)}


def test_streamed_scores_cover_every_valid_message(spark, small):
    from orderguard.plans import streams

    scored = streams.model_scored_stream(spark, small)
    valid = screening.valid_messages(spark, small)
    assert scored.count() == valid.count()
    assert scored.where("fraud_score < 0 or fraud_score > 1").count() == 0
    agree = scored.join(screening.scored_messages(spark, small), "msg_offset") \
        .where(F.col("predicted_status") == F.col("status")).count()
    assert agree / scored.count() > 0.7
