"""Exact measures of a score and of changes, against direct computation."""

import itertools
import random
from collections import Counter

import pytest

from orderguard.operators.evaluation import count_changes, detection_quality, running_total
from orderguard.plans import models

SCORED = "score double, flagged boolean, is_fraud boolean"


def test_quality_equals_comparison_of_all_pairs(spark):
    draw = random.Random(6)
    rows = [(draw.choice([0.0, 0.1, 0.25, 0.5, 0.9, draw.random()]), draw.random() < 0.4, draw.random() < 0.3) for _ in range(300)]
    frauds, genuine = [r for r in rows if r[2]], [r for r in rows if not r[2]]
    wins = sum((f[0] > g[0]) + (f[0] == g[0]) / 2 for f, g in itertools.product(frauds, genuine))
    flagged = [r for r in rows if r[1]]
    got = detection_quality(spark.createDataFrame(rows, SCORED).repartition(7)).first()
    caught = sum(r[2] for r in flagged)
    assert tuple(got) == pytest.approx((300, len(frauds), caught / len(flagged), caught / len(frauds), wins / len(frauds) / len(genuine)))


def test_shares_of_nothing_are_null(spark):
    assert tuple(detection_quality(spark.createDataFrame([], SCORED)).first()) == (0, 0, None, None, None)
    assert tuple(detection_quality(spark.createDataFrame([(0.5, False, True)], SCORED)).first()) == (1, 1, None, 0, None)


def test_running_total(spark):
    rows = [(k, k % 5) for k in range(200)]
    got = running_total(spark.createDataFrame(rows, "k int, n int").repartition(6), "k", "n", "before").collect()
    assert {r.k: r.before for r in got} == {k: sum(n for _, n in rows[:k]) for k in range(200)}


def test_changes_match_repeated_rows_one_for_one(spark):
    draw = random.Random(7)
    rows = [[(draw.choice(["a", "A", None, ""]), draw.choice([1.5, None])) for _ in range(n)] for n in (30, 34)]
    before, after = (spark.createDataFrame(r, "name string, `odd.name` double") for r in rows)
    a, b = map(Counter, rows)
    assert count_changes(before, after) == sum(((a - b) + (b - a)).values())
    assert count_changes(before, before.repartition(3)) == 0


def test_learned_score_keeps_up_with_the_rules(spark, medium):
    row = models.score_quality(spark, medium).first()
    assert row.frauds >= 100
    for measure in ("precision", "recall", "auc"):
        assert row[measure] >= row[f"rules_{measure}"] - 0.05


def test_rebuilt_models_change_only_with_the_warehouse(spark, small):
    changes = {r.model_name: r for r in models.rebuild_changes(spark, small).collect()}
    assert list(changes) == models.MODEL_NAMES
    assert all(r.rerun_changes == 0 for r in changes.values())
    assert {n for n, r in changes.items() if r.load_changes} <= {"stg_orders", "fact_orders"} | {n for n in changes if n.startswith("mart_")}
    assert changes["stg_orders"].load_changes == changes["fact_orders"].load_changes > 0


def test_fraud_users_are_ranked(spark, small):
    rows = models.ranked_fraud_users(spark, small).orderBy("position").collect()
    key = lambda r: (-r.total_fraud_attempts, r.user_name is not None, r.user_name or "", r.email is not None, r.email or "")
    assert [r.position for r in rows] == list(range(1, len(rows) + 1)) and rows == sorted(rows, key=key)
    assert len(rows) == models.fraud_by_user(spark, small).count()
