"""Tests of the built models, on rows that fail each of them."""

from collections import Counter

from orderguard.plans import models
from orderguard.session import work_dir


def test_failing_rows_are_counted_and_kept(spark):
    table = lambda rows, schema: spark.createDataFrame(rows, schema)
    built = {
        "dim_users": table([("U1", "a"), ("U2", None), ("U2", ""), (None, "b"), (None, "b")], "user_id string, name string"),
        "dim_products": table([("P1", 5)], "product_id string, price int"),
        "fact_orders": table([("1", "U1", "P1", "frauds"), ("2", "U9", "P1", "genuine"), ("3", None, "", "pending"), ("4", "U2", None, None), ("4", "u1", "P1", "")],
                             "order_id string, user_id string, product_id string, status string"),
        "mart_total_saved_grand": table([(7,)], "total_fraud_cases long"),
        "mart_fraud_by_product": table([(4,), (3,)], "total_fraud_cases long"),
        "mart_fraud_analysis": table([], "total_fraud_attempts long"),
    }
    path = work_dir(spark, "test-failing-rows")
    got = {(r.model_name, r.column_name, r.test): r.failures for r in models.validate_models(built, path).collect()}
    failed = {
        ("dim_users", "user_id", "not_null"): 2, ("dim_users", "name", "not_null"): 1, ("dim_users", "user_id", "unique"): 2,
        ("fact_orders", "user_id", "not_null"): 1, ("fact_orders", "product_id", "not_null"): 1, ("fact_orders", "status", "not_null"): 1,
        ("fact_orders", "order_id", "unique"): 2, ("fact_orders", "user_id", "relationships"): 2, ("fact_orders", "product_id", "relationships"): 1,
        ("fact_orders", "status", "accepted_values"): 2, ("mart_fraud_analysis", "total_fraud_attempts", "same_total"): 7}
    assert {k: n for k, n in got.items() if n} == failed
    assert len(got) == 8 + 3 + 2 + 1 + 2
    kept = spark.read.parquet(f"{path}/relationships_fact_orders_user_id").collect()
    assert sorted(r.user_id for r in kept) == ["U9", "u1"]


def test_models_of_the_shop(spark, small):
    got = {(r.model_name, r.column_name, r.test): r.failures for r in models.validated_models(spark, small).collect()}
    assert len(got) == 28
    loaded = {t: spark.read.parquet(f"{small}/shop_{t}.parquet").where("created_date is not null").collect() for t in ("orders", "users", "products")}
    users, products = {r.user_id for r in loaded["users"]}, {r.product_id for r in loaded["products"]}
    assert got["fact_orders", "user_id", "relationships"] == sum(r.user_id is not None and r.user_id not in users for r in loaded["orders"])
    assert got["fact_orders", "product_id", "relationships"] == sum(r.product_id is not None and r.product_id not in products for r in loaded["orders"])
    statuses = Counter(r.status for r in loaded["orders"])
    assert got["fact_orders", "status", "not_null"] == statuses[None]
    assert got["fact_orders", "status", "accepted_values"] == sum(n for s, n in statuses.items() if s not in (None, "frauds", "genuine"))
    assert all(n == 0 for (_, _, test), n in got.items() if test == "same_total")
