"""Warehouse loads: day edges, cleaning, partition overwrite, empty days."""

import datetime as dt

from pyspark.sql import functions as F

from orderguard.functions.numbers import clean_integer
from orderguard.functions.times import to_utc_instant
from orderguard.schemas import ORDERS
from orderguard.session import work_dir
from orderguard.sources import warehouse as wh


def _orders(spark, rows):
    full = [(oid, "U1", "P1", 1, 10, None, "ID", ts, "genuine") for oid, ts in rows]
    return spark.createDataFrame(full, ORDERS)


def test_day_edges(spark):
    rows = [("a", dt.datetime(2025, 1, 1, 23, 59, 59)), ("b", dt.datetime(2025, 1, 2)),
            ("c", dt.datetime(2025, 1, 2, 23, 59, 59, 999999)), ("d", dt.datetime(2025, 1, 3)),
            ("e", None)]
    got = {r.order_id for r in wh.day_slice(_orders(spark, rows), "2025-01-02").collect()}
    assert got == {"b", "c"}


def test_day_filter_reaches_the_scan(spark, small):
    df = wh.day_slice(spark.read.parquet(f"{small}/shop_orders.parquet"), "2026-03-10")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "created_date" in plan.split("PushedFilters")[1][:300]


def test_integer_cleaning(spark):
    df = spark.createDataFrame([("12",), ("12.7",), ("-12.7",), ("abc",), (None,)], "v string")
    assert [r[0] for r in df.select(clean_integer(F.col("v"))).collect()] == [12, 12, -12, 0, 0]


def test_timestamp_cleaning(spark):
    df = spark.createDataFrame([("2025-01-01 02:00:00",), ("2025-01-01 02:00:00+07:00",),
                                ("2025-01-01",), ("junk",), ("",), ("2026-02-30 10:00:00",)],
                               "v string")
    got = [r[0] for r in df.select(F.date_format(to_utc_instant(F.col("v")),
                                                 "yyyy-MM-dd HH:mm")).collect()]
    assert got == ["2025-01-01 02:00", "2024-12-31 19:00", "2025-01-01 00:00", None, None, None]


def test_partition_overwrite_and_empty_day(spark):
    target = f"{work_dir(spark, 'test-warehouse')}/orders"
    day_a = [("a1", dt.datetime(2025, 1, 1, 1)), ("a2", dt.datetime(2025, 1, 1, 2))]
    day_b = [("b1", dt.datetime(2025, 1, 2, 1)), ("b2", dt.datetime(2025, 1, 2, 2)),
             ("b3", dt.datetime(2025, 1, 2, 3))]
    assert wh.overwrite_day(_orders(spark, day_a + day_b), target, "2025-01-01") == 2
    assert wh.overwrite_day(_orders(spark, day_a + day_b), target, "2025-01-02") == 3
    # reload B with fewer rows: A unchanged, B replaced
    assert wh.overwrite_day(_orders(spark, day_b[:1]), target, "2025-01-02") == 1
    # reload A from an empty extract: A unchanged
    assert wh.overwrite_day(_orders(spark, day_b[:1]), target, "2025-01-01") == 0
    table = wh.read_warehouse(spark, target.rsplit("/", 1)[0], "orders")
    got = sorted((r.created_day.isoformat(), r.order_id) for r in table.collect())
    assert got == [("2025-01-01", "a1"), ("2025-01-01", "a2"), ("2025-01-02", "b1")]


def test_load_types(spark):
    target_root = work_dir(spark, "test-warehouse")
    rows = [("a1", dt.datetime(2025, 1, 1, 1))]
    df = _orders(spark, rows).withColumn("amount", F.lit(None).cast("int"))
    wh.overwrite_day(df, wh.warehouse_path(target_root, "orders"), "2025-01-01")
    row = wh.read_warehouse(spark, target_root, "orders").first()
    assert row.amount == 0 and row.quantity == 1
    assert row.created_day == dt.date(2025, 1, 1)


def test_create_tables_keeps_existing(spark):
    from orderguard.sources.tables import create_tables, read_table

    root = work_dir(spark, "test-create")
    create_tables(spark, root)
    spark.createDataFrame([("U1", "Ani", None, None)], "user_id string, name string, "
                          "email string, created_date timestamp_ntz") \
        .write.mode("overwrite").parquet(f"{root}/shop_users.parquet")
    create_tables(spark, root)
    assert read_table(spark, root, "shop_users").count() == 1
    assert read_table(spark, root, "shop_orders").count() == 0


def test_day_predicates_split_every_row_exactly_once(spark, small):
    from orderguard.sources.operational import day_predicates

    orders = spark.read.parquet(f"{small}/shop_orders.parquet")
    preds = day_predicates("2026-01-01", "2026-03-31", days_per_split=7)
    counts = [orders.where(p).count() for p in preds]
    assert sum(counts) == orders.count()
    ids = None
    for p in preds:
        part = orders.where(p).select("order_id")
        ids = part if ids is None else ids.unionAll(part)
    assert ids.distinct().count() == orders.count()
