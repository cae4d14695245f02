"""Reading the operational database and keeping its tables' limits."""

import datetime as dt
import random

import duckdb

from orderguard.plans import streams, warehouse_jobs
from orderguard.plans.inputs import tables
from orderguard.schemas import ORDERS, USERS
from orderguard.session import work_dir
from orderguard.sources import warehouse as wh
from orderguard.sources.operational import OperationalSource, range_predicates
from orderguard.sources.store import OperationalStore


def test_ranges_cover_every_row_once():
    draw = random.Random(8)
    first = dt.date(2026, 1, 1)
    for limit, n_days in [(1, 5), (50, 40), (10**9, 40), (50, 0), (50, 1)]:
        days = [(first + dt.timedelta(days=draw.randrange(60)), draw.randrange(1, 40)) for _ in range(n_days)]
        days = list(dict(days).items())
        clauses = range_predicates([*days, (None, 3)], "t", limit)
        times = [f"(timestamp '{day} {time}')" for day, _ in days for time in ("00:00:00", "23:59:59")]
        times += ["(timestamp '1999-01-01 00:00:00')", "(timestamp '2099-01-01 00:00:00')", "(null)"]
        for time in times:
            hits = [duckdb.sql(f"select 1 from (select {time}::timestamp as t) where {c}").fetchall() for c in clauses]
            assert sum(map(len, hits)) == 1, (time, clauses)
        if limit == 50 and n_days == 40:
            assert 5 < len(clauses) < len(days) + 2


def test_days_in_any_order_give_the_same_warehouse(spark, small):
    whole = work_dir(spark, "test-whole")
    warehouse_jobs.load_database(OperationalSource(spark, "parquet", {"path": small}), whole)
    vouchers = tables(spark, small, "shop_vouchers")
    days = [str(r[0]) for r in vouchers.where("created_date is not null").selectExpr("cast(created_date as date)").distinct().collect()]
    apart = wh.warehouse_path(work_dir(spark, "test-apart"), "vouchers")
    for day in [*sorted(days, reverse=True)[:6], *sorted(days)]:
        wh.overwrite_day(vouchers, apart, day)
    rows = lambda root: sorted(map(str, wh.read_warehouse(spark, root, "vouchers").collect()))
    assert rows(apart.rsplit("/", 1)[0]) == rows(whole) != []


def test_store_keeps_rows_and_puts_bad_ones_aside(spark):
    store = OperationalStore(spark, work_dir(spark, "test-store"))
    store.create()
    time = dt.datetime(2026, 1, 1)
    users = [("U1", "é" * 100, None, time), ("U2", "x" * 101, "y" * 101, None), (None, "a", None, None), ("U" * 51, None, None, None), ("U3", "", " ", None)]
    store.insert("users", spark.createDataFrame(users, USERS))
    store.create()
    store.insert("users", spark.createDataFrame([("U1", "another", None, None), ("U4", "new", None, None)], USERS))
    assert {(r.user_id, r.name) for r in store.read("users").collect()} == {("U1", "é" * 100), ("U3", ""), ("U4", "new")}
    reasons = sorted(r.reasons for r in spark.read.parquet(store.path("rejected_users")).collect())
    assert reasons == [["name longer than 100 characters", "email longer than 100 characters"], ["user_id is null"], ["user_id longer than 50 characters"]]
    described = {(r.table_name, r.column_name): r[2:] for r in store.describe().collect()}
    assert len(described) == 24
    assert described["users", "user_id"] == (1, "string", 50, True, 3)
    assert described["users", "created_date"] == (4, "timestamp_ntz", None, False, 1)
    assert described["vouchers", "valid_until"] == (5, "date", None, False, 0)
    assert described["orders", "status"] == (9, "string", 20, False, 0)


def test_replay_screens_every_order_once(spark):
    root = work_dir(spark, "test-replay-orders")
    night, day = dt.datetime(2026, 1, 1, 1), dt.datetime(2026, 1, 1, 12)
    orders = spark.createDataFrame([
        ("1", "U1", "P1", 1, 10, None, "ID", day, "frauds"), ("2", "U1", "P1", 101, 10, None, "ID", night, "genuine"),
        ("3", "U1", "P1", None, 10, None, "ID", day, "genuine"), ("4", "U" * 51, "P1", 1, 10, None, "SG", day, None)], ORDERS)
    expected = {("1", "stored", "genuine", False), ("2", "stored", "frauds", True), ("3", "quarantined", None, False), ("4", "quarantined", None, False)}
    for _ in range(2):  # publishing again stores nothing twice
        job = streams.publish_and_screen(orders, root, "parquet", {"path": f"{root}/topic"})
        assert set(map(tuple, streams.replay_outcomes(spark, job).collect())) == expected
        assert sorted(r.order_id for r in job.orders.read().collect()) == ["1", "2"]
    assert job.outcomes.read().count() == 8
