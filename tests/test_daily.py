"""The day's work done twice, and which night loads an order."""

import datetime as dt
import glob

from pyspark.sql import functions as F

from orderguard.plans import daily
from orderguard.session import work_dir
from orderguard.sources import warehouse as wh


def test_a_second_refresh_changes_nothing(spark, small):
    out = work_dir(spark, "test-refresh")

    def state():
        marts = daily.refreshed_marts(spark, small, out).collect()
        sizes = {name: wh.read_warehouse(spark, f"{out}/warehouse", name).count() for name in wh.WAREHOUSE}
        kept = [spark.read.parquet(f"{out}/{name}").count() for name in ("screening/tables/alerts", "operational/product_feed_quarantine")]
        return sorted(map(str, marts)), sizes, kept

    first = state()
    assert first[1]["orders"] > 0 and all(first[2])
    assert state() == first


def test_nights_of_orders_around_the_load(spark):
    received = {"on time": "2026-03-02 03:54:59", "late": "2026-03-02 03:55:00", "days late": "2026-03-05 03:54:59", "early": "2026-02-20 12:00:00"}
    rows = [(k, dt.datetime.fromisoformat(v).replace(tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 1, 23)) for k, v in received.items()]
    nights = daily.with_load_nights(spark.createDataFrame(rows, "order_id string, received_at timestamp, created_date timestamp_ntz"))
    found = {r.order_id: (r.late, r.night.day) for r in nights.collect()}
    assert found == {"on time": (False, 2), "late": (True, 3), "days late": (True, 5), "early": (False, 2)}
    assert nights.where(F.col("created_day") != dt.date(2026, 3, 1)).count() == 0


def test_a_night_reads_only_the_days_it_loads(spark):
    out = work_dir(spark, "test-nights")
    rows = [(f"{kind}{day}", dt.datetime(2026, 3, day, 12)) for kind in "sn" for day in (1, 2)]
    orders = spark.createDataFrame(rows, "order_id string, created_date timestamp_ntz").selectExpr(
        "order_id", "'U1' as user_id", "'P1' as product_id", "1 as quantity", "5 as amount", "'' as voucher_code", "'ID' as country",
        "created_date", "'genuine' as status")
    stored, new = orders.where("order_id like 's%'"), orders.where("order_id like 'n%'")
    arrivals = daily.with_load_nights(new.withColumn("received_at", F.col("created_date").cast("timestamp")))
    kept = daily.deal_by_day(stored, arrivals, f"{out}/by-day")
    # A file broken on purpose: a load that reads the other day fails.
    (folder,) = glob.glob(f"{out.removeprefix('file:')}/by-day/created_day=2026-03-01")
    with open(f"{folder}/part-broken.parquet", "w") as broken:
        broken.write("not a Parquet file")
    kept = spark.read.schema(kept.schema).parquet(f"{out}/by-day")
    daily.load_night(kept, f"{out}/warehouse/orders", dt.date(2026, 3, 3), [dt.date(2026, 3, 2)])
    assert {r.order_id for r in wh.read_warehouse(spark, f"{out}/warehouse", "orders").collect()} == {"s2", "n2"}
