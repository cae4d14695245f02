"""The whole day's work in one call, and nightly loads that run beside the order stream."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderguard.config import FRAUD
from orderguard.plans.inputs import tables
from orderguard.plans.master_data import INGEST_PRODUCT_FEED_SQL, INGEST_USER_FEED_SQL, FeedIngest
from orderguard.plans.models import STAGED_MODELS_CTE, build_models
from orderguard.plans.screening import DECODED_MESSAGES_CTE, STORED_MESSAGE_BATCH_SQL
from orderguard.plans.streams import order_stream, run_screening, screen_stream
from orderguard.schemas import ORDER_COLUMNS
from orderguard.session import ensure_utc, run_concurrently, work_dir
from orderguard.sources import warehouse as wh
from orderguard.sources.tables import table_path
from orderguard.streaming.consumer import OrderScreening

FEEDS = {"users": "user_feed", "products": "product_feed", "vouchers": "voucher_feed"}

#: When the nightly load of the day before starts, after midnight UTC.
LOAD_TIME = dt.timedelta(hours=3, minutes=55)


# --- the day's work -----------------------------------------------------------

def refresh(spark: SparkSession, root: str, out: str) -> str:
    """Take in the feeds and the order stream, load the warehouse and rebuild the models.

    Everything is kept below ``out``: the new rows of the operational tables, what was put
    aside, alerts, the warehouse and the models, whose folder is returned.  Called again
    with the same ``out``, after a failure or for new input, each step goes on from what is
    stored: feeds insert only unknown keys, the stream resumes at its checkpoint, and loads
    and models replace what they wrote.
    """
    ensure_utc(spark)

    def take_in(name: str) -> None:
        """Bring one operational table up to date, then load it: no table waits for another."""
        if name == "orders":
            table = run_screening(spark, root, f"{out}/screening").orders
        else:
            feed = FeedIngest(spark, root, FEEDS[name], f"{out}/operational")
            feed.run()
            table = feed.table
        wh.backfill(table.read(), wh.warehouse_path(f"{out}/warehouse", name))

    run_concurrently({name: (lambda name=name: take_in(name)) for name in [*FEEDS, "orders"]})
    build_models(spark, f"{out}/warehouse", f"{out}/models")
    return f"{out}/models"


def fraud_marts(spark: SparkSession, models: str) -> DataFrame:
    """The rows of the three marts in common columns."""
    nothing = F.lit(None).cast("string")
    marts = {
        "total": ("mart_total_saved_grand", nothing, nothing, "total_fraud_cases", F.col("total_saved_amount")),
        "product": ("mart_fraud_by_product", F.col("category"), F.col("product_name"), "total_fraud_cases", F.lit(None)),
        "user": ("mart_fraud_analysis", F.col("user_name"), F.col("email"), "total_fraud_attempts", F.col("total_fraud_value")),
    }
    parts = [spark.read.parquet(f"{models}/{table}").select(
        F.lit(mart).alias("mart"), first.alias("group_1"), second.alias("group_2"),
        F.col(cases).cast("bigint").alias("fraud_cases"), value.cast("bigint").alias("fraud_value"))
        for mart, (table, first, second, cases, value) in marts.items()]
    return reduce(DataFrame.unionByName, parts)


def refreshed_marts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Do the whole day's work and show the fraud marts; resumable from ``out``."""
    return fraud_marts(spark, refresh(spark, root, out or work_dir(spark, "refresh")))


# --- nightly loads beside the stream ------------------------------------------

def load_time(night: dt.date) -> dt.datetime:
    return dt.datetime.combine(night, dt.time(), dt.timezone.utc) + LOAD_TIME


def first_load_after(received_at: str = "received_at") -> Column:
    """The night whose load is the first to see what was received at this time."""
    shifted = F.col(received_at) - F.expr(f"interval {int(LOAD_TIME.total_seconds())} seconds")
    return F.date_add(F.to_date(shifted), 1)


def with_load_nights(arrivals: DataFrame) -> DataFrame:
    """New orders with their day, whether they came after its load, and the night that loads them."""
    day = F.to_date("created_date")
    seen, regular = first_load_after(), F.date_add(day, 1)
    return arrivals.select("*", day.alias("created_day"), (seen > regular).alias("late"), F.greatest(seen, regular).alias("night"))


def deal_by_day(stored: DataFrame, arrivals: DataFrame, path: str) -> DataFrame:
    """The orders of all days that got new ones, kept by day, so that a night's load reads only its days.

    ``stored`` are the orders there from the start, ``arrivals`` those of the stream with
    their time of receipt, which is null for the former.
    """
    new = arrivals.select(*ORDER_COLUMNS, "received_at", "created_day")
    old = (stored.select(*ORDER_COLUMNS, F.lit(None).cast("timestamp").alias("received_at"), F.to_date("created_date").alias("created_day"))
           .join(F.broadcast(new.select("created_day").distinct()), "created_day", "left_semi"))
    orders = old.unionByName(new)
    orders.hint("rebalance", "created_day").write.mode("overwrite").partitionBy("created_day").parquet(path)
    return orders.sparkSession.read.schema(orders.schema).parquet(path)


def load_night(orders: DataFrame, target: str, night: dt.date, days: list[dt.date]) -> None:
    """The load of one night: those days, each with all orders received before the load.

    ``orders`` are kept by day (see :func:`deal_by_day`).
    """
    seen = F.col("received_at").isNull() | (F.col("received_at") < F.lit(load_time(night)))
    due = orders.where(F.col("created_day").isin(days) & seen)
    wh.write_days(wh.clean_for_warehouse(due.select(*ORDER_COLUMNS)), target)


def caught_up_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Screen the stream, run every night's load, and show what late orders did to each day.

    An order is late if it was received after the load of its day.  The next load then
    brings its day up to date, so the warehouse ends as if all days were loaded at the end.
    """
    out = out or work_dir(spark, "catch-up")
    stored, target = tables(spark, root, "shop_orders"), wh.warehouse_path(f"{out}/warehouse", "orders")
    job = OrderScreening(spark, f"{out}/screening/tables", [table_path(root, "shop_orders")],
                         outputs=("orders", "quarantine"), carry="received_at timestamp")
    screen_stream(order_stream(spark, root), job, f"{out}/screening/checkpoint")
    received = job.outcomes.read().where("outcome = 'stored'").select("order_id", "received_at")
    arrivals = with_load_nights(job.orders.appended().select(*ORDER_COLUMNS).join(received, "order_id")).checkpoint()

    wh.backfill(stored, target)
    due = defaultdict(list)  # the days with new orders of each night: dates, however many orders there are
    for night, day in arrivals.select("night", "created_day").distinct().collect():
        due[night].append(day)
    orders = deal_by_day(stored, arrivals, f"{out}/orders-by-day")
    for night in sorted(due):
        load_night(orders, target, night, due[night])

    late = arrivals.where("late").groupBy("created_day").agg(
        F.count("*").alias("late_orders"), F.sum(F.when(F.col("status") == FRAUD, F.col("amount").cast("bigint"))).alias("late_fraud_value"),
        F.count_distinct("night").alias("reloads"))
    loaded = wh.read_warehouse(spark, f"{out}/warehouse", "orders").groupBy("created_day").agg(F.count("*").alias("orders"))
    return (loaded.join(late, "created_day", "left").na.fill(0, ["late_orders", "late_fraud_value", "reloads"])
            .select("created_day", "orders", "late_orders", "late_fraud_value", "reloads"))


# --- reference SQL (DuckDB) over the same tables ---------------------------

REFRESHED_MARTS_SQL = f"""
with all_orders as (select * from shop_orders union all select * from ({STORED_MESSAGE_BATCH_SQL})),
all_users as (select * from shop_users union all select * from ({INGEST_USER_FEED_SQL})),
all_products as (select * from shop_products union all select * from ({INGEST_PRODUCT_FEED_SQL})),
{STAGED_MODELS_CTE.strip().removeprefix("with").replace("shop_", "all_")}
select 'total' as mart, cast(null as varchar) as group_1, cast(null as varchar) as group_2,
  count(*) filter (where status = 'frauds') as fraud_cases,
  cast(sum(case when status = 'frauds' then amount else 0 end) as bigint) as fraud_value
from fact_orders
union all
select 'product', category, product_name, count(*), null from fact_orders where status = 'frauds' group by 2, 3
union all
select 'user', u.name, u.email, count(*), cast(sum(amount) as bigint)
from fact_orders f left join stg_users u on f.user_id = u.user_id where status = 'frauds' group by 2, 3
"""

CAUGHT_UP_ORDERS_SQL = DECODED_MESSAGES_CTE + """
, new as (
  select cast(created_date as date) as created_day, timezone('UTC', received_at) as received, status, amount
  from verdicts v
  where msg_offset = (select min(msg_offset) from valid w where w.order_id = v.order_id)
    and order_id not in (select order_id from shop_orders)
), late as (
  select *, cast(received as date) + case when cast(received as time) < time '03:55:00' then 0 else 1 end as night
  from new where received >= created_day + interval '1 day 3 hours 55 minutes'
), loaded as (
  select created_day, count(*) as orders from (
    select cast(created_date as date) as created_day from shop_orders where created_date is not null
    union all select created_day from new)
  group by 1
)
select created_day, any_value(orders) as orders, count(received) as late_orders,
  cast(coalesce(sum(amount) filter (where status = 'frauds'), 0) as bigint) as late_fraud_value,
  count(distinct night) as reloads
from loaded left join late using (created_day) group by created_day
"""
