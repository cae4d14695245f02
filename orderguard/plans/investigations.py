"""Jobs for fraud analysts: bursts of orders, linked accounts, products as they were, other rule limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderguard.config import FRAUD, GENUINE
from orderguard.operators import accounts, bursts, history, keyed, rule_limits
from orderguard.operators.aggregates import is_fraud
from orderguard.plans.inputs import tables
from orderguard.plans.screening import DECODED_MESSAGES_CTE
from orderguard.plans.streams import scored_once
from orderguard.session import work_dir

SENT_ORDERS = "msg_offset bigint, received_at timestamp, user_id string, order_id string, amount int, status string"


def bursts_in_stream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Runs of at least three different orders that a user sent with pauses of an hour at most.

    The stream's scored messages are stored once each; runs are found in what is stored, so
    neither the size of batches nor a stop in between changes them.
    """
    sent = scored_once(spark, root, out or work_dir(spark, "order-bursts"), SENT_ORDERS)
    return bursts.order_bursts(sent)


def account_groups(spark: SparkSession, root: str) -> DataFrame:
    """All stored and announced accounts with their group and its fraud."""
    rows = tables(spark, root, "shop_users").select("user_id", "email").unionByName(
        tables(spark, root, "user_feed").select("user_id", "email"))
    frauds = tables(spark, root, "shop_orders").where(is_fraud())
    return accounts.with_group_fraud(accounts.linked_accounts(rows), frauds)


def orders_with_product_history(spark: SparkSession, root: str) -> DataFrame:
    """Each stored order with its product as it was when the order was placed.

    The history of all products is written as a table first, and feed rows that break the
    products table's limits are put aside with their violations.
    """
    out = work_dir(spark, "product-history")
    valid, rejected = keyed.check_constraints(tables(spark, root, "product_feed"), "product_feed")
    rejected.write.parquet(f"{out}/quarantine")
    versions = history.product_versions(tables(spark, root, "shop_products"), valid)
    versions.write.parquet(f"{out}/versions")
    return history.with_version_at(tables(spark, root, "shop_orders"), spark.read.schema(versions.schema).parquet(f"{out}/versions"))


def tried_rule_limits(spark: SparkSession, root: str) -> DataFrame:
    """What the screening rules would do to reviewed orders with other limits."""
    reviewed = tables(spark, root, "shop_orders").where(
        F.col("quantity").isNotNull() & F.col("amount").isNotNull() & F.col("created_date").isNotNull()
        & F.col("status").isin(FRAUD, GENUINE))
    return rule_limits.try_limits(reviewed)


# --- reference SQL (DuckDB) over the same tables ---------------------------

BURSTS_IN_STREAM_SQL = DECODED_MESSAGES_CTE + """
, gaps as (
  select *, coalesce(received_at > lag(received_at) over u + interval 1 hour, true) as starts_run
  from verdicts where user_id is not null
  window u as (partition by user_id order by received_at, msg_offset)
), runs as (
  select *, count(*) filter (where starts_run) over (partition by user_id order by received_at, msg_offset) as run from gaps
)
select user_id, min(received_at) as started_at, max(received_at) as ended_at, count(*) as messages,
  count(distinct order_id) as orders, count(*) filter (where status = 'frauds') as fraud_messages,
  cast(sum(amount) as bigint) as total_amount
from runs group by user_id, run having count(distinct order_id) >= 3
"""

ACCOUNT_GROUPS_SQL = """
with recursive accounts as (
  select user_id, nullif(trim(translate(email, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')), '') as email
  from (select user_id, email from shop_users union all select user_id, email from user_feed)
  where user_id is not null
), links as (
  select distinct a.user_id, b.user_id as other from accounts a join accounts b on a.email = b.email
), reached as (
  select distinct user_id, user_id as other from accounts
  union select r.user_id, l.other from reached r join links l on l.user_id = r.other
), groups as (
  select user_id, min(other) as group_id from reached group by user_id
), totals as (
  select group_id, count(distinct g.user_id) as accounts, count(o.order_id) as fraud_cases,
    cast(coalesce(sum(o.amount), 0) as bigint) as fraud_value
  from groups g left join shop_orders o on o.user_id = g.user_id and o.status = 'frauds' group by group_id
)
select user_id, group_id, accounts, fraud_cases, fraud_value from groups join totals using (group_id)
"""

ORDERS_WITH_PRODUCT_HISTORY_SQL = """
with changes as (
  select product_id, batch_at as valid_from, product_name, category, cast(price as integer) as price
  from product_feed
  where product_id is not null and length(product_id) <= 50
    and coalesce(length(product_name), 0) <= 100 and coalesce(length(category), 0) <= 50
    and (price is null or price between -2147483648 and 2147483647)
    and (created_date is null or (
      regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      and try_strptime(created_date, '%Y-%m-%d %H:%M:%S') is not null))
  qualify row_number() over (partition by product_id, batch_at order by seq desc) = 1
), versions as (
  select *, cast(row_number() over (partition by product_id order by valid_from) as integer) as version
  from (select product_id, timestamp '-infinity' as valid_from, product_name, category, price from shop_products
        union all select * from changes)
)
select o.order_id, o.product_id, v.version, v.product_name, v.category, v.price
from shop_orders o asof left join versions v on o.product_id = v.product_id and o.created_date >= v.valid_from
"""

TRIED_RULE_LIMITS_SQL = """
with reviewed as (
  select *, hour(created_date) as hr from shop_orders
  where quantity is not null and amount is not null and created_date is not null and status in ('frauds', 'genuine')
), limits as (
  select cast(n as integer) as night_end, cast(q as integer) as quantity_limit, cast(a as bigint) as amount_limit, cast(v as bigint) as voucher_limit
  from unnest([1, 2, 3, 4, 5, 6, 7, 8]) t1(n), unnest([50, 100, 120, 140]) t2(q),
    unnest([50000000, 100000000, 150000000, 200000000]) t3(a), unnest([1000000, 2000000, 5000000, 10000000]) t4(v)
), judged as (
  select l.*, o.status, o.amount,
    o.country is distinct from 'ID' or (o.hr < l.night_end and (o.quantity > l.quantity_limit or o.amount > l.amount_limit))
      or (coalesce(o.voucher_code, '') <> '' and o.amount < l.voucher_limit) as flagged
  from limits l left join reviewed o on true
), totals as (
  select night_end, quantity_limit, amount_limit, voucher_limit,
    count(*) filter (where flagged and status = 'frauds') as caught,
    count(*) filter (where not flagged and status = 'frauds') as missed,
    count(*) filter (where flagged and status = 'genuine') as false_alarms,
    cast(coalesce(sum(amount) filter (where flagged and status = 'frauds'), 0) as bigint) as saved_amount
  from judged group by all
)
select *, missed + false_alarms = min(missed + false_alarms) over () as best from totals
"""
