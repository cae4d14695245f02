"""Jobs over the master data: reference keys, hourly feeds, constraints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderguard.functions.times import to_utc_instant
from orderguard.operators import keyed, reports
from orderguard.operators.references import active_vouchers, check_references, reference_keys
from orderguard.plans.inputs import AS_OF_DAY, LOAD_DAY, tables
from orderguard.sources.warehouse import day_slice
from orderguard.schemas import PRODUCTS, USERS, VOUCHERS
from orderguard.session import work_dir
from orderguard.sources.tables import AppendOnlyTable, column_names, table_path


def known_reference_keys(spark: SparkSession, root: str) -> DataFrame:
    """The user and product ids orders may refer to."""
    return reference_keys(tables(spark, root, "shop_users"), tables(spark, root, "shop_products"))


def vouchers_active_on(spark: SparkSession, root: str, as_of: str = AS_OF_DAY) -> DataFrame:
    """Vouchers still valid on ``as_of``."""
    return active_vouchers(tables(spark, root, "shop_vouchers"), as_of)


def order_reference_check(spark: SparkSession, root: str, as_of: str = AS_OF_DAY) -> DataFrame:
    """Stored orders checked for known users, products and usable vouchers."""
    checked = check_references(
        tables(spark, root, "shop_orders"), tables(spark, root, "shop_users"),
        tables(spark, root, "shop_products"), tables(spark, root, "shop_vouchers"), as_of)
    return checked.select("order_id", "user_known", "product_known", "voucher_ok", "is_valid")


# feed name -> (target table, key, schema, typing of valid rows)
_FEEDS = {
    "user_feed": ("shop_users", "user_id", USERS, keyed.typed_users),
    "product_feed": ("shop_products", "product_id", PRODUCTS, keyed.typed_products),
    "voucher_feed": ("shop_vouchers", "voucher_code", VOUCHERS, keyed.typed_vouchers),
}


class FeedIngest:
    """Hourly insert of a master-data feed: first write wins, no updates.

    Invalid feed rows are quarantined once, with their violations; valid rows
    whose key the table lacks are appended, the lowest ``seq`` per key
    winning.  Every run is stored under a name of its own and compared with all
    earlier ones, whichever process wrote them.  ``run`` returns the number of rows really inserted, so a rerun
    over the same feed reports (and adds) zero.
    """

    def __init__(self, spark: SparkSession, root: str, feed: str, out_root: str):
        self.spark = spark
        self.feed_name = feed
        self.base_table, self.key, self.schema, self.typing = _FEEDS[feed]
        self.table = AppendOnlyTable(spark, self.schema, [table_path(root, self.base_table)],
                                     f"{out_root}/{self.base_table}")
        self.quarantine_path = f"{out_root}/{feed}_quarantine"
        self.root = root

    def run(self) -> int:
        batch = uuid.uuid4().hex
        feed = tables(self.spark, self.root, self.feed_name)
        valid, rejected = keyed.check_constraints(feed, self.feed_name)
        rejected.limit(0).withColumn("run", F.lit("")).write.mode("ignore").partitionBy("run").parquet(self.quarantine_path)
        known = self.spark.read.schema("seq bigint, run string").parquet(self.quarantine_path)
        keyed.new_keys_only(rejected, known, "seq").write.parquet(f"{self.quarantine_path}/run={batch}")
        typed = self.typing(valid)
        new_rows = keyed.insert_if_absent(
            typed, self.table.keys(self.key), self.key, "seq")
        self.table.write_batch(new_rows, batch)
        return self.table.appended().where(F.col("batch") == batch).count()

    def inserted(self) -> DataFrame:
        return self.table.appended().select(*column_names(self.schema))


def _ingest(spark: SparkSession, root: str, feed: str) -> DataFrame:
    job = FeedIngest(spark, root, feed, work_dir(spark, f"ingest-{feed}"))
    job.run()
    return job.inserted()


def ingest_user_feed(spark: SparkSession, root: str) -> DataFrame:
    """Users of the hourly feed newly inserted into the users table."""
    return _ingest(spark, root, "user_feed")


def ingest_product_feed(spark: SparkSession, root: str) -> DataFrame:
    """Products of the hourly feed newly inserted into the products table."""
    return _ingest(spark, root, "product_feed")


def ingest_voucher_feed(spark: SparkSession, root: str) -> DataFrame:
    """Vouchers newly inserted, stamped with their batch's load time."""
    return _ingest(spark, root, "voucher_feed")


def feed_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Feed rows breaking their target table's constraints, with every reason."""
    out = None
    for feed in ("user_feed", "product_feed", "voucher_feed"):
        _, rejected = keyed.check_constraints(tables(spark, root, feed), feed)
        part = rejected.select(F.lit(feed).alias("table_name"), "seq", "violations")
        out = part if out is None else out.unionByName(part)
    return out


def feed_creation_times(spark: SparkSession, root: str) -> DataFrame:
    """Creation-time text of the user and product feeds as UTC instants."""
    out = None
    for feed in ("user_feed", "product_feed"):
        part = tables(spark, root, feed).select(
            F.lit(feed).alias("table_name"), "seq", "created_date",
            to_utc_instant(F.col("created_date")).alias("created_ts"))
        out = part if out is None else out.unionByName(part)
    return out


def orphan_orders_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day, stored orders whose user or product is unknown."""
    return reports.orphan_order_report(
        tables(spark, root, "shop_orders"), tables(spark, root, "shop_users"),
        tables(spark, root, "shop_products"))


def voucher_usage_report(spark: SparkSession, root: str) -> DataFrame:
    """Use of each voucher code in stored orders, with uses after expiry."""
    return reports.voucher_usage(tables(spark, root, "shop_orders"),
                                 tables(spark, root, "shop_vouchers"))


def stored_fraud_orders(spark: SparkSession, root: str) -> DataFrame:
    """Stored orders whose status is exactly frauds."""
    return tables(spark, root, "shop_orders").where(F.col("status") == F.lit("frauds"))


def stored_orders_of_day(spark: SparkSession, root: str, day: str = LOAD_DAY) -> DataFrame:
    """Stored orders created on one calendar day (null times excluded)."""
    return day_slice(tables(spark, root, "shop_orders"), day)


# --- reference SQL (DuckDB) over the same tables ---------------------------

KNOWN_REFERENCE_KEYS_SQL = """
select 'user' as key_type, user_id as key_value from shop_users
union all select 'product', product_id from shop_products
"""

VOUCHERS_ACTIVE_ON_SQL = """
select * from shop_vouchers where valid_until >= date '2026-03-15'
"""

ORDER_REFERENCE_CHECK_SQL = """
with c as (
  select o.order_id,
    exists (select 1 from shop_users u where u.user_id = o.user_id) as user_known,
    exists (select 1 from shop_products p where p.product_id = o.product_id) as product_known,
    coalesce(o.voucher_code, '') = '' or exists (
      select 1 from shop_vouchers v where v.voucher_code = o.voucher_code
        and v.valid_until >= date '2026-03-15') as voucher_ok
  from shop_orders o
)
select *, user_known and product_known and voucher_ok as is_valid from c
"""

STORED_FRAUD_ORDERS_SQL = "select * from shop_orders where status = 'frauds'"

STORED_ORDERS_OF_DAY_SQL = """
select * from shop_orders
where created_date >= timestamp '2026-03-10 00:00:00'
  and created_date < timestamp '2026-03-11 00:00:00'
"""

_FEED_TIME_OK = """(created_date is null or (
    regexp_full_match(created_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    and try_strptime(created_date, '%Y-%m-%d %H:%M:%S') is not null))"""

FEED_CONSTRAINT_VIOLATIONS_SQL = f"""
with v as (
  select 'user_feed' as table_name, seq, list_filter([
    case when user_id is null then 'user_id is null' end,
    case when length(user_id) > 50 then 'user_id longer than 50 characters' end,
    case when length(name) > 100 then 'name longer than 100 characters' end,
    case when length(email) > 100 then 'email longer than 100 characters' end,
    case when not {_FEED_TIME_OK}
      then 'created_date is not a valid ''YYYY-MM-DD HH:MM:SS'' time' end
  ], lambda x: x is not null) as violations from user_feed
  union all
  select 'product_feed', seq, list_filter([
    case when product_id is null then 'product_id is null' end,
    case when length(product_id) > 50 then 'product_id longer than 50 characters' end,
    case when length(product_name) > 100 then 'product_name longer than 100 characters' end,
    case when length(category) > 50 then 'category longer than 50 characters' end,
    case when price not between -2147483648 and 2147483647
      then 'price outside 32-bit range' end,
    case when not {_FEED_TIME_OK}
      then 'created_date is not a valid ''YYYY-MM-DD HH:MM:SS'' time' end
  ], lambda x: x is not null) from product_feed
  union all
  select 'voucher_feed', seq, list_filter([
    case when voucher_code is null then 'voucher_code is null' end,
    case when length(voucher_code) > 50 then 'voucher_code longer than 50 characters' end,
    case when length(voucher_name) > 100 then 'voucher_name longer than 100 characters' end,
    case when length(discount_type) > 20 then 'discount_type longer than 20 characters' end,
    case when discount_value not between -2147483648 and 2147483647
      then 'discount_value outside 32-bit range' end
  ], lambda x: x is not null) from voucher_feed
)
select * from v where len(violations) > 0
"""

INGEST_USER_FEED_SQL = f"""
with valid as (
  select * from user_feed
  where user_id is not null and length(user_id) <= 50 and coalesce(length(name), 0) <= 100
    and coalesce(length(email), 0) <= 100 and {_FEED_TIME_OK}
)
select user_id, name, email, try_strptime(created_date, '%Y-%m-%d %H:%M:%S') as created_date
from valid v
where seq = (select min(seq) from valid w where w.user_id = v.user_id)
  and user_id not in (select user_id from shop_users)
"""

INGEST_PRODUCT_FEED_SQL = f"""
with valid as (
  select * from product_feed
  where product_id is not null and length(product_id) <= 50
    and coalesce(length(product_name), 0) <= 100 and coalesce(length(category), 0) <= 50
    and (price is null or price between -2147483648 and 2147483647) and {_FEED_TIME_OK}
)
select product_id, product_name, category, cast(price as integer) as price,
  try_strptime(created_date, '%Y-%m-%d %H:%M:%S') as created_date
from valid v
where seq = (select min(seq) from valid w where w.product_id = v.product_id)
  and product_id not in (select product_id from shop_products)
"""

INGEST_VOUCHER_FEED_SQL = """
with valid as (
  select * from voucher_feed
  where voucher_code is not null and length(voucher_code) <= 50
    and coalesce(length(voucher_name), 0) <= 100 and coalesce(length(discount_type), 0) <= 20
    and (discount_value is null or discount_value between -2147483648 and 2147483647)
)
select voucher_code, voucher_name, discount_type, cast(discount_value as integer)
  as discount_value, valid_until, batch_at as created_date
from valid v
where seq = (select min(seq) from valid w where w.voucher_code = v.voucher_code)
  and voucher_code not in (select voucher_code from shop_vouchers)
"""

FEED_CREATION_TIMES_SQL = """
with f as (
  select 'user_feed' as table_name, seq, created_date from user_feed
  union all select 'product_feed', seq, created_date from product_feed
)
select table_name, seq, created_date,
  case
    when regexp_full_match(trim(created_date),
      '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]{1,9})?)?)?')
      then timezone('UTC', try_cast(trim(created_date) as timestamp))
    when regexp_full_match(trim(created_date),
      '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]{1,9})?)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)')
      then try_cast(trim(created_date) as timestamptz)
  end as created_ts
from f
"""

ORPHAN_ORDERS_BY_DAY_SQL = """
select cast(o.created_date as date) as order_day, count(*) as orders,
  count(*) filter (where u.user_id is null) as unknown_user,
  count(*) filter (where p.product_id is null) as unknown_product
from shop_orders o
left join shop_users u on u.user_id = o.user_id
left join shop_products p on p.product_id = o.product_id
where o.created_date is not null
group by 1
"""

VOUCHER_USAGE_REPORT_SQL = """
select o.voucher_code, count(*) as orders,
  count(*) filter (where o.status = 'frauds') as fraud_cases,
  bool_or(v.voucher_code is not null) as known,
  count(*) filter (where v.voucher_code is not null and o.created_date is not null
    and v.valid_until is not null and cast(o.created_date as date) > v.valid_until)
    as after_expiry
from shop_orders o left join shop_vouchers v on v.voucher_code = o.voucher_code
where coalesce(o.voucher_code, '') <> ''
group by o.voucher_code
"""
