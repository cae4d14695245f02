"""The daily warehouse load and its variants."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderguard.operators.keyed import new_keys_only
from orderguard.plans.inputs import LOAD_DAY, tables
from orderguard.session import ensure_utc, run_concurrently, work_dir
from orderguard.sources import warehouse as wh
from orderguard.sources.operational import OperationalSource, read_operational
from orderguard.sources.store import DEFINITIONS, OperationalStore

# Load order: master data first, then the orders that refer to it.
LOAD_ORDER = ("users", "products", "vouchers", "orders")


def load_day(spark: SparkSession, root: str, warehouse_root: str, day: str,
             names: tuple[str, ...] = LOAD_ORDER) -> dict[str, int]:
    """Load one day of each operational table into the warehouse, in order.

    Each table's extract is the day's rows (null times never load); it is
    cleaned, typed and written over that day's partition only.  Rerunning
    replaces the same partitions; an empty extract leaves a day as it was.
    Returns the rows written per table.
    """
    def load(name: str) -> int:
        source = read_operational(spark, f"shop_{name}", root=root)
        return wh.load_table_day(spark, source, warehouse_root, name, day)

    # Master data first (side by side), then the orders that refer to it.
    first = [n for n in names if n != "orders"]
    counts = run_concurrently({n: (lambda n=n: load(n)) for n in first})
    if "orders" in names:
        counts["orders"] = load("orders")
    return {n: counts[n] for n in names}


def _load_one(spark: SparkSession, root: str, name: str, day: str = LOAD_DAY) -> DataFrame:
    tables(spark, root, f"shop_{name}")  # pins the session zone
    target = work_dir(spark, "warehouse")
    load_day(spark, root, target, day, (name,))
    return wh.read_warehouse(spark, target, name).where(F.col(wh.PARTITION) == F.lit(day).cast("date"))


def load_orders_day(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse's orders partition of the load day, after the load."""
    return _load_one(spark, root, "orders")


def load_users_day(spark: SparkSession, root: str) -> DataFrame:
    return _load_one(spark, root, "users")


def load_products_day(spark: SparkSession, root: str) -> DataFrame:
    return _load_one(spark, root, "products")


def load_vouchers_day(spark: SparkSession, root: str) -> DataFrame:
    return _load_one(spark, root, "vouchers")


def daily_load_counts(spark: SparkSession, root: str, day: str = LOAD_DAY) -> DataFrame:
    """Run the daily load for all four tables; rows written per table."""
    tables(spark, root, "shop_orders")
    counts = load_day(spark, root, work_dir(spark, "warehouse"), day)
    return spark.createDataFrame(
        [(name, int(counts[name])) for name in LOAD_ORDER],
        "table_name string, rows_loaded bigint")


def backfill_orders(spark: SparkSession, root: str) -> str:
    """Load every day of the operational orders; returns the warehouse root."""
    target_root = work_dir(spark, "warehouse")
    wh.backfill(tables(spark, root, "shop_orders"), wh.warehouse_path(target_root, "orders"))
    return target_root


def backfilled_orders(spark: SparkSession, root: str) -> DataFrame:
    """The whole warehouse orders table after loading every day."""
    return wh.read_warehouse(spark, backfill_orders(spark, root), "orders")


def operational_orders(spark: SparkSession, root: str) -> DataFrame:
    """The operational orders table, all rows and columns, types kept."""
    tables(spark, root, "shop_orders")
    return read_operational(spark, "shop_orders", root=root)


#: The column that control totals add up; users have none.
TOTALLED = {"users": None, "products": "price", "vouchers": "discount_value", "orders": "amount"}


def control_totals(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Rows and the sum of the main number, per warehouse table and day."""
    parts = []
    for name, column in TOTALLED.items():
        total = F.sum(F.coalesce(F.col(column), F.lit(0))) if column else F.lit(None)
        parts.append(wh.read_warehouse(spark, warehouse_root, name).groupBy(wh.PARTITION)
                     .agg(F.count("*").alias("rows_loaded"), total.cast("bigint").alias("control_total"))
                     .select(F.lit(name).alias("table_name"), wh.PARTITION, "rows_loaded", "control_total"))
    return reduce(DataFrame.unionByName, parts)


def load_database(source: OperationalSource, warehouse_root: str) -> DataFrame:
    """Bring every day of the operational database into a warehouse; control totals per day.

    Users, products and vouchers come first, side by side, then the orders that refer to
    them.  Every day is one partition, which a later load replaces, so running this again,
    or loading single days in any order, gives the same warehouse.
    """
    ensure_utc(source.spark)
    load = lambda name: wh.backfill(source.read(f"shop_{name}"), wh.warehouse_path(warehouse_root, name))
    run_concurrently({name: (lambda name=name: load(name)) for name in LOAD_ORDER if name != "orders"})
    load("orders")
    return control_totals(source.spark, warehouse_root)


def loaded_database(spark: SparkSession, root: str) -> DataFrame:
    """The whole operational database loaded from files into an empty warehouse."""
    return load_database(OperationalSource(spark, "parquet", {"path": root}), work_dir(spark, "warehouse"))


def described_store(spark: SparkSession, root: str) -> DataFrame:
    """Create the operational tables, fill them, create them again, and describe them."""
    ensure_utc(spark)
    store = OperationalStore(spark, work_dir(spark, "store"))
    store.create()
    for name in DEFINITIONS:
        store.insert(name, tables(spark, root, f"shop_{name}"))
    store.create()
    return store.describe()


def vouchers_after_late_entries(spark: SparkSession, root: str, day: str = LOAD_DAY) -> DataFrame:
    """The warehouse's vouchers after a day was loaded again, with vouchers entered late.

    Vouchers whose code the operational table already holds are ignored.  Only the day that
    is loaded again changes.
    """
    stored = tables(spark, root, "shop_vouchers")
    target = wh.warehouse_path(work_dir(spark, "warehouse"), "vouchers")
    wh.backfill(stored, target)
    late = new_keys_only(tables(spark, root, "late_vouchers"), stored.select("voucher_code"), "voucher_code")
    wh.overwrite_day(stored.unionByName(late), target, day)
    return wh.read_warehouse(spark, target.rsplit("/", 1)[0], "vouchers")


# --- reference SQL (DuckDB) over the same tables ---------------------------

_ORDERS_CLEANED = """
select order_id, user_id, product_id, cast(coalesce(quantity, 0) as bigint) as quantity,
  cast(coalesce(amount, 0) as bigint) as amount, voucher_code, country,
  timezone('UTC', created_date) as created_date, status,
  cast(created_date as date) as created_day
from shop_orders
"""
_DAY = """ where created_date >= timestamp '2026-03-10 00:00:00'
  and created_date < timestamp '2026-03-11 00:00:00'"""

LOAD_ORDERS_DAY_SQL = _ORDERS_CLEANED + _DAY
BACKFILLED_ORDERS_SQL = _ORDERS_CLEANED + " where created_date is not null"

LOAD_USERS_DAY_SQL = """
select user_id, name, email, timezone('UTC', created_date) as created_date,
  cast(created_date as date) as created_day
from shop_users""" + _DAY

LOAD_PRODUCTS_DAY_SQL = """
select product_id, product_name, category, cast(coalesce(price, 0) as bigint) as price,
  timezone('UTC', created_date) as created_date, cast(created_date as date) as created_day
from shop_products""" + _DAY

LOAD_VOUCHERS_DAY_SQL = """
select voucher_code, voucher_name, discount_type,
  cast(coalesce(discount_value, 0) as bigint) as discount_value,
  timezone('UTC', cast(valid_until as timestamp)) as valid_until,
  timezone('UTC', created_date) as created_date, cast(created_date as date) as created_day
from shop_vouchers""" + _DAY

DAILY_LOAD_COUNTS_SQL = f"""
select 'users' as table_name, count(*) as rows_loaded from shop_users {_DAY}
union all select 'products', count(*) from shop_products {_DAY}
union all select 'vouchers', count(*) from shop_vouchers {_DAY}
union all select 'orders', count(*) from shop_orders {_DAY}
"""

OPERATIONAL_ORDERS_SQL = "select * from shop_orders"

LOADED_DATABASE_SQL = """
select 'users' as table_name, cast(created_date as date) as created_day, count(*) as rows_loaded, cast(null as bigint) as control_total
from shop_users where created_date is not null group by 2
union all select 'products', cast(created_date as date), count(*), cast(sum(coalesce(price, 0)) as bigint)
from shop_products where created_date is not null group by 2
union all select 'vouchers', cast(created_date as date), count(*), cast(sum(coalesce(discount_value, 0)) as bigint)
from shop_vouchers where created_date is not null group by 2
union all select 'orders', cast(created_date as date), count(*), cast(sum(coalesce(amount, 0)) as bigint)
from shop_orders where created_date is not null group by 2
"""

VOUCHERS_AFTER_LATE_ENTRIES_SQL = f"""
with entered as (
  select * from late_vouchers where voucher_code not in (select voucher_code from shop_vouchers)
), kept as (
  select * from shop_vouchers where created_date is not null union all select * from entered {_DAY}
)
select voucher_code, voucher_name, discount_type, cast(coalesce(discount_value, 0) as bigint) as discount_value,
  timezone('UTC', cast(valid_until as timestamp)) as valid_until, timezone('UTC', created_date) as created_date,
  cast(created_date as date) as created_day
from kept
"""
