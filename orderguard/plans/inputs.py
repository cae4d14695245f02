"""Shared inputs of the jobs: decoded messages and the warehouse view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderguard.functions.codec import decode_messages
from orderguard.operators.marts import stg_orders, stg_products, stg_users
from orderguard.session import ensure_utc
from orderguard.sources.messages import read_order_messages
from orderguard.sources.tables import read_table, table_path
from orderguard.sources.warehouse import clean_for_warehouse

# Defaults of the jobs' day parameters: the daily load's day and the day on
# which voucher validity is judged, when the caller names none.
LOAD_DAY = "2026-03-10"
AS_OF_DAY = "2026-03-15"


def tables(spark: SparkSession, root: str, name: str) -> DataFrame:
    ensure_utc(spark)
    return read_table(spark, root, name)


def raw_messages(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_order_messages(spark, table_path(root, "order_messages"))


def decoded(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Decoded messages, one row per ``msg_offset``.

    Messages are decoded first and de-duplicated on the decoded (narrower)
    columns, so long payloads are not shuffled unless asked for.  Copies of
    a message are identical rows, so a plain ``distinct`` removes them; it
    runs as a hash aggregation with a map-side pre-aggregation.
    """
    out = decode_messages(raw_messages(spark, root))
    if columns is not None:
        out = out.select(*columns)
    return out.distinct()


VALID_COLUMNS = ["msg_offset", "received_at", "order_id", "user_id", "product_id",
                 "quantity", "amount", "amount_text", "voucher_code", "country",
                 "created_date"]


def valid_messages(spark: SparkSession, root: str, columns: list[str] | None = None,
                   distinct: bool = True) -> DataFrame:
    """Valid decoded messages, one row per ``msg_offset``.

    ``distinct=False`` keeps landed copies, for callers whose next step is an
    aggregation that copies cannot change (first message per order id).
    """
    cols = columns or VALID_COLUMNS
    out = decode_messages(raw_messages(spark, root)).where(F.col("is_valid")).select(*cols)
    return out.distinct() if distinct else out


def warehouse_view(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A warehouse table as the daily loads leave it, derived on the fly.

    Rows without a creation time never load; the rest are cleaned and typed
    as by a load.  Jobs that only read the warehouse use this view instead of
    writing and re-reading every partition.
    """
    src = tables(spark, root, f"shop_{table}")
    return clean_for_warehouse(src.where(F.col("created_date").isNotNull()))


def staged_orders(spark: SparkSession, root: str) -> DataFrame:
    return stg_orders(warehouse_view(spark, root, "orders"))


def staged_products(spark: SparkSession, root: str) -> DataFrame:
    return stg_products(warehouse_view(spark, root, "products"))


def staged_users(spark: SparkSession, root: str) -> DataFrame:
    return stg_users(warehouse_view(spark, root, "users"))
