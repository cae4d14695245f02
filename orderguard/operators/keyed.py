"""Keyed writes: the first write wins, nothing is ever updated.

Parquet tables have no primary key, so "insert unless the key exists" is an
anti join against the stored keys, and "first write wins within a batch" is a
min-by aggregation in arrival order.  Both are built so that a hot key (one
user sending a third of all messages) is reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderguard import config as C
from orderguard.functions.numbers import in_int32
from orderguard.functions.times import feed_time, is_feed_time

# A batch whose key count is at most this may be broadcast when it is matched
# against a large stored table (see :func:`new_keys_only`): about 50 MB of
# hashed 12-character ids.
BROADCAST_KEYS_LIMIT = 1_000_000


def first_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """One row per ``key``: the one with the lowest ``order_by`` (arrival order).

    ``min_by`` is an aggregate, so Spark combines rows map-side: a hot key
    leaves each task as one row instead of going whole to one reducer, as a
    ``row_number()`` window would send it.  Rows with a null key are dropped.
    """
    cols = [c for c in df.columns if c != key]
    packed = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order_by))
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(packed.alias("_first"))
        .select(key, *[F.col("_first")[c].alias(c) for c in cols])
        .select(*df.columns)
    )


def new_keys_only(batch: DataFrame, stored_keys: DataFrame, key: str,
                  batch_key_count: int | None = None) -> DataFrame:
    """Rows of ``batch`` whose ``key`` is not among ``stored_keys``.

    With no count given this is a plain left anti join and adaptive execution
    picks the strategy from runtime sizes.  When the caller has counted the
    batch's distinct keys and they are few (a streaming micro-batch against a
    store that grows for ever), the batch keys are broadcast to semi-join the
    stored keys first: the store is scanned but never shuffled, and only the
    matches, at most as many as the batch keys, are broadcast back.
    """
    if batch_key_count is None or batch_key_count > BROADCAST_KEYS_LIMIT:
        return batch.join(stored_keys.select(key), key, "left_anti")
    batch_keys = batch.select(key).distinct()
    hits = stored_keys.select(key).join(F.broadcast(batch_keys), key, "left_semi")
    return batch.join(F.broadcast(hits.distinct()), key, "left_anti")


def insert_if_absent(batch: DataFrame, stored_keys: DataFrame, key: str,
                     order_by: str, batch_key_count: int | None = None) -> DataFrame:
    """The rows to append: first per key in arrival order, new keys only."""
    first = first_per_key(batch, key, order_by)
    return new_keys_only(first, stored_keys, key, batch_key_count)


# --- constraints of the master tables ------------------------------------

def _too_long(col: str, limit: int) -> tuple[Column, str]:
    return (F.length(F.col(col)) > limit, f"{col} longer than {limit} characters")


def _null_key(col: str) -> tuple[Column, str]:
    return (F.col(col).isNull(), f"{col} is null")


def _int32(col: str) -> tuple[Column, str]:
    return (F.col(col).isNotNull() & ~in_int32(F.col(col)), f"{col} outside 32-bit range")


def _time(col: str) -> tuple[Column, str]:
    return (F.col(col).isNotNull() & ~is_feed_time(F.col(col)),
            f"{col} is not a valid 'YYYY-MM-DD HH:MM:SS' time")


# Constraint checks per feed (and for orders), from the target tables' definitions.
FEED_RULES = {
    "user_feed": lambda: [
        _null_key("user_id"), _too_long("user_id", C.ID_MAX),
        _too_long("name", C.NAME_MAX), _too_long("email", C.NAME_MAX),
        _time("created_date"),
    ],
    "product_feed": lambda: [
        _null_key("product_id"), _too_long("product_id", C.ID_MAX),
        _too_long("product_name", C.NAME_MAX), _too_long("category", C.CATEGORY_MAX),
        _int32("price"), _time("created_date"),
    ],
    "voucher_feed": lambda: [
        _null_key("voucher_code"), _too_long("voucher_code", C.CODE_MAX),
        _too_long("voucher_name", C.NAME_MAX), _too_long("discount_type", C.SHORT_MAX),
        _int32("discount_value"),
    ],
    "orders": lambda: [
        _null_key("order_id"), _too_long("order_id", C.ID_MAX),
        _too_long("user_id", C.ID_MAX), _too_long("product_id", C.ID_MAX),
        _too_long("voucher_code", C.CODE_MAX), _too_long("country", C.COUNTRY_MAX),
        _too_long("status", C.SHORT_MAX), _int32("quantity"), _int32("amount"),
    ],
}


def with_violations(feed: DataFrame, table: str) -> DataFrame:
    """Add ``violations``: every broken constraint of the target table."""
    checks = FEED_RULES[table]()
    found = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(msg)) for cond, msg in checks
    ]))
    return feed.withColumn("violations", found)


def check_constraints(feed: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Split a feed into ``(valid, rejected)``; rejected rows carry violations."""
    return split_checked(with_violations(feed, table))


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows that have their ``violations`` into ``(valid, rejected)``."""
    valid = checked.where(F.size("violations") == 0).drop("violations")
    rejected = checked.where(F.size("violations") > 0)
    return valid, rejected


def typed_users(valid_feed: DataFrame) -> DataFrame:
    """Valid user feed rows in the users table's types."""
    return valid_feed.select(
        "seq", "user_id", "name", "email",
        feed_time(F.col("created_date")).alias("created_date"),
    )


def typed_products(valid_feed: DataFrame) -> DataFrame:
    return valid_feed.select(
        "seq", "product_id", "product_name", "category",
        F.col("price").cast("int").alias("price"),
        feed_time(F.col("created_date")).alias("created_date"),
    )


def typed_vouchers(valid_feed: DataFrame) -> DataFrame:
    """Valid voucher rows; the load time (the batch hour) stamps creation."""
    return valid_feed.select(
        "seq", "voucher_code", "voucher_name", "discount_type",
        F.col("discount_value").cast("int").alias("discount_value"),
        "valid_until",
        F.col("batch_at").alias("created_date"),
    )
