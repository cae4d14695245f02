"""Known keys and reference checks of orders against the master tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def reference_keys(users: DataFrame, products: DataFrame) -> DataFrame:
    """The user and product ids that orders may refer to, tagged by kind."""
    return users.select(F.lit("user").alias("key_type"), F.col("user_id").alias("key_value")) \
        .unionByName(products.select(F.lit("product").alias("key_type"),
                                     F.col("product_id").alias("key_value")))


def active_vouchers(vouchers: DataFrame, as_of: Column | str | None = None) -> DataFrame:
    """Vouchers valid on ``as_of`` (default: today): the expiry day counts,
    a missing expiry does not."""
    day = F.current_date() if as_of is None else (
        F.lit(as_of).cast("date") if isinstance(as_of, str) else as_of)
    return vouchers.where(F.col("valid_until") >= day)


def _known(df: DataFrame, keys: DataFrame, col: str, flag: str) -> DataFrame:
    """Left join on a unique key adding a boolean ``flag`` (null key: false)."""
    k = keys.select(F.col(col), F.lit(True).alias(flag))
    return df.join(k, col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def no_voucher(code: Column) -> Column:
    return F.coalesce(code, F.lit("")) == ""


def check_references(orders: DataFrame, users: DataFrame, products: DataFrame,
                     vouchers: DataFrame, as_of: Column | str | None = None) -> DataFrame:
    """Flag each order: known user, known product, usable voucher, all three.

    Ids match exactly (case and spaces matter; null is unknown).  Having no
    voucher (null or '') is fine; otherwise the code must belong to a voucher
    whose ``valid_until`` is on or after ``as_of``.  ``as_of`` may be a
    column, so each order can be checked on its own day.  Each check is a
    left join on a unique key, so the order count never changes.
    """
    day = F.current_date() if as_of is None else (
        F.lit(as_of).cast("date") if isinstance(as_of, str) else as_of)
    out = _known(orders, users.select("user_id"), "user_id", "user_known")
    out = _known(out, products.select("product_id"), "product_id", "product_known")
    v = vouchers.select("voucher_code", F.col("valid_until").alias("_valid_until"))
    out = out.join(v, "voucher_code", "left")
    voucher_ok = no_voucher(F.col("voucher_code")) | F.coalesce(
        F.col("_valid_until") >= day, F.lit(False))
    return (
        out.withColumn("voucher_ok", voucher_ok)
        .withColumn("is_valid", F.col("user_known") & F.col("product_known") & F.col("voucher_ok"))
        .drop("_valid_until")
    )
