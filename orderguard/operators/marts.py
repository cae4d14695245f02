"""The warehouse models: staging views, dimensions, the order fact and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderguard.config import FRAUD, GENUINE
from orderguard.functions.numbers import conditional_count, conditional_sum, percentage
from orderguard.operators.aggregates import is_fraud, joined_distinct

STG_ORDERS = ["order_id", "user_id", "product_id", "quantity", "amount", "status",
              "country", "created_at"]
FACT_ORDERS = STG_ORDERS + ["category", "product_name", "unit_price"]


def stg_orders(orders: DataFrame) -> DataFrame:
    """Warehouse orders, numbers widened, ``created_date`` renamed, voucher dropped."""
    return orders.select(
        "order_id", "user_id", "product_id",
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("amount").cast("bigint").alias("amount"),
        "status", "country",
        F.col("created_date").cast("timestamp").alias("created_at"),
    )


def stg_products(products: DataFrame) -> DataFrame:
    return products.select(
        "product_id", "product_name", "category",
        F.col("price").cast("bigint").alias("price"),
        F.col("created_date").cast("timestamp").alias("created_at"),
    )


def stg_users(users: DataFrame) -> DataFrame:
    return users.select(
        "user_id", "name", "email",
        F.col("created_date").cast("timestamp").alias("created_at"),
    )


def fact_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Every staged order with its product's category, name and price.

    A left equi-join on ``product_id``: unknown or null products keep nulls
    and the row count never changes (product ids are unique).  Adaptive
    execution broadcasts the product side when it is small and splits
    skewed partitions (a hot product) otherwise.
    """
    p = products.select(
        "product_id", "category", "product_name", F.col("price").alias("unit_price")
    )
    return orders.join(p, "product_id", "left").select(*FACT_ORDERS)


def orders_with_users(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Every fact order with the buyer's name and e-mail (nulls if unknown)."""
    u = users.select("user_id", "name", "email")
    return fact.join(u, "user_id", "left").select(
        "order_id", "user_id", "status", "amount", "country", "name", "email"
    )


def mart_total_saved_grand(fact: DataFrame) -> DataFrame:
    """One row: fraud amount saved, genuine revenue, total, fraud count, rate.

    Other statuses count only in the total.  Over no rows: nulls and count 0.
    """
    status = F.col("status")
    summary = fact.agg(
        conditional_sum(status == F.lit(FRAUD), F.col("amount")).alias("total_saved_amount"),
        conditional_sum(status == F.lit(GENUINE), F.col("amount")).alias("total_revenue"),
        F.sum("amount").alias("total_transaction_value"),
        conditional_count(status == F.lit(FRAUD), F.col("order_id")).alias("total_fraud_cases"),
    )
    return summary.withColumn(
        "saved_rate_percentage",
        percentage(F.col("total_saved_amount"), F.col("total_transaction_value")),
    )


def mart_fraud_by_product(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Fraud cases and rate per (category, product_name), fraud groups only.

    Grouping is by name, not id, so namesake products merge and all unknown
    products form one (null, null) group.  Orders are counted per product id
    before the join, so that a hot product reaches it as one row.
    """
    per_product = orders.groupBy("product_id").agg(
        F.count("order_id").alias("orders"), F.count_if(is_fraud()).alias("frauds"))
    names = products.select("product_id", "category", "product_name")
    grouped = per_product.join(names, "product_id", "left").groupBy("category", "product_name").agg(
        F.sum("orders").alias("total_transactions"), F.sum("frauds").alias("total_fraud_cases"))
    return grouped.where(F.col("total_fraud_cases") > 0).withColumn(
        "fraud_rate_percentage",
        percentage(F.col("total_fraud_cases"), F.col("total_transactions")),
    )


def mart_fraud_analysis(fact: DataFrame, users: DataFrame) -> DataFrame:
    """Fraud attempts, value and countries per (user name, e-mail).

    Fraud rows are first reduced to one row per (user_id, country), so the
    join with the user dimension sees about one row per buyer instead of one
    per order, and a hot buyer never reaches the join whole.  The rows are
    then merged by name and e-mail (unknown users merge into the (null, null)
    group); the country set of a group is bounded by the number of distinct
    countries and is combined map-side.
    """
    per_user = (
        fact.where(is_fraud())
        .groupBy("user_id", "country")
        .agg(F.count("order_id").alias("attempts"), F.sum("amount").alias("value"))
    )
    u = users.select("user_id", F.col("name").alias("user_name"), "email")
    return (
        per_user.join(u, "user_id", "left")
        .groupBy("user_name", "email")
        .agg(
            F.sum("attempts").cast("bigint").alias("total_fraud_attempts"),
            F.sum("value").cast("bigint").alias("total_fraud_value"),
            joined_distinct(F.collect_set("country")).alias("fraud_locations"),
        )
    )
