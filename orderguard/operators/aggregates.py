"""Grouped measures over orders.

Every aggregate here is decomposable (count, sum, set union), so Spark adds a
partial aggregation before the shuffle and a hot key (one user with a third of
all orders) leaves each task as a single row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderguard.config import FRAUD
from orderguard.functions.numbers import conditional_count, conditional_sum, percentage
from orderguard.session import checkpoint_root


def is_fraud(status: Column | None = None) -> Column:
    s = F.col("status") if status is None else status
    return s == F.lit(FRAUD)


def joined_distinct(values: Column) -> Column:
    """Sorted distinct non-null values joined by ', '; null when there are none.

    ``values`` is an array (for example a ``collect_set``); strings sort by
    code point.
    """
    sorted_values = F.array_sort(F.array_distinct(values))
    return F.when(F.size(sorted_values) > 0, F.array_join(sorted_values, ", "))


def distinct_list(col: str) -> Column:
    """Aggregate: the distinct non-null values of ``col`` as one sorted text."""
    return joined_distinct(F.collect_set(F.col(col)))


def grouped_totals(df: DataFrame, keys: list[str], count_col: str = "order_count",
                   sum_col: str = "amount_sum") -> DataFrame:
    """Row count and amount sum per group; null keys form their own group."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_col), F.sum("amount").alias(sum_col)
    )


def fraud_measures_by(df: DataFrame, keys: list[str]) -> DataFrame:
    """Orders, fraud count, fraud value and fraud rate per group, in one pass."""
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("orders"),
            conditional_count(is_fraud()).alias("fraud_cases"),
            conditional_sum(is_fraud(), F.col("amount")).alias("fraud_value"),
        )
        .withColumn("fraud_rate", percentage(F.col("fraud_cases"), F.col("orders")))
    )


def groups_with_fraud(grouped: DataFrame, count_col: str = "fraud_cases") -> DataFrame:
    """HAVING on an aggregate: keep groups with at least one fraud case."""
    return grouped.where(F.col(count_col) > 0)


def with_positions(df: DataFrame, order_by: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in a total order without sending them to one task.

    A window without ``partitionBy`` would move every row to a single task.
    Here the rows are range-partitioned by a distributed sort, the sorted
    result is checkpointed (so both passes below see identical partitions,
    even after an executor loss), rows are counted per partition, and each
    partition's starting position, a table of one row per partition, is
    broadcast back.
    """
    checkpoint_root(df.sparkSession)  # a reliable folder for the checkpoint below
    ordered = (
        df.orderBy(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    in_part = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (
        ordered.join(F.broadcast(starts), "_part")
        .withColumn(name, (F.col("_start") + in_part + 1).cast("int"))
        .drop("_part", "_mono", "_start")
    )
