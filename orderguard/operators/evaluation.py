"""How good a score is, and what changed between two tables.  Both exact, and without a global window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderguard.session import checkpoint_root


def running_total(rows: DataFrame, order_by: str, value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over all rows that come before a row in the order of ``order_by``.

    ``order_by`` must be unique.  Rows are range-partitioned by a distributed sort; each
    partition adds up its own rows, and one row per partition carries the sums across.
    """
    checkpoint_root(rows.sparkSession)
    ordered = rows.orderBy(order_by).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("_part").agg(F.sum(value).alias("_sum"))
    starts = parts.select("_part", F.coalesce(F.sum("_sum").over(before(Window.orderBy("_part"))), F.lit(0)).alias("_start"))
    inside = F.coalesce(F.sum(value).over(before(Window.partitionBy("_part").orderBy(order_by))), F.lit(0))
    return ordered.withColumn("_inside", inside).join(F.broadcast(starts), "_part").withColumn(name, F.col("_start") + F.col("_inside")).drop("_part", "_start", "_inside")


def detection_quality(scored: DataFrame) -> DataFrame:
    """One row: orders, frauds, precision, recall and auc of ``score`` and ``flagged`` against ``is_fraud``.

    ``auc`` is the share of (fraud, genuine) pairs in which the fraud scores higher; ties
    count half.  Rows are first counted per score, so that the pairs are never built.
    Shares of nothing are null.
    """
    per_score = scored.groupBy("score").agg(
        F.count_if("is_fraud").alias("frauds"), F.count_if(~F.col("is_fraud")).alias("genuine"),
        F.count_if(F.col("flagged")).alias("flagged"), F.count_if(F.col("flagged") & F.col("is_fraud")).alias("caught"))
    ranked = running_total(per_score, "score", "genuine", "genuine_below")
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    totals = ranked.agg(
        F.coalesce(F.sum(F.col("frauds") + F.col("genuine")), F.lit(0)).alias("orders"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("frauds", "genuine", "flagged", "caught")],
        F.sum((wide("frauds") * (2 * wide("genuine_below") + wide("genuine"))).cast("double")).alias("half_pairs"))
    return totals.select(
        "orders", "frauds", F.try_divide("caught", "flagged").alias("precision"), F.try_divide("caught", "frauds").alias("recall"),
        F.try_divide("half_pairs", 2.0 * F.col("frauds") * F.col("genuine")).alias("auc"))


def count_changes(before: DataFrame, after: DataFrame) -> int:
    """How many rows only one of two tables has; repeated rows are matched one for one.

    Rows are the same if all columns are equal, nulls included.  Their order doesn't matter.
    """
    signed = before.withColumn("_n", F.lit(1)).unionByName(after.withColumn("_n", F.lit(-1)))
    left = signed.groupBy(*[F.col(f"`{c}`") for c in before.columns]).agg(F.abs(F.sum("_n")).alias("_n"))
    return left.agg(F.coalesce(F.sum("_n"), F.lit(0))).first()[0]
