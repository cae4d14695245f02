"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderguard.session import checkpoint_root

#: Most rows of (id, label) that are sent to every executor; larger tables are joined by a shuffle.
SMALL_TABLE_ROWS = 1_000_000


def prepare(spark: SparkSession) -> None:
    """Make sure that the session has a checkpoint folder."""
    checkpoint_root(spark)


def sized(table: DataFrame) -> DataFrame:
    """Hint a broadcast for a stored table of at most ``SMALL_TABLE_ROWS`` rows.

    ``table`` should be narrow and already checkpointed, so that counting is cheap.
    """
    return F.broadcast(table) if table.count() <= SMALL_TABLE_ROWS else table


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body's lambdas use it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))
