"""Versions of master data over time, and rows matched with the version of their moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DETAILS = ["product_name", "category", "price"]


def product_versions(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each product, with the time from which and until which it holds.

    A row of ``products`` is the first version and has no start.  Each valid row of the feed
    starts another at its ``batch_at``; of several in one batch the highest ``seq`` counts.
    The newest version has no end.  A product has at most one version per batch, which bounds
    the window however often the feed repeats it.
    """
    newest = F.max_by(F.struct("product_name", "category", F.col("price").cast("int").alias("price")), "seq")
    changed = (changes.groupBy("product_id", F.col("batch_at").alias("valid_from"))
               .agg(newest.alias("newest")).select("product_id", "valid_from", "newest.*"))
    first = products.select("product_id", F.lit(None).cast("timestamp_ntz").alias("valid_from"), *DETAILS)
    by_start = Window.partitionBy("product_id").orderBy(F.asc_nulls_first("valid_from"))
    return first.unionByName(changed).select(
        "product_id", F.row_number().over(by_start).alias("version"), "valid_from",
        F.lead("valid_from").over(by_start).alias("valid_to"), *DETAILS)


def with_version_at(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Each order with its product as it was at ``created_date``; nulls where no version held.

    The orders of a product are matched day by day: with the versions that started on the
    day, and with the one that held when it began.  So the join needs equal keys only, a
    product with very many orders is spread over its days, and an order meets the versions
    of one day instead of all.
    """
    version = F.struct("valid_from", "version", *DETAILS)
    started = versions.groupBy("product_id", F.to_date("valid_from").alias("day")).agg(
        F.collect_list(version).alias("started"), F.max(version).alias("latest"))
    order_day = F.to_date("created_date").alias("day")
    asked = orders.select("product_id", order_day).where("product_id is not null and day is not null").distinct()
    earlier = Window.partitionBy("product_id").orderBy(F.asc_nulls_first("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = asked.join(started.where("day is not null"), ["product_id", "day"], "full").unionByName(
        started.where("day is null").select("product_id", "day", "started", "latest"))
    days = days.select("product_id", "day", "started", F.last("latest", ignorenulls=True).over(earlier).alias("before"))
    since_morning = F.array_max(F.filter("started", lambda v: v["valid_from"] <= F.col("created_date")))
    return (orders.select("order_id", "product_id", "created_date", order_day)
            .join(days.where("day is not null"), ["product_id", "day"], "left")
            .select("order_id", "product_id", F.coalesce(since_morning, "before").alias("held"))
            .select("order_id", "product_id", *[F.col("held")[c].alias(c) for c in ["version", *DETAILS]]))
