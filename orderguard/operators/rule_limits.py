"""Trying other limits for the screening rules on reviewed orders."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderguard.config import FRAUD, RuleConfig
from orderguard.operators.rules import screening_rules

#: The limits to try, in the order of the result's columns.
LIMITS = {
    "night_end": [1, 2, 3, 4, 5, 6, 7, 8],
    "quantity_limit": [50, 100, 120, 140],
    "amount_limit": [50_000_000, 100_000_000, 150_000_000, 200_000_000],
    "voucher_limit": [1_000_000, 2_000_000, 5_000_000, 10_000_000],
}


def _coarse(value: Column, bounds: list[int]) -> Column:
    """The smallest value that exceeds the same ``bounds``; the lowest bound if it exceeds none."""
    return F.greatest(F.lit(min(bounds)), *[F.when(value > b, b + 1) for b in bounds])


def try_limits(reviewed: DataFrame, limits: dict[str, list[int]] = LIMITS) -> DataFrame:
    """What the rules catch, miss and wrongly flag with every combination of limits.

    Orders that no limit can tell apart are counted together first.  That leaves a few
    thousand rows however many orders there are, and only those meet the combinations.
    ``best`` marks the combinations with the fewest wrong verdicts.
    """
    spark = reviewed.sparkSession
    amount_bounds = limits["amount_limit"] + [v - 1 for v in limits["voucher_limit"]]
    kinds = reviewed.groupBy(
        (F.col("status") == FRAUD).alias("fraud"), F.when(F.col("country") == RuleConfig.home_country, F.col("country")).alias("country"),
        F.when(F.col("voucher_code") != "", "used").alias("voucher_code"),
        F.least(F.hour("created_date"), F.lit(max(limits["night_end"]))).alias("hour"),
        _coarse(F.col("quantity"), limits["quantity_limit"]).alias("quantity"), _coarse(F.col("amount"), amount_bounds).alias("coarse_amount"),
    ).agg(F.count("*").alias("orders"), F.sum(F.col("amount").cast("bigint")).alias("value"))
    tried = kinds
    for name, values in limits.items():
        tried = tried.select("*", F.explode(F.array(*[F.lit(v) for v in values])).alias(name))
    cfg = RuleConfig(night_end=F.col("night_end"), quantity_limit=F.col("quantity_limit"),
                     amount_limit=F.col("amount_limit"), voucher_min_amount=F.col("voucher_limit"))
    fired = [rule for rule, _ in screening_rules(
        F.col("quantity"), F.col("coarse_amount"), F.col("voucher_code"), F.col("country"), F.col("hour"), cfg)]
    flagged, fraud = F.greatest(*fired), F.col("fraud")
    added = {"caught": (flagged & fraud, "orders"), "missed": (~flagged & fraud, "orders"),
             "false_alarms": (flagged & ~fraud, "orders"), "saved_amount": (flagged & fraud, "value")}
    totals = tried.groupBy(*limits).agg(*[F.sum(F.when(cond, F.col(of))).alias(name) for name, (cond, of) in added.items()])
    every = spark.createDataFrame(list(product(*limits.values())), "night_end int, quantity_limit int, amount_limit bigint, voucher_limit bigint")
    wrong = F.col("missed") + F.col("false_alarms")
    fewest = F.min(wrong).over(Window.partitionBy(F.lit(0)))  # one row per combination, whatever the number of orders
    return every.join(totals, list(limits), "left").na.fill(0, list(added)).withColumn("best", wrong == fewest)
