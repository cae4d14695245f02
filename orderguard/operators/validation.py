"""Tests of built models: each gives the rows that fail it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderguard.config import FRAUD, GENUINE


def null_values(model: DataFrame, column: str) -> DataFrame:
    return model.where(F.col(column).isNull())


def repeated_values(model: DataFrame, column: str) -> DataFrame:
    """Rows whose value occurs in another row too; nulls do not count."""
    repeated = model.where(F.col(column).isNotNull()).groupBy(column).agg(F.count("*").alias("n")).where("n > 1").select(column)
    return model.join(repeated, column, "left_semi").select(model.columns)


def missing_references(model: DataFrame, column: str, target: DataFrame) -> DataFrame:
    """Rows whose value the column of the same name in ``target`` lacks; nulls refer to nothing and pass."""
    return model.where(F.col(column).isNotNull()).join(target.select(column), column, "left_anti").select(model.columns)


def other_values(model: DataFrame, column: str, accepted: list[str]) -> DataFrame:
    """Rows with a value outside ``accepted``; nulls pass."""
    return model.where(F.col(column).isNotNull() & ~F.col(column).isin(accepted))


def different_totals(model: DataFrame, column: str, total: DataFrame, total_column: str) -> DataFrame:
    """One row (model_total, expected_total) if the column does not add up to the one value of ``total``."""
    sum_of = lambda df, name, alias: df.agg(F.coalesce(F.sum(name), F.lit(0)).alias(alias))
    both = sum_of(model, column, "model_total").withColumn("k", F.lit(1)).join(sum_of(total, total_column, "expected_total").withColumn("k", F.lit(1)), "k")
    return both.drop("k").where("model_total <> expected_total")


def model_tests(models: dict[str, DataFrame]) -> dict[tuple[str, str, str], DataFrame]:
    """The failing rows of every test, by (model, column, test).

    ``models`` holds the dimensions, the fact and the marts by name.  The first column of a
    dimension or fact is its key.
    """
    tests = {}
    for name in ("dim_users", "dim_products", "fact_orders"):
        for column in models[name].columns:
            tests[name, column, "not_null"] = null_values(models[name], column)
        key = models[name].columns[0]
        tests[name, key, "unique"] = repeated_values(models[name], key)
    fact = models["fact_orders"]
    tests["fact_orders", "user_id", "relationships"] = missing_references(fact, "user_id", models["dim_users"])
    tests["fact_orders", "product_id", "relationships"] = missing_references(fact, "product_id", models["dim_products"])
    tests["fact_orders", "status", "accepted_values"] = other_values(fact, "status", [FRAUD, GENUINE])
    for name, column in (("mart_fraud_by_product", "total_fraud_cases"), ("mart_fraud_analysis", "total_fraud_attempts")):
        tests[name, column, "same_total"] = different_totals(models[name], column, models["mart_total_saved_grand"], "total_fraud_cases")
    return tests
