"""A learned fraud score, trained on reviewed orders with Spark ML.

The rules give a yes/no verdict; manual review then corrects some statuses.
A forest of decision trees learns a probability of fraud from the reviewed orders'
own values.  It sees neither the rules' outcomes nor their limits, so it can find
other ones.  Training and scoring are distributed Spark ML jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderguard.config import FRAUD, GENUINE

FEATURES = ["amount_value", "quantity_value", "hour", "country_rank", "has_voucher"]
#: Countries are told apart up to this rank by number of orders; rarer ones count as one.
RANKED_COUNTRIES = 100


@dataclass(frozen=True)
class FraudModel:
    """The trained forest, and the countries of its training orders, most frequent first."""

    forest: RandomForestClassificationModel
    countries: list[str]


def order_features(orders: DataFrame, countries: list[str]) -> DataFrame:
    """Numeric features of orders with quantity, amount, voucher_code, country
    and a wall-clock ``created_date``; a missing country counts as one of its own."""
    place = F.array_position(F.lit(countries), F.coalesce("country", F.lit("")))
    return orders.withColumns({
        "amount_value": F.col("amount").cast("double"),
        "quantity_value": F.col("quantity").cast("double"),
        "hour": F.hour("created_date").cast("double"),
        "country_rank": F.when(place > 0, place).otherwise(RANKED_COUNTRIES + 1).cast("double"),
        "has_voucher": (F.coalesce("voucher_code", F.lit("")) != "").cast("double"),
    })


def reviewed_orders(orders: DataFrame) -> DataFrame:
    """Stored orders usable for training: a final status and complete inputs."""
    return orders.where(
        F.col("status").isin(FRAUD, GENUINE)
        & F.col("quantity").isNotNull() & F.col("amount").isNotNull()
        & F.col("created_date").isNotNull()
    ).withColumn("label", (F.col("status") == F.lit(FRAUD)).cast("double"))


def train_fraud_model(reviewed: DataFrame, trees: int = 20, depth: int = 8) -> FraudModel:
    """Fit a forest on reviewed orders (see :func:`reviewed_orders`)."""
    common = (reviewed.groupBy(F.coalesce("country", F.lit("")).alias("country")).count()
              .orderBy(F.desc("count"), "country").limit(RANKED_COUNTRIES).collect())
    countries = [r.country for r in common]
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(order_features(reviewed, countries))
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, maxDepth=depth, maxBins=256,
                                    featureSubsetStrategy="all", subsamplingRate=0.7, seed=1)
    return FraudModel(forest.fit(rows.select("features", "label")), countries)


def score_with_model(model: FraudModel, orders: DataFrame) -> DataFrame:
    """Add ``fraud_score`` (probability of fraud) and ``predicted_status``."""
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep").transform(order_features(orders, model.countries))
    p = vector_to_array(F.col("probability"))[1]
    scored = model.forest.transform(rows).withColumn("fraud_score", p).drop("features", "rawPrediction", "probability", "prediction", *FEATURES)
    return scored.withColumn("predicted_status", F.when(F.col("fraud_score") >= 0.5, F.lit(FRAUD)).otherwise(F.lit(GENUINE)))
