"""Pricing order lines the way the order sender does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderguard.operators.references import no_voucher


def price_orders(lines: DataFrame) -> DataFrame:
    """``base_price * quantity``, with a flat 10% off when a voucher is present.

    The discount truncates toward zero (``x * 9 div 10``); the voucher's own
    type and value play no part.  The discount is taken in decimal
    arithmetic, as nine times the largest 32-bit price and quantity leaves 64 bits.
    """
    gross = F.col("base_price").cast("bigint") * F.col("quantity").cast("bigint")
    discounted = F.expr("(cast(base_price as decimal(10,0)) * cast(quantity as decimal(10,0)) * 9) div 10")
    return lines.withColumn(
        "priced_amount",
        F.when(no_voucher(F.col("voucher_code")), gross).otherwise(discounted).cast("bigint"),
    )
