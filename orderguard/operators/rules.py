"""The fraud screening rules, as Column expressions.

Each rule mirrors a Python truthiness test over a decoded order, so nulls need
care: a missing country is foreign (``None != 'ID'`` is true in Python) and an
empty voucher code is no voucher.  All rules are row-wise and run inside
whole-stage code generation, for batches and streams alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderguard.config import DEFAULT_RULES, FRAUD, GENUINE, RuleConfig


def _flag(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def is_night(hour: Column, cfg: RuleConfig = DEFAULT_RULES) -> Column:
    return (hour >= cfg.night_start) & (hour < cfg.night_end)


def rule_foreign_location(country: Column, cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """Country is not exactly the home country; null, 'id' or ' ID' fire."""
    return ~country.eqNullSafe(F.lit(cfg.home_country))


def rule_night_quantity(quantity: Column, hour: Column,
                        cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """Quantity above the limit at night."""
    return _flag((quantity > cfg.quantity_limit) & is_night(hour, cfg))


def night_quantity_label(quantity: Column, cfg: RuleConfig = DEFAULT_RULES) -> Column:
    return F.format_string(cfg.quantity_label, quantity)


def rule_night_amount(amount: Column, hour: Column,
                      cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """Amount above the limit at night."""
    return _flag((amount > cfg.amount_limit) & is_night(hour, cfg))


def rule_voucher_abuse(voucher_code: Column, amount: Column,
                       cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """A voucher (any non-empty code, not looked up) on a small amount."""
    has_voucher = F.coalesce(voucher_code, F.lit("")) != ""
    return _flag(has_voucher & (amount < cfg.voucher_min_amount))


def screening_rules(quantity: Column, amount: Column, voucher_code: Column,
                    country: Column, hour: Column,
                    cfg: RuleConfig = DEFAULT_RULES) -> list[tuple[Column, Column]]:
    """The four rules as ``(fired, label)`` pairs, in rule order.

    Extra rules can be appended by callers; :func:`reasons_of` keeps order.
    """
    return [
        (rule_foreign_location(country, cfg), F.lit(cfg.foreign_label)),
        (rule_night_quantity(quantity, hour, cfg), night_quantity_label(quantity, cfg)),
        (rule_night_amount(amount, hour, cfg), F.lit(cfg.amount_label)),
        (rule_voucher_abuse(voucher_code, amount, cfg), F.lit(cfg.voucher_label)),
    ]


def reasons_of(rules: list[tuple[Column, Column]]) -> Column:
    """Labels of every fired rule, in order; an empty array when none fired."""
    return F.array_compact(F.array(*[F.when(fired, label) for fired, label in rules]))


def status_of(reasons: Column) -> Column:
    return F.when(F.size(reasons) > 0, F.lit(FRAUD)).otherwise(F.lit(GENUINE))


def score_orders(orders: DataFrame, cfg: RuleConfig = DEFAULT_RULES,
                 hour: Column | None = None) -> DataFrame:
    """Add ``reasons`` (array), ``reasons_text`` and ``status`` to decoded orders.

    The hour is that of ``created_date`` as written (a ``timestamp_ntz`` wall
    clock); pass ``hour`` to score rows whose clock lives elsewhere.
    """
    h = F.hour(F.col("created_date")) if hour is None else hour
    rules = screening_rules(F.col("quantity"), F.col("amount"), F.col("voucher_code"),
                            F.col("country"), h, cfg)
    return (
        orders.withColumn("reasons", reasons_of(rules))
        .withColumn("reasons_text", F.array_join(F.col("reasons"), ", "))
        .withColumn("status", status_of(F.col("reasons")))
    )


def prescreen(quantity: Column, amount: Column, country: Column,
              cfg: RuleConfig = DEFAULT_RULES) -> Column:
    """The sender's flag: large quantity, large amount or foreign; hour and
    vouchers play no part."""
    suspicious = (
        _flag(quantity > cfg.quantity_limit)
        | _flag(amount > cfg.amount_limit)
        | rule_foreign_location(country, cfg)
    )
    return F.when(suspicious, F.lit("FLAGGED")).otherwise(F.lit("SENT"))
