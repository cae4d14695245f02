"""Rule thresholds, labels and table limits in one place."""

from __future__ import annotations

from dataclasses import dataclass

FRAUD = "frauds"  # the stored status of a fraudulent order (plural, as stored)
GENUINE = "genuine"


@dataclass(frozen=True)
class RuleConfig:
    """Thresholds of the four screening rules.

    Night is ``night_start <= hour < night_end`` on the order's own wall clock;
    every threshold is strict.
    """

    home_country: str = "ID"
    night_start: int = 0
    night_end: int = 4
    quantity_limit: int = 100
    amount_limit: int = 100_000_000
    voucher_min_amount: int = 5_000_000
    # Labels of the rules, in rule order; the quantity label embeds the quantity.
    foreign_label: str = "Foreign Location"
    quantity_label: str = "High Qty (%d) at Night"
    amount_label: str = "High Amount at Night"
    voucher_label: str = "Voucher Abuse"


DEFAULT_RULES = RuleConfig()

# Alert document constants: the embed colour (a red) and its title prefix.
ALERT_COLOR = 15548997
ALERT_TITLE_PREFIX = "FRAUD DETECTED: "

# Column length limits of the operational tables (characters).
ID_MAX = 50
NAME_MAX = 100
CODE_MAX = 50
CATEGORY_MAX = 50
COUNTRY_MAX = 50
SHORT_MAX = 20  # discount_type and status

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1
