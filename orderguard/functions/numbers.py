"""Reading integers out of order messages and feeds, and rounded rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderguard.config import INT32_MAX, INT32_MIN

_SIGNED_INTEGER = r"^[+-]?[0-9]+\z"


def parse_amount(text: Column) -> Column:
    """Amount text to bigint: drop every ``Rp.`` and every comma, read an integer.

    ``'Rp.1,500,000'`` gives 1500000.  Text that is not then an optionally
    signed decimal integer (``'1500.0'``, ``'Rp 5'``, ``'Rp.1.500.000'``) or that
    leaves the 64-bit range gives null.
    """
    stripped = F.replace(F.replace(text, F.lit("Rp."), F.lit("")), F.lit(","), F.lit(""))
    return F.when(stripped.rlike(_SIGNED_INTEGER), stripped.try_cast("bigint"))


def in_int32(value: Column) -> Column:
    """True when a whole number fits a signed 32-bit column."""
    return value.between(F.lit(INT32_MIN), F.lit(INT32_MAX))


def clean_integer(value: Column) -> Column:
    """Warehouse cleaning of a numeric column: junk and null become 0.

    A value that reads as a decimal number keeps its integer part, truncated
    toward zero (``'12.7'`` -> 12, ``'-12.7'`` -> -12).  Going through a wide
    decimal first matters: a direct cast of ``'12.7'`` to bigint is null.  The
    fraction is cut off as text, since a decimal would round a long one up.
    """
    whole = F.regexp_replace(value.cast("string"), r"^(\s*[+-]?[0-9]+)\.[0-9]*\s*\z", "$1")
    as_decimal = whole.try_cast("decimal(38,18)")
    return F.coalesce(as_decimal.try_cast("bigint"), F.lit(0).cast("bigint"))


def _quotient(a: Column, b: Column) -> Column:
    """Exact ``floor(a / b)`` for non-negative whole decimals."""
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def percentage(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` rounded half away from zero to 2 places.

    Null when ``whole`` is 0 or null.  The rounding is done on exact integers
    (hundredths of a percent), so a tie such as 27.155 always rounds up,
    whatever the floating-point value of the quotient would have been.
    """
    p = part.cast("decimal(38,0)")
    w = whole.cast("decimal(38,0)")
    hundredths = _quotient(F.abs(p) * 20000 + F.abs(w), F.abs(w) * 2)
    signed = hundredths.cast("double") * F.signum(p) * F.signum(w)
    return F.when(w != 0, signed / F.lit(100.0))


def conditional_sum(cond: Column, value: Column) -> Column:
    """Sum of ``value`` over matching rows, other rows adding 0.

    0 when no row matches, null when the group has no rows (a global
    aggregate over nothing).
    """
    return F.sum(F.when(cond, value).otherwise(F.lit(0)))


def conditional_count(cond: Column, ident: Column | None = None) -> Column:
    """Number of matching rows (non-null ``ident`` values when one is given)."""
    if ident is None:
        return F.count(F.when(cond, F.lit(1)))
    return F.count(F.when(cond, ident))
