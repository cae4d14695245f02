"""Order clocks: the wall clock written in a message, and UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An order time as written: a date, optionally 'T' or a space and a time,
# optionally an offset after the time.  Groups: year, month, day, hour, minute,
# second, offset sign, offset hour, offset minute.
ORDER_TIME_PATTERN = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:([+-])([0-9]{2}):([0-9]{2}))?)?\z"
)

# Feed creation times, as master-data batches write them.
FEED_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# ISO text accepted when normalising timestamps to UTC: a date, optionally a
# time (seconds and fraction optional) and a zone (Z or an offset).
ISO_TIMESTAMP_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,9})?)?))?"
    r"(Z|[+-][0-9]{2}:?[0-9]{2}|[+-][0-9]{2})?\z"
)


def wall_clock(text: Column) -> Column:
    """``timestamp_ntz`` of an order time as written; any offset is ignored.

    A bare date is midnight.  Text of another shape, impossible calendar
    values or an offset outside +-23:59 give null.  One pattern match checks
    the shape; the date and time are then read with a single cast.
    """
    shaped = text.rlike(ORDER_TIME_PATTERN)
    has_offset = F.length(text) == 25
    offset_ok = (~has_offset) | (
        (F.substring(text, 21, 2).try_cast("int") <= 23)
        & (F.substring(text, 24, 2).try_cast("int") <= 59)
    )
    clock = F.when(F.length(text) == 10, F.concat(text, F.lit(" 00:00:00"))).otherwise(
        F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8)))
    return F.when(shaped & offset_ok, clock.try_cast("timestamp_ntz"))


def order_hour(text: Column) -> Column:
    """Hour of an order time as written ('...T02:00:00+07:00' gives 2)."""
    return F.hour(wall_clock(text))


def feed_time(text: Column) -> Column:
    """A feed's 'YYYY-MM-DD HH:MM:SS' creation time as ``timestamp_ntz``.

    Null for null text; for any other shape or an impossible time, null as
    well (:func:`is_feed_time` tells the two apart).
    """
    return F.when(text.rlike(FEED_TIME_PATTERN), wall_clock(text))


def is_feed_time(text: Column) -> Column:
    """True when the text is a real 'YYYY-MM-DD HH:MM:SS' time."""
    return F.coalesce(feed_time(text).isNotNull(), F.lit(False))


def to_utc_instant(text: Column) -> Column:
    """ISO text to a UTC ``timestamp``: naive text is UTC, offsets are applied.

    A bare date is 00:00 UTC; empty, malformed or impossible text is null.  The
    zone is made explicit before the cast, so the result does not depend on
    the session time zone.
    """
    trimmed = F.trim(text)
    date_part = F.regexp_extract(trimmed, ISO_TIMESTAMP_PATTERN, 1)
    time_part = F.regexp_extract(trimmed, ISO_TIMESTAMP_PATTERN, 2)
    zone_part = F.regexp_extract(trimmed, ISO_TIMESTAMP_PATTERN, 3)
    time_full = (
        F.when(time_part == "", F.lit("00:00:00"))
        .when(F.length(time_part) == 5, F.concat(time_part, F.lit(":00")))
        .otherwise(time_part)
    )
    zone_full = (
        F.when(zone_part == "", F.lit("Z"))
        .when(zone_part.rlike(r"^[+-][0-9]{4}$"),
              F.concat(F.substring(zone_part, 1, 3), F.lit(":"), F.substring(zone_part, 4, 2)))
        .when(zone_part.rlike(r"^[+-][0-9]{2}$"), F.concat(zone_part, F.lit(":00")))
        .otherwise(zone_part)
    )
    canonical = F.concat(date_part, F.lit("T"), time_full, zone_full)
    return F.when(trimmed.rlike(ISO_TIMESTAMP_PATTERN), canonical.try_cast("timestamp"))


def day_bounds(day: str) -> tuple[Column, Column]:
    """``[day 00:00, day+1 00:00)`` as wall-clock bounds."""
    start = F.lit(day).cast("date")
    return (start.cast("timestamp_ntz"), F.date_add(start, 1).cast("timestamp_ntz"))
