"""Column expressions for arrival slots, hour labels and creation times.

A record has an arrival time and an event time. Its *slot* is the 15-minute partition it
arrived in, which also determines its *source hour* and *source day*. Its *creation time* is
the event time the optimizer wrote to ``createdat``; it may be missing, or days before the slot.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SLOT_COLUMNS = ("year", "month", "day", "hour", "minute")
QUARTERS = ("00", "15", "30", "45")

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)\z"
)


def _day_label() -> Column:
    return F.concat_ws("-", "year", "month", "day")


def date_literal(day: date) -> Column:
    """Create a date literal that is independent of the Python and JVM time zones."""
    return F.lit(day.isoformat()).cast("date")


def source_day() -> Column:
    """Return the date of the row's slot."""
    return _day_label().try_cast("date")


def source_hour() -> Column:
    """Format the hour of the row's slot as ``yyyy-MM-dd HH``."""
    return F.concat_ws(" ", _day_label(), "hour")


def slot() -> Column:
    """Format the row's slot as ``yyyy-MM-dd HH:mm``."""
    return F.concat_ws(":", source_hour(), "minute")


def label_to_date(label: Column | str) -> Column:
    """Extract the date from a slot or source-hour label."""
    return F.substring(label, 1, 10).try_cast("date")


def slot_start(label: Column | str) -> Column:
    """Return the UTC start timestamp of a slot."""
    return F.concat(label, F.lit(":00Z")).try_cast("timestamp")


def hour_start(label: Column | str) -> Column:
    """Return the UTC start timestamp of a source hour."""
    return slot_start(F.concat(label, F.lit(":00")))


def creation_time() -> Column:
    """Parse ``createdat``; null unless it is a valid ISO 8601 timestamp with a time zone."""
    return F.regexp_extract("createdat", _ISO_TIMESTAMP_PATTERN, 0).try_cast(
        "timestamp"
    )


def creation_hour_label() -> Column:
    """Extract the hour label from ``createdat`` without parsing or time zone conversion."""
    return F.replace(F.substring("createdat", 1, 13), F.lit("T"), F.lit(" "))


def period_number(timestamp: Column | str, minutes: int) -> Column:
    """Return the epoch-based index of the ``minutes``-long window containing the timestamp."""
    micros = F.unix_micros(timestamp)
    window_micros = F.lit(minutes * MICROS_PER_MINUTE)
    return F.call_function("div", micros - F.pmod(micros, window_micros), window_micros)
