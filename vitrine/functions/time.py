"""Time units: epoch milliseconds, UTC hour labels and event-time text parsing.

Everything is integer arithmetic on epoch microseconds, so results never
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MILLI = 1_000
MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 86_400_000
MICROS_PER_HOUR = MILLIS_PER_HOUR * MICROS_PER_MILLI

# Accepted event-time text after ' UTC' -> 'Z' and ' ' -> 'T': date, time with
# seconds, an optional 1-9 digit fraction, then Z or a +HH:MM / -HH:MM offset.
EVENT_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column | str, n: int) -> Column:
    """Integer division rounding toward minus infinity, exact for any bigint."""
    c = _col(c)
    return F.call_function("div", c - F.pmod(c, F.lit(n)), F.lit(n))


def epoch_millis(ts: Column | str) -> Column:
    """Whole epoch milliseconds of a timestamp; sub-millisecond digits dropped."""
    return floor_div(F.unix_micros(_col(ts)), MICROS_PER_MILLI)


def utc_hour(ts: Column | str) -> Column:
    """UTC hour of day, 0 to 23, whatever the session time zone."""
    return F.pmod(floor_div(F.unix_micros(_col(ts)), MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_hour_label(ts: Column | str) -> Column:
    """UTC hour of day as two digits, '00' to '23'."""
    return F.format_string("%02d", utc_hour(ts))


def parse_event_time(text: Column | str) -> Column:
    """Event-time text to an instant, or null when it does not parse.

    Accepts ``2026-02-01 00:00:00 UTC`` and ISO instants with ``Z`` or an
    offset, with up to nine fraction digits (truncated to microseconds).
    Forms without a zone or seconds, or with lower-case ``utc``, are null.
    """
    normalized = F.regexp_replace(F.replace(_col(text), F.lit(" UTC"), F.lit("Z")), " ", "T")
    return F.when(
        normalized.rlike(EVENT_TIME_SHAPE),
        F.try_to_timestamp(normalized, F.lit(EVENT_TIME_FORMAT)),
    )
