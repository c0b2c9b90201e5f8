"""Time columns: epoch milliseconds, UTC instants, text and calendar fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_MS = 60_000
DAY_MS = 86_400_000
TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_end_ms(ts_ms, window_ms: int) -> Column:
    """End of the tumbling window ``[k*w, (k+1)*w)`` that holds ``ts_ms`` (exact long arithmetic)."""
    ts = col_(ts_ms)
    return ts - F.pmod(ts, F.lit(window_ms)) + F.lit(window_ms)


def floor_to_ms(ts_ms, unit_ms: int) -> Column:
    ts = col_(ts_ms)
    return ts - F.pmod(ts, F.lit(unit_ms))


def ms_to_timestamp(ts_ms) -> Column:
    """Epoch milliseconds to a UTC ``TIMESTAMP`` with millisecond precision."""
    return F.timestamp_millis(col_(ts_ms))


def ms_to_text(ts_ms) -> Column:
    """Epoch milliseconds to ``yyyy-MM-dd HH:mm:ss`` text in UTC; the fraction is dropped."""
    return F.date_format(ms_to_timestamp(ts_ms), TEXT_FORMAT)


def timestamp_to_ms(ts) -> Column:
    """A ``TIMESTAMP`` to epoch milliseconds, truncating the microseconds."""
    return F.unix_millis(col_(ts))


def iso_to_ms(text) -> Column:
    """ISO-8601 UTC text (``...Z``, with or without a fraction) to epoch ms, truncated.

    Unreadable text gives NULL instead of an error.
    """
    return F.unix_millis(F.try_to_timestamp(col_(text)))


def seconds_to_ms(seconds) -> Column:
    """Fractional epoch seconds (number or text) to ms, truncated toward zero."""
    return (col_(seconds).try_cast("decimal(38,9)") * 1000).cast("bigint")


def calendar_columns(ts_ms) -> dict[str, Column]:
    """Day of week (Monday 0), hour of day and minute of hour of epoch ms in UTC."""
    ts = ms_to_timestamp(ts_ms)
    return {
        "day_of_week": F.weekday(ts).cast("int"),
        "hour_of_day": F.hour(ts).cast("int"),
        "minute_of_hour": F.minute(ts).cast("int"),
    }


def utc_midnight_floor(as_of_ms: int) -> int:
    return as_of_ms - as_of_ms % DAY_MS
