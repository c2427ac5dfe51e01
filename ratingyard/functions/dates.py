"""UTC date and time helpers that are independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_format,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_extract,
    timestamp_micros,
    timestamp_seconds,
    trunc,
    unix_micros,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
# Spark writes JSON timestamps with millisecond precision by default.
JSON_TIME_FORMAT = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# A UTC offset can push a timestamp outside the four-digit year range; such years carry a sign.
_ISO_INSTANT = (
    r"\A(\d{4}|[+-]\d{4,6})-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
# From the first second of year 1 to the last second of year 9999.
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


def parse_instant(text: Column) -> Column:
    """Parse an ISO timestamp with ``Z`` or an offset; null if invalid, such as 30 February."""
    return regexp_extract(text, _ISO_INSTANT, 0).try_cast("timestamp")


def parse_epoch_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; null if out of range, such as epoch milliseconds."""
    return when(seconds.between(*_EPOCH_SECONDS_RANGE), timestamp_seconds(seconds))


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_year(ts: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return year(utc_date(ts))


def utc_month_start(ts: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month, a cheaper grouping key than its label."""
    return trunc(utc_date(ts), "month")


def month_label(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date, "yyyy-MM")


def utc_midnight(date: str) -> Column:
    """Return the timestamp of midnight UTC on a ``yyyy-MM-dd`` date."""
    return lit(f"{date}T00:00:00Z").cast("timestamp")


def in_period(ts_col: str, start_date: str, end_date: str) -> Column:
    """Check whether a timestamp is in the half-open range ``[start_date, end_date)``."""
    return (col(ts_col) >= utc_midnight(start_date)) & (
        col(ts_col) < utc_midnight(end_date)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def shift_timestamp(ts: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp. Adding a day interval would be affected by DST."""
    return timestamp_micros(unix_micros(ts) + to_micros(duration))


def window_start_micros(ts: Column | str, window_size: timedelta) -> Column:
    """Return the start of the tumbling window containing a timestamp, in epoch microseconds."""
    return unix_micros(ts) - pmod(unix_micros(ts), lit(to_micros(window_size)))
