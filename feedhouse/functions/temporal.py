"""Helpers for wall-clock timestamps.

All timestamps are stored as ``timestamp_ntz`` in the feeds' local time. Spark's ``date_trunc`` and
``date_format`` convert them through the session time zone, which shifts values that fall in a
daylight saving gap. The expressions here are independent of the session time zone.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    convert_timezone,
    hour,
    lit,
    regexp_extract,
    rpad,
    timestamp_micros,
    unix_date,
    when,
)

# The feeds' local time has a fixed UTC offset, with no daylight saving.
UTC_OFFSET = timedelta(hours=3)

_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = timedelta(microseconds=1)

# ISO 8601 with at least minute precision. Group 1 is the date and time; group 2 is the UTC offset.
ISO_TIME = (
    r"\A(\d{4}-\d\d-\d\d[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)"
    r"(Z|[+-](?:0\d|1[0-4]):[0-5]\d)?\z"
)


def local_now() -> datetime:
    """Return the feeds' current local time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None) + UTC_OFFSET


def timestamp_ntz_lit(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``lit`` alone would apply the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def text_to_wall_clock(text: Column) -> Column:
    """Parse an ISO timestamp, ignoring any offset. Null if invalid or coarser than a minute."""
    # The cast alone would also accept a bare year, year-month or date, and surrounding whitespace.
    return when(text.rlike(ISO_TIME), text.try_cast("timestamp_ntz"))


def zoned_text_to_local(text: Column) -> Column:
    """Parse an ISO timestamp to local time, assuming UTC if it has no offset. Null if invalid."""
    naive_ts = regexp_extract(text, ISO_TIME, 1).try_cast("timestamp_ntz")
    zone = regexp_extract(text, ISO_TIME, 2)
    utc = lit("UTC")
    return (
        convert_timezone(when(zone != "", zone).otherwise(utc), utc, naive_ts)
        + UTC_OFFSET
    )


def to_epoch_hour(column: str) -> Column:
    """Return whole hours since 1970-01-01 00:00, without time zone conversion."""
    return unix_date(col(column).cast("date")).cast("long") * 24 + hour(column)


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert a ``to_epoch_hour`` value to the timestamp at the start of that hour."""
    return timestamp_ntz_lit(_EPOCH) + lit(timedelta(hours=1)) * epoch_hour


def as_event_time(column: str) -> Column:
    """Reinterpret a ``timestamp_ntz`` as UTC, since watermarks need time-zone-aware timestamps."""
    since_epoch = col(column) - timestamp_ntz_lit(_EPOCH)
    return timestamp_micros(call_function("div", since_epoch, lit(_MICROSECOND)))


def format_timestamp(column: str) -> Column:
    """Format as ``YYYY-MM-DD HH:MM:SS``, adding six decimal places only for fractional seconds."""
    text = col(column).cast("string")
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)
