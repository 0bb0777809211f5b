"""Timestamp arithmetic in UTC, independent of the session and system time zones."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    extract,
    floor,
    hour,
    lit,
    lpad,
    minute,
    pmod,
    replace,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_millis,
    unix_seconds,
)

from daymark.functions.columns import ColumnOrName, column

MINUTE = 60
FIVE_MINUTES = 5 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to an exact number of microseconds."""
    return duration // timedelta(microseconds=1)


def period_number(timestamp: ColumnOrName, period_seconds: Column | int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the Unix epoch."""
    return floor(unix_seconds(timestamp) / period_seconds)


def start_of_period(period_index: Column, period_seconds: Column | int) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_seconds(period_index * period_seconds)


def period_start(timestamp: ColumnOrName, period_seconds: Column | int) -> Column:
    """Truncate the timestamp to the start of its period."""
    return start_of_period(period_number(timestamp, period_seconds), period_seconds)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def shifted(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Add a duration to the timestamp, treating every day as 24 hours."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def to_local_timestamp(
    timestamp: ColumnOrName, offset_seconds: Column | int = 0
) -> Column:
    """Return the local time at the given UTC offset as a ``timestamp_ntz``, truncated to seconds."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(timestamp) + offset_seconds, epoch)


def local_epoch_micros(local_ts: ColumnOrName) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since 1970-01-01, ignoring DST and other offset changes."""
    days = unix_date(column(local_ts).cast("date")).cast("bigint")
    seconds = days * DAY + hour(local_ts) * HOUR + minute(local_ts) * MINUTE
    return seconds * MICROS_PER_SECOND + (
        extract(lit("second"), local_ts) * MICROS_PER_SECOND
    ).cast("bigint")


def format_iso_millis(timestamp: ColumnOrName) -> Column:
    """Format the timestamp as ISO 8601 in UTC with milliseconds, e.g. 2025-03-04T05:06:07.089Z."""
    iso_seconds = replace(
        to_local_timestamp(timestamp).cast("string"), lit(" "), lit("T")
    )
    millis = lpad(pmod(unix_millis(timestamp), lit(1000)).cast("string"), 3, "0")
    return concat(iso_seconds, lit("."), millis, lit("Z"))
