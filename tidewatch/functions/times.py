"""Event-time arithmetic. Durations are in seconds, and calendar units use UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    window,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Last second of the supported event-time range, 1970 through 2099.
MAX_EPOCH_SECONDS = 4_102_444_799


def epoch_to_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, or null if outside the supported event-time range."""
    return timestamp_seconds(when(seconds.between(0, MAX_EPOCH_SECONDS), seconds))


def add_seconds(ts: Column | str, seconds: int) -> Column:
    """Add ``seconds`` to the timestamp ``ts``."""
    return timestamp_micros(unix_micros(ts) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, truncating both timestamps to whole seconds first."""
    return unix_seconds(end) - unix_seconds(start)


def time_bucket_index(ts: Column | str, width: int) -> Column:
    """Return the index of the ``width``-second bucket containing ``ts``, counted from the epoch."""
    return floor(unix_seconds(ts) / width)


def time_bucket_start(ts: Column | str, width: int) -> Column:
    """Return the start timestamp of the ``width``-second bucket containing ``ts``."""
    return timestamp_seconds(time_bucket_index(ts, width) * width)


def lookback_windows(ts: Column | str, width: int, lookback: int) -> Column:
    """Return sliding windows that each cover a ``width``-second bucket and the preceding ``lookback`` seconds."""
    return window(
        ts,
        f"{lookback + width} seconds",
        f"{width} seconds",
        f"{-lookback % width} seconds",
    )


def to_utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(ts, DAY).cast("int"))


def format_utc_timestamp(ts: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    return format_string(
        "%s %02d:%02d:%02d",
        to_utc_date(ts).cast("string"),
        pmod(time_bucket_index(ts, HOUR), lit(24)),
        pmod(time_bucket_index(ts, MINUTE), lit(60)),
        pmod(unix_seconds(ts), lit(60)),
    )
