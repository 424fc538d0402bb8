"""Strict parsers for the fields of a raw line. Each returns null for invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    rtrim,
    split,
    try_to_timestamp,
    unix_seconds,
    when,
)

from tidewatch.functions.times import epoch_to_timestamp

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# Spark datetime format for log timestamps, and the regex that the input must also match.
LOG_TIME_FORMAT = "d/M/yyyy:H:m:s"
LOG_TIME_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}(?::[0-9]{1,2}){3}\z"


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into fields, dropping trailing empty fields."""
    return split(rtrim(line, lit(separator)), separator)


def parse_integer(text: Column, sql_type: str) -> Column:
    """Parse optionally signed ASCII digits as ``sql_type``. Return null on overflow or surrounding whitespace."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(sql_type))


def parse_log_time(text: Column) -> Column:
    """Parse a ``d/M/yyyy:H:m:s`` access log timestamp as UTC. Return null if invalid or outside 1970-2099."""
    parsed = try_to_timestamp(concat(text, lit("Z")), lit(f"{LOG_TIME_FORMAT}X"))
    return when(text.rlike(LOG_TIME_PATTERN), epoch_to_timestamp(unix_seconds(parsed)))
