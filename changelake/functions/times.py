"""Arithmetic on UTC ``TIMESTAMP_NTZ`` values that is independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and give
incorrect results around daylight saving transitions, so the jobs use these helpers instead. String
arguments are column names or SQL expressions.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, timestamp_add, when

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Inclusive bounds of the supported timestamp range (years 1 to 9999), in epoch microseconds.
_MIN_EPOCH_MICROS = -62_135_596_800_000_000
_MAX_EPOCH_MICROS = 253_402_300_799_999_999


def to_naive_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a UTC ``TIMESTAMP_NTZ`` literal."""
    return expr(f"TIMESTAMP_NTZ '{to_naive_utc(dt).isoformat()}'")


def to_utc_ntz(timestamp: str) -> Column:
    """Convert a time-zone-aware timestamp to a UTC ``TIMESTAMP_NTZ``."""
    return expr(f"timestampadd(MICROSECOND, unix_micros({timestamp}), {EPOCH})")


def current_utc_timestamp() -> Column:
    """Return the current UTC time. Streams checkpoint it per micro-batch, so a retried batch gets the same value."""
    return to_utc_ntz("current_timestamp()")


def elapsed(unit: str, start: str, end: str) -> Column:
    """Return the time from ``start`` to ``end`` in whole units (MICROSECOND, MINUTE, HOUR and so on)."""
    return expr(f"({end} - {start}) DIV INTERVAL 1 {unit}")


def to_epoch_micros(timestamp: str) -> Column:
    return elapsed("MICROSECOND", EPOCH, timestamp)


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp, or null if outside the years 1 to 9999."""
    return when(
        micros.between(_MIN_EPOCH_MICROS, _MAX_EPOCH_MICROS),
        timestamp_add("MICROSECOND", micros, expr(EPOCH)),
    )


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return elapsed("MICROSECOND", start, end) / 1e6


def hour_start(date: str, hour: str) -> Column:
    """Return the timestamp at the start of ``hour`` (0 to 23) on ``date``."""
    return expr(f"timestampadd(HOUR, {hour}, CAST({date} AS timestamp_ntz))")


def format_iso_timestamp(timestamp: str) -> Column:
    """Format a timestamp as ISO-8601 with a +00:00 offset, omitting fractional seconds when they are zero."""
    return expr(f"concat(replace(CAST({timestamp} AS string), ' ', 'T'), '+00:00')")


def hourly_partition_columns(timestamp: str) -> dict[str, Column]:
    """Return the zero-padded year, month, day and hour partition columns for ``timestamp``."""
    widths = {"year": 4, "month": 2, "day": 2, "hour": 2}
    return {
        part: expr(f"lpad(CAST({part}({timestamp}) AS string), {width}, '0')")
        for part, width in widths.items()
    }
