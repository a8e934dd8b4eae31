"""Column expressions for timestamps, times of day and durations.

Timestamps are timezone-naive (``TIMESTAMP_NTZ``), and no expression depends on the session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    hour,
    lit,
    substring,
    substring_index,
    timestamp_add,
    to_date,
    try_to_timestamp,
    unix_micros,
    when,
    year,
)

from scripdesk.functions.columns import ColumnOrName, as_column
from scripdesk.functions.text import is_full_match

DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
DURATION_PATTERN = r"[0-9]{1,4}:[0-5][0-9]:[0-5][0-9]"

EPOCH = datetime(1970, 1, 1)


def timestamp_literal(moment: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal from a datetime's wall-clock time."""
    return expr(f"TIMESTAMP_NTZ '{moment.replace(tzinfo=None).isoformat()}'")


def parse_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null if it is invalid."""
    return when(is_full_match(text, DATE_PATTERN), as_column(text).try_cast("date"))


def parse_timestamp(text: ColumnOrName, other_formats: Sequence[str] = ()) -> Column:
    """Parse a timestamp in ``yyyy-MM-dd HH:mm:ss`` format (space or ``T`` separator) or one of ``other_formats``.

    The format is validated first because a plain cast would parse ``1234`` as a year.
    """
    iso_ts = when(
        is_full_match(text, f"{DATE_PATTERN}[ T]{TIME_PATTERN}"),
        as_column(text).try_cast("timestamp_ntz"),
    )
    fallbacks = [_parse_format(text, pattern) for pattern in other_formats]
    return coalesce(iso_ts, *fallbacks) if fallbacks else iso_ts


def duration_seconds(text: ColumnOrName) -> Column:
    """Convert an ``H:MM:SS`` duration to seconds. Hours may exceed 24."""
    return when(is_full_match(text, DURATION_PATTERN), _parse_seconds(text, "bigint"))


def time_of_day(text: ColumnOrName) -> Column:
    """Convert an ``HH:mm:ss`` time to seconds since midnight."""
    return when(is_full_match(text, TIME_PATTERN), _parse_seconds(text, "int"))


def hour_start(moment: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add("HOUR", hour(moment), to_date(moment).cast("timestamp_ntz"))


def epoch_seconds(moment: ColumnOrName) -> Column:
    """Return seconds since the Unix epoch, ignoring daylight saving time."""
    return (as_column(moment) - timestamp_literal(EPOCH)).cast("bigint")


def _parse_format(text: ColumnOrName, pattern: str) -> Column:
    """Parse text as UTC, since the session time zone would shift times that fall in a daylight saving gap."""
    utc_ts = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    naive_ts = timestamp_literal(EPOCH) + unix_micros(utc_ts) * expr(
        "INTERVAL 1 MICROSECOND"
    )
    return when(year(naive_ts).between(1, 9999), naive_ts)


def _parse_seconds(text: ColumnOrName, data_type: str) -> Column:
    parts = (
        substring_index(text, ":", 1),
        substring(text, -5, 2),
        substring(text, -2, 2),
    )
    hours, minutes, seconds = (part.try_cast(data_type) for part in parts)
    return hours * 3600 + minutes * 60 + seconds
