"""Date and time helpers for UTC timestamps stored without a time zone.

Spark's ``date_trunc`` and ``date_format`` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, hour, substring_index, timestamp_add, trunc


def day_of(column: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return col(column).cast("date")


def month_of(column: str) -> Column:
    """Return the first day of the month for a timestamp column."""
    return trunc(day_of(column), "month")


def truncate_to_hour(column: str) -> Column:
    """Truncate a timestamp column to the hour."""
    return timestamp_add("HOUR", hour(column), day_of(column).cast("timestamp_ntz"))


def format_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return substring_index(timestamp.cast("string"), ".", 1)
