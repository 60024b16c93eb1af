"""Convert between the feeds' ``timestamp_ntz`` values and the ``timestamp`` values that watermarks require.

A cast would use the session time zone and shift times around daylight saving transitions.
These conversions interpret feed timestamps as UTC instead.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_timestamp_ltz(column: str) -> Column:
    """Convert a ``timestamp_ntz`` column to ``timestamp``."""
    return F.timestamp_seconds((F.col(column) - F.expr(_EPOCH)).cast("decimal(18, 6)"))


def to_timestamp_ntz(column: str) -> Column:
    """Convert a ``timestamp`` column to ``timestamp_ntz``. Inverse of :func:`to_timestamp_ltz`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(column), F.expr(_EPOCH))


def date_literal(day: date | None) -> Column:
    """Create a date literal. Unlike ``lit``, this also supports placeholder dates before the year 1000."""
    return F.lit(day and day.isoformat()).cast("date")
