"""Column expressions for classifying flight delays and their causes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ontime.schema import CAUSES

# A flight is "late" above 0 minutes and "delayed" above the industry-standard 15-minute threshold.
LATE_THRESHOLD = 0
DELAY_THRESHOLD = 15

UNKNOWN_CAUSE = "Other/Unknown"


def is_known(column: str) -> Column:
    """Return whether a minutes column is neither null nor NaN. Never null."""
    return F.isnotnull(column) & ~F.isnan(column)


def nan_to_null(column: str) -> Column:
    """Replace NaN with null in a minutes column."""
    return F.nanvl(column, F.lit(None))


def minutes_or_zero(column: str) -> Column:
    """Replace null and NaN with 0, so that a missing delay counts as on time."""
    return F.coalesce(nan_to_null(column), F.lit(0.0))


def exceeds(column: str, threshold: float) -> Column:
    """Return whether a minutes column is a number greater than ``threshold``. Never null.

    Compares the raw column so that the predicate can be pushed down to the Parquet scan.
    NaN needs a separate check because Spark orders it above every number.
    """
    return is_known(column) & (F.col(column) > threshold)


def is_late(column: str = "dep_delay") -> Column:
    """Return whether the flight was behind schedule by any amount."""
    return exceeds(column, LATE_THRESHOLD)


def is_delayed(column: str = "dep_delay") -> Column:
    """Return whether the flight was more than :data:`DELAY_THRESHOLD` minutes behind schedule."""
    return exceeds(column, DELAY_THRESHOLD)


def is_cancelled() -> Column:
    """Return whether the flight has a cancellation code."""
    return F.isnotnull("cancellation_code")


def is_diverted() -> Column:
    """Return whether the flight departed but has no arrival. NaN counts as an arrival with an invalid delay."""
    return ~is_cancelled() & F.isnotnull("dep_delay") & F.isnull("arr_delay")


def largest_cause_minutes() -> Column:
    """Return the minutes of the flight's largest delay cause, treating missing values as 0."""
    return F.greatest(*map(minutes_or_zero, CAUSES))


def primary_cause() -> Column:
    """Return the display name of the flight's largest delay cause. Ties go to the cause listed first."""
    minutes = F.array(*map(minutes_or_zero, CAUSES))
    max_position = F.array_position(minutes, F.array_max(minutes)).cast("int")
    return F.element_at(F.lit(list(CAUSES.values())), max_position)
