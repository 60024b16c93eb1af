"""Aggregates and ratios shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ontime.functions.delays import is_delayed, minutes_or_zero


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return F.try_divide(F.try_multiply(F.lit(100.0), numerator), denominator)


def flight_counts() -> list[Column]:
    """Return the total and delayed flight counts as the aggregates ``flights`` and ``delayed``."""
    return [F.count("*").alias("flights"), F.count_if(is_delayed()).alias("delayed")]


def delay_rate() -> Column:
    """Compute the ``delay_rate`` percentage from the :func:`flight_counts` columns."""
    return percentage("delayed", "flights").alias("delay_rate")


def mean_dep_delay() -> Column:
    """Compute the mean departure delay, counting missing delays as 0 and early departures as negative minutes."""
    return F.avg(minutes_or_zero("dep_delay"))


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(column).alias(column) for column in columns]


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def weighted_mean(value: str, weight: str) -> Column:
    """Compute the mean of ``value`` weighted by ``weight``, ignoring null values."""
    effective_weight = F.when(F.isnotnull(value), F.col(weight).cast("double"))
    return F.try_divide(F.sum(effective_weight * F.col(value)), F.sum(effective_weight))


def has_multiple_values(column: str) -> Column:
    """Return whether a group has more than one distinct value. Unlike a variance check, this is exact."""
    return F.min(column) < F.max(column)
