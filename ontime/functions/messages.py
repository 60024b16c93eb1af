"""Column expressions for filtering and aggregating flight movement events."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ontime.functions.delays import is_known

# Event types that report a delay.
ESTIMATE = "ESTIMATE"
DEPARTED = "DEPARTED"
ARRIVED = "ARRIVED"


def is_event_type(*event_types: str) -> Column:
    """Return whether an event has one of the given types."""
    return F.col("event_type").isin(*event_types)


def latest_value(column: str | Sequence[str], among: Column | None = None) -> Column:
    """Return ``column`` from the group's latest event, ordered by time then id and optionally filtered by ``among``.

    This is a max aggregate, so duplicates and arrival order do not affect it. Given a list of columns,
    it returns a struct of those columns plus the event's ``event_time`` and ``event_id``.
    """
    if isinstance(column, str):
        return latest_value([column], among)[column]
    event = F.struct("event_time", "event_id", *column)
    return F.max(event if among is None else F.when(among, event))


def latest_delay(event_type: str) -> Column:
    """Return the group's latest known delay in minutes for an event type. See :func:`latest_value`."""
    return latest_value(
        "delay_minutes", among=is_event_type(event_type) & is_known("delay_minutes")
    )
