"""Live congestion metrics per airport over a three-hour sliding window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ontime.functions.clock import to_timestamp_ntz
from ontime.functions.delays import is_delayed, minutes_or_zero
from ontime.functions.messages import DEPARTED, is_event_type
from ontime.plans.cleaning import all_not_null
from ontime.streaming.feeds import (
    WATERMARK_COLUMN,
    is_timely,
    deduplicate_timely_events,
)
from ontime.streaming.output import StreamOutput

_TABLE = "origin_congestion"
_KEYS = ["origin", "window_start"]
_MISTIMED_TABLE = "mistimed_departures"


def start_origin_congestion(
    events: DataFrame, output: StreamOutput
) -> list[StreamingQuery]:
    """Aggregate departures, delayed departures and average delay over three-hour windows that slide hourly.

    A window is inserted on its first event and updated as more arrive. Departures outside the clock skew
    tolerance are excluded and written to a separate table.
    """
    is_departure = all_not_null("origin") & is_event_type(DEPARTED)
    window_stats = (
        deduplicate_timely_events(events, is_departure, "origin", "delay_minutes")
        .groupBy("origin", F.window(WATERMARK_COLUMN, "3 hours", "1 hour"))
        .agg(
            F.count("*").alias("departures"),
            F.count_if(is_delayed("delay_minutes")).alias("delayed"),
            F.avg(minutes_or_zero("delay_minutes")).alias("avg_delay"),
        )
        .select(
            "origin",
            to_timestamp_ntz("window.start").alias("window_start"),
            "departures",
            "delayed",
            "avg_delay",
        )
    )
    mistimed = events.where(is_departure & ~is_timely())
    return [
        output.upsert(_TABLE, window_stats, _KEYS),
        output.append(_MISTIMED_TABLE, mistimed),
    ]


def origin_congestion(output: StreamOutput) -> DataFrame:
    """Read all stored windows, including those that are still open."""
    return output.keyed_table(_TABLE, _KEYS).read()


def read_mistimed_departures(output: StreamOutput) -> DataFrame:
    """Read the distinct departure events excluded from the windows for exceeding the clock skew tolerance."""
    return output.table(_MISTIMED_TABLE).distinct()
