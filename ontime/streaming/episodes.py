"""Detect episodes of delayed departures at each airport using streaming session windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ontime.functions.clock import to_timestamp_ntz
from ontime.functions.delays import is_delayed
from ontime.functions.messages import DEPARTED, is_event_type
from ontime.plans.cleaning import all_not_null
from ontime.streaming.feeds import WATERMARK_COLUMN, deduplicate_timely_events
from ontime.streaming.output import StreamOutput

_TABLE = "delay_episodes"
_SESSION_GAP = "60 minutes"


def start_delay_episodes(
    events: DataFrame, output: StreamOutput
) -> list[StreamingQuery]:
    """Sessionize delayed departures with a maximum gap of one hour, appending each session once it closes."""
    is_delayed_departure = (
        all_not_null("origin") & is_event_type(DEPARTED) & is_delayed("delay_minutes")
    )
    episodes = (
        deduplicate_timely_events(
            events, is_delayed_departure, "origin", "event_time", "delay_minutes"
        )
        .groupBy("origin", F.session_window(WATERMARK_COLUMN, _SESSION_GAP))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("departures"),
            F.sum("delay_minutes").alias("total_delay_minutes"),
            F.max("delay_minutes").alias("max_delay_minutes"),
        )
    )
    return [output.append(_TABLE, episodes.drop("session_window"))]


def delay_episodes(output: StreamOutput) -> DataFrame:
    """Read the closed episodes. Once the feed has ended, this includes every episode."""
    return output.table(_TABLE)


def read_open_episodes(output: StreamOutput) -> DataFrame:
    """Read each open episode's airport and its first and latest event times from the state store."""
    first_time, session_end = (
        to_timestamp_ntz(f"value.session_window.{bound}") for bound in ("start", "end")
    )
    last_time = session_end - F.expr(f"INTERVAL {_SESSION_GAP}")
    return output.state(_TABLE).select(
        "value.origin", first_time.alias("first_time"), last_time.alias("last_time")
    )
