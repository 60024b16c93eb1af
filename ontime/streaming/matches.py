"""Match departure events to arrival events with a stream-stream join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ontime.functions.delays import nan_to_null
from ontime.functions.messages import ARRIVED, DEPARTED, is_event_type
from ontime.operators.joins import join_distinct
from ontime.operators.materialize import materialize
from ontime.streaming.feeds import WATERMARK_COLUMN, deduplicate_timely_events
from ontime.streaming.output import StreamOutput

_TABLE = "departure_arrival_matches"
_MAX_FLIGHT_HOURS = 12


def start_departure_arrival_match(
    events: DataFrame, output: StreamOutput, spread: int = 2
) -> list[StreamingQuery]:
    """Left join each departure to its flight's arrivals within the next twelve hours, and append the results.

    An unmatched departure is emitted with nulls once the watermark rules out a match. The join key is the flight
    ID and a salted twelve-hour time bucket: a departure is hashed to one of ``spread`` buckets starting at its
    own, and an arrival is replicated to the ``spread + 1`` buckets that may contain its departures. This
    distributes a skewed flight ID across several tasks, each comparing only events that are close in time.
    ``spread`` must not change between restarts of a job.
    """
    max_flight_duration = F.expr(f"INTERVAL {_MAX_FLIGHT_HOURS} HOURS")
    departure_time = F.col("departure_time")
    arrival_time = F.col("arrival_time")
    salted_bucket = _time_bucket(departure_time) + F.pmod(
        F.hash("departure_event_id"), F.lit(spread)
    )
    candidate_buckets = F.explode(
        F.sequence(
            _time_bucket(arrival_time) - 1, _time_bucket(arrival_time) + spread - 1
        )
    )
    departures = _select_movements(events, DEPARTED, "departure").withColumn(
        "departure_slot", salted_bucket
    )
    arrivals = _select_movements(events, ARRIVED, "arrival").withColumn(
        "arrival_slot", candidate_buckets
    )

    join_condition = (
        (F.col("departure_flight") == F.col("arrival_flight"))
        & (F.col("departure_slot") == F.col("arrival_slot"))
        & arrival_time.between(departure_time, departure_time + max_flight_duration)
    )
    matches = departures.join(arrivals, join_condition, "left").select(
        F.col("departure_flight").alias("flight_id"),
        "departure_event_id",
        "arrival_event_id",
        ((F.unix_micros(arrival_time) - F.unix_micros(departure_time)) / 60e6).alias(
            "elapsed_minutes"
        ),
        (nan_to_null("departure_delay") - nan_to_null("arrival_delay")).alias(
            "minutes_recovered"
        ),
    )
    return [output.append(_TABLE, matches)]


def departure_arrival_matches(output: StreamOutput) -> DataFrame:
    """Read the stored join results. Once the feed has ended, they include every departure."""
    return output.table(_TABLE)


def read_pending_departures(output: StreamOutput) -> DataFrame:
    """Read the departures buffered in the join state that have not matched an arrival yet."""
    state = output.state(_TABLE, joinSide="left")
    buffered = materialize(
        state.select(
            F.col("value.departure_flight").alias("flight_id"),
            "value.departure_event_id",
        )
    )
    matched = join_distinct(
        output.table(_TABLE).select("departure_event_id"),
        buffered,
        "departure_event_id",
    )
    return buffered.frame.subtract(matched.select(buffered.frame.columns))


def _select_movements(events: DataFrame, event_type: str, prefix: str) -> DataFrame:
    suffixes = {
        "event_id": "event_id",
        WATERMARK_COLUMN: "time",
        "flight_id": "flight",
        "delay_minutes": "delay",
    }
    movements = deduplicate_timely_events(
        events, is_event_type(event_type), "flight_id", "delay_minutes"
    )
    return movements.withColumnsRenamed(
        {column: f"{prefix}_{suffix}" for column, suffix in suffixes.items()}
    )


def _time_bucket(timestamp: Column) -> Column:
    return F.floor(F.unix_seconds(timestamp) / (_MAX_FLIGHT_HOURS * 3600))
