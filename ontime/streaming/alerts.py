"""Emit one alert per flight as soon as an estimate or departure event reports a delay."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ontime.functions.delays import is_delayed
from ontime.functions.messages import DEPARTED, ESTIMATE, is_event_type
from ontime.operators.joins import join_lookup
from ontime.operators.materialize import Sized, materialize
from ontime.plans.airports import origin_avg_delay
from ontime.streaming.output import StreamOutput

_TABLE = "delay_alerts"
_COLUMNS = (
    "flight_id",
    "event_id",
    "received_at",
    "origin",
    "delay_minutes",
    "avg_delay_origin",
    "excess_minutes",
)


def avg_delay_by_origin(flights: DataFrame) -> Sized:
    """Compute the historical average delay per origin, used as the baseline for alerts."""
    return materialize(origin_avg_delay(flights).select("origin", "avg_delay_origin"))


def start_delay_alerts(
    events: DataFrame, output: StreamOutput, usual: Sized
) -> list[StreamingQuery]:
    """Append an alert in the micro-batch containing a flight's first estimate or departure above the delay threshold.

    The state stores each flight's first such event and the times of the first and last batch containing one.
    A flight is new only while those times are equal, which prevents duplicate alerts.
    """
    is_new = F.min("batch_time") == F.max("batch_time")
    first_event = F.min(F.struct("received_at", "event_id", "origin", "delay_minutes"))
    newly_delayed = (
        events.where(is_event_type(ESTIMATE, DEPARTED) & is_delayed("delay_minutes"))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("flight_id")
        .agg(first_event.alias("first"), is_new.alias("is_new"))
        .where("is_new")
        .select("flight_id", "first.*")
    )
    excess_minutes = F.col("delay_minutes") - F.col("avg_delay_origin")
    alerts = join_lookup(newly_delayed, usual, ["origin"]).withColumn(
        "excess_minutes", excess_minutes
    )
    return [
        output.each_batch(
            _TABLE,
            alerts.select(*_COLUMNS),
            "update",
            partial(output.write_batch, _TABLE),
        )
    ]


def delay_alerts(output: StreamOutput) -> DataFrame:
    """Read all alerts emitted so far."""
    return output.table(_TABLE)
