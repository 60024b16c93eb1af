"""Maintain a live table of each flight's latest status and delays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ontime.functions.delays import is_delayed
from ontime.functions.messages import (
    ARRIVED,
    DEPARTED,
    is_event_type,
    latest_value,
    latest_delay,
)
from ontime.streaming.feeds import END_OF_FEED
from ontime.streaming.output import StreamOutput

_TABLE = "flight_status"
_KEYS = ["flight_id"]


def start_flight_status(
    events: DataFrame, output: StreamOutput
) -> list[StreamingQuery]:
    """Upsert the status of the flights updated by each batch of movement messages.

    Every aggregate is a maximum by message time and ID, so duplicates and out-of-order arrival do not
    affect the result. Late messages are never dropped, at the cost of one state entry per flight.
    """
    messages_df = events.where(~is_event_type(END_OF_FEED))
    status_df = messages_df.groupBy(*_KEYS).agg(
        latest_value("event_type").alias("status"),
        F.max("event_time").alias("status_time"),
        latest_delay(DEPARTED).alias("dep_delay"),
        latest_delay(ARRIVED).alias("arr_delay"),
    )
    return [
        output.upsert(
            _TABLE, status_df.withColumn("is_delayed", is_delayed().cast("int")), _KEYS
        )
    ]


def flight_status(output: StreamOutput) -> DataFrame:
    """Read the stored status of every flight."""
    return output.keyed_table(_TABLE, _KEYS).read()
