"""Streaming file sources, plus the deduplication and clock skew rules shared by watermarked jobs."""

import uuid
from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ontime.functions.clock import to_timestamp_ltz
from ontime.functions.messages import is_event_type
from ontime.schema import FLIGHT_EVENTS
from ontime.sources.flight_csv import stream_lines
from ontime.sources.tables import create_local_dataframe

# The column derived from ``event_time`` that carries the watermark.
WATERMARK_COLUMN = "instant"

# The ``event_type`` of the sentinel event written by :func:`end_feed`. It is not associated with any flight.
END_OF_FEED = "END_OF_FEED"

# An event is mistimed if ``received_at`` and ``event_time`` differ by more than this in either direction.
_MAX_CLOCK_SKEW_HOURS = 2

# In ``received_at`` order, a timely event lags the maximum event time by at most twice the allowed skew.
# The extra second is needed because Spark treats an event exactly at the watermark as late.
_WATERMARK_DELAY = f"{2 * _MAX_CLOCK_SKEW_HOURS} hours 1 second"

# Maximum micro-batch size when processing a backlog.
_MAX_BATCH_BYTES = 256 * 1024**3

_MAX_TIMESTAMP = datetime.max


def parquet_feed(spark: SparkSession, landing: str, schema: StructType) -> DataFrame:
    """Stream Parquet files recursively from a landing directory, for jobs that accept out-of-order rows."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=_MAX_BATCH_BYTES
    )
    return reader.parquet(landing)


def message_feed(spark: SparkSession, landing: str) -> DataFrame:
    """Stream flight movement events from a landing directory, with no limit on micro-batch size.

    Files within a delivery are unordered. If they were split across batches, the watermark from the
    first batch would cause timely events in later batches to be dropped.
    """
    return (
        spark.readStream.schema(FLIGHT_EVENTS)
        .options(recursiveFileLookup=True)
        .parquet(landing)
    )


def end_feed(spark: SparkSession, landing: str) -> None:
    """Write the end-of-feed sentinel so that watermarked jobs flush their remaining state. No events may follow it."""
    marker = create_local_dataframe(
        spark,
        [(END_OF_FEED, _MAX_TIMESTAMP)],
        "event_type string, event_time timestamp_ntz",
    )
    marker.write.parquet(f"{landing}/end-{uuid.uuid4().hex}")


def csv_feed(spark: SparkSession, landing: str) -> DataFrame:
    """Stream the lines of CSV files recursively from a landing directory."""
    return stream_lines(spark, landing, maxBytesPerTrigger=str(_MAX_BATCH_BYTES))


def is_timely() -> Column:
    """Check whether ``received_at`` is within two hours of ``event_time``, in either direction."""
    return F.abs(F.col("received_at") - F.col("event_time")) <= F.expr(
        f"INTERVAL {_MAX_CLOCK_SKEW_HOURS} HOURS"
    )


def deduplicate_timely_events(
    events: DataFrame, condition: Column, *columns: str
) -> DataFrame:
    """Deduplicate the timely events that match ``condition``.

    The result contains ``event_id``, :data:`WATERMARK_COLUMN` and ``columns``. If events arrive in
    ``received_at`` order, the watermark bounds all state without dropping any of them as late.
    """
    filtered = events.where((condition & is_timely()) | is_event_type(END_OF_FEED))
    projected = filtered.select(
        "event_id", to_timestamp_ltz("event_time").alias(WATERMARK_COLUMN), *columns
    )
    watermarked = _deduplicate_within_batches(projected, "event_id").withWatermark(
        WATERMARK_COLUMN, _WATERMARK_DELAY
    )
    # Filter on the watermark column: any other predicate would be pushed below the watermark operator
    # and drop the sentinel before it could advance the watermark.
    is_not_sentinel = F.col(WATERMARK_COLUMN) < F.lit(
        f"{_MAX_TIMESTAMP.isoformat()}Z"
    ).cast("timestamp")
    return watermarked.where(is_not_sentinel).dropDuplicates(
        ["event_id", WATERMARK_COLUMN]
    )


def _deduplicate_within_batches(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` within each Arrow batch of a task.

    Streaming ``dropDuplicates`` has no map-side step, so all duplicates of a hot key would be shuffled to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indexes = np.unique(
                batch[key].dictionary_encode("encode").indices.to_numpy(),
                return_index=True,
            )
            yield batch.take(first_indexes)

    return stream.mapInArrow(deduplicate, stream.schema)
