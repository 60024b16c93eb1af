"""Merge corrections into the stored flight table as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ontime.jobs.corrections import FlightTable
from ontime.streaming.output import StreamOutput


def start_correction_merge(
    corrections: DataFrame, output: StreamOutput, flights: DataFrame
) -> list[StreamingQuery]:
    """Merge each micro-batch into the table, which is initialized from ``flights`` on the first run.

    The table tracks which correction is in effect for each flight, so the stream needs no state or
    watermark: corrections may arrive out of order, and replaying a batch after a restart is idempotent.
    """
    table = FlightTable(output.spark, output.location)
    table.create_if_absent(flights)
    return [
        output.each_batch(
            "correction_merge",
            corrections,
            "append",
            lambda df, _batch_id: table.merge(df),
        )
    ]


def read_current_flights(output: StreamOutput) -> DataFrame:
    """Read each flight's current record, reflecting all corrections merged so far."""
    return FlightTable(output.spark, output.location).read()
