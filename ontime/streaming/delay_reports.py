"""Incrementally update the four delay reports from a stream of flight records."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ontime.jobs.delay_reports import (
    REPORT_DIMENSIONS,
    REPORT_INPUT_COLUMNS,
    publish_reports,
    aggregate_report_totals,
)
from ontime.plans.reports import merge_delay_totals
from ontime.streaming.output import StreamOutput
from ontime.streaming.seen_ids import SeenIds

_TOTALS_TABLE = "report_totals"


def start_delay_reports(
    flights: DataFrame, output: StreamOutput
) -> list[StreamingQuery]:
    """Republish the reports after each micro-batch from stored running totals of deduplicated flights."""
    seen_ids = SeenIds(output, "flight_id")
    totals = output.keyed_table(_TOTALS_TABLE, list(REPORT_DIMENSIONS))

    def refresh_reports(batch_df: DataFrame, batch_id: int) -> None:
        delta = aggregate_report_totals(seen_ids.admit(batch_df, batch_id))
        totals.replace(
            (
                delta
                if batch_id == 0
                else merge_delay_totals(totals.read(batch_id - 1), delta)
            ),
            batch_id,
        )
        publish_reports(totals.read(batch_id), output.location)

    return [
        output.each_batch(
            "delay_reports",
            flights.select(*REPORT_INPUT_COLUMNS),
            "append",
            refresh_reports,
        )
    ]
