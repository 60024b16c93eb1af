"""Ingest each flight CSV file exactly once as it arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ontime.functions.measures import flight_counts
from ontime.functions.schedule import flight_day
from ontime.jobs.csv_load import (
    PARTITION_COLUMNS,
    RECORDS_TABLE,
    accepted_records,
    classify_records,
)
from ontime.sources.headers import read_headers, with_layouts
from ontime.streaming.output import StreamOutput


def start_csv_load(
    lines: DataFrame, output: StreamOutput, by_header: bool = False
) -> list[StreamingQuery]:
    """Append accepted and quarantined records to a table like the one written by :mod:`ontime.jobs.csv_load`.

    With ``by_header``, columns are mapped using each file's own header, if it has one.
    """

    def load_batch(batch_lines: DataFrame, batch_id: int) -> None:
        if by_header:
            files = [
                row.source for row in batch_lines.select("source").distinct().collect()
            ]
            batch_lines = with_layouts(batch_lines, read_headers(output.spark, files))
        output.write_batch(
            RECORDS_TABLE, classify_records(batch_lines), batch_id, PARTITION_COLUMNS
        )

    return [output.each_batch(RECORDS_TABLE, lines, "append", load_batch)]


def read_daily_load_summary(output: StreamOutput) -> DataFrame:
    """Return daily counts of the flights, delayed flights and source files loaded so far."""
    return (
        accepted_records(output.spark, output.location)
        .groupBy(flight_day().alias("fl_day"))
        .agg(*flight_counts(), F.count_distinct("file_name").alias("files"))
    )
