"""Load CSV files with schema drift (reordered, extra or missing columns) using each file's own header."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.jobs.csv_load import accepted_records, quarantined_records, run_csv_load
from ontime.schema import FLIGHT_RECORD
from ontime.sources.flight_csv import read_lines, read_numbered_lines
from ontime.sources.headers import FileHeader, read_headers, with_layouts
from ontime.sources.tables import publish_table, create_local_dataframe

_log = logging.getLogger(__name__)

REPORT_TABLE = "file_report"


def run_mixed_load(
    spark: SparkSession, source: str, output: str, allow_headerless: bool = False
) -> DataFrame:
    """Load the files at ``source`` into ``<output>/flight_records``, then publish and return a per-file report.

    Accepted and quarantined records include their ``line_number``. Unknown columns are ignored and missing ones
    are null. A file whose first line lacks ``fl_date`` is rejected, unless it has no header at all and
    ``allow_headerless`` is set, in which case it is read in flight schema order. A rerun overwrites both tables.
    """

    def is_loadable(header: FileHeader) -> bool:
        return "fl_date" in (header.columns if allow_headerless else header.names)

    headers = read_headers(spark, read_lines(spark, source).inputFiles())
    for header in headers:
        if not is_loadable(header):
            _log.error("Refused %s: its header lacks fl_date.", header.file_name)
    lines = read_numbered_lines(spark, source)
    run_csv_load(with_layouts(lines, list(filter(is_loadable, headers))), output)

    def summarize_header(header: FileHeader) -> tuple:
        ignored_columns = [
            name for name in header.columns if name not in FLIGHT_RECORD.names
        ]
        missing_columns = [
            name for name in FLIGHT_RECORD.names if name not in header.columns
        ]
        return (
            header.file_name,
            not is_loadable(header),
            ignored_columns,
            missing_columns,
        )

    schema = "file_name string, is_refused boolean, ignored_columns array<string>, absent_columns array<string>"
    files_df = create_local_dataframe(
        spark, list(map(summarize_header, headers)), schema
    )
    return publish_table(
        files_df.join(
            _count_lines_by_status(lines, output), "file_name", "left"
        ).fillna(0),
        output,
        REPORT_TABLE,
    )


def _count_lines_by_status(lines: DataFrame, output: str) -> DataFrame:
    """Count accepted and quarantined lines per file; the rest, including entire rejected files, count as skipped."""

    def count_by_file(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("file_name").agg(F.count("*").alias(alias))

    accepted_df, rejected_df = (
        read(lines.sparkSession, output)
        for read in (accepted_records, quarantined_records)
    )
    return (
        count_by_file(lines, "lines")
        .join(count_by_file(accepted_df, "accepted"), "file_name", "left")
        .join(count_by_file(rejected_df, "rejected"), "file_name", "left")
        .fillna(0)
        .withColumn("skipped", F.col("lines") - F.col("accepted") - F.col("rejected"))
    )
