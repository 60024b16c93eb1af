"""Load raw CSV lines into a typed flight table, so that downstream jobs do not have to parse text.

Accepted and quarantined records are two partitions of one table: ``status=accepted`` (subpartitioned
by month) and ``status=quarantined``. Lines are therefore parsed once and both are written in a single commit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.functions.schedule import month_start
from ontime.schema import FLIGHT_RECORD
from ontime.sources.flight_csv import ACCEPTED, filter_record_lines, validate_lines
from ontime.sources.tables import publish_table

RECORDS_TABLE = "flight_records"
PARTITION_COLUMNS = ("status", "month_start")

_QUARANTINED = "quarantined"
_LINE_POSITION_COLUMNS = ("line_id", "line_number")


def run_csv_load(lines: DataFrame, output: str) -> None:
    """Load ``lines`` into ``<output>/flight_records``, overwriting any previous load."""
    publish_table(classify_records(lines), output, RECORDS_TABLE, PARTITION_COLUMNS)


def classify_records(lines: DataFrame) -> DataFrame:
    """Parse lines into accepted and quarantined records. ``line_id`` and ``line_number`` are null if not provided."""
    lines = lines.withColumns(
        {
            name: F.lit(None).cast("bigint")
            for name in _LINE_POSITION_COLUMNS
            if name not in lines.columns
        }
    )
    is_accepted = F.col("verdict") == ACCEPTED
    return validate_lines(filter_record_lines(lines)).select(
        *_LINE_POSITION_COLUMNS,
        "file_name",
        *FLIGHT_RECORD.names,
        F.when(~is_accepted, F.col("line_text")).alias("line_text"),
        F.when(~is_accepted, F.col("verdict")).alias("reason"),
        F.when(is_accepted, ACCEPTED).otherwise(_QUARANTINED).alias("status"),
        F.when(is_accepted, month_start()).alias("month_start"),
    )


def accepted_records(
    spark: SparkSession, output: str, position: str = "line_id"
) -> DataFrame:
    """Read the accepted flight records under ``output``, with their source line and file name."""
    return _read_records_by_status(spark, output, ACCEPTED).select(
        position, "file_name", *FLIGHT_RECORD.names
    )


def quarantined_records(
    spark: SparkSession, output: str, position: str = "line_id"
) -> DataFrame:
    """Read the quarantined records under ``output``, with their raw text and rejection reason."""
    return _read_records_by_status(spark, output, _QUARANTINED).select(
        position, "file_name", "line_text", "reason"
    )


def _read_records_by_status(spark: SparkSession, output: str, status: str) -> DataFrame:
    schema = (
        f"line_id bigint, line_number bigint, file_name string, {FLIGHT_RECORD.toDDL()}, "
        "line_text string, reason string, status string, month_start date"
    )
    return (
        spark.read.schema(schema)
        .parquet(f"{output}/{RECORDS_TABLE}")
        .where(F.col("status") == status)
    )
