"""Audit and profile incoming CSV files, given as lines with ``line_id``, ``file_name`` and ``line_text``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.functions.csv_fields import common_type, is_non_blank, narrowest_type
from ontime.functions.measures import sum_where
from ontime.functions.schedule import flight_day
from ontime.schema import FLIGHT_RECORD
from ontime.sources import flight_csv

_AUDIT_COLUMNS = {
    "blank_lines": flight_csv.BLANK,
    "header_lines": flight_csv.HEADER,
    "wrong_field_count": flight_csv.WRONG_FIELD_COUNT,
    "bad_date": flight_csv.BAD_DATE,
    "bad_number": flight_csv.BAD_NUMBER,
    "accepted": flight_csv.ACCEPTED,
}


def csv_load_audit(lines: DataFrame) -> DataFrame:
    """Count each file's skipped, rejected (by reason) and accepted lines.

    ``repeated`` counts accepted lines that exactly duplicate an earlier line in any file. Grouping sets
    aggregate by file and verdict and by accepted text in a single pass. Each distinct line is attributed
    to the file where it first appears; a file's remaining accepted lines are duplicates.
    """
    is_accepted = F.col("verdict") == flight_csv.ACCEPTED
    validated = flight_csv.validate_lines(lines).withColumns(
        {
            "accepted_text": F.when(is_accepted, F.col("line_text")),
            "source": F.col("file_name"),
        }
    )
    groups = validated.groupingSets(
        [["source", "verdict"], ["accepted_text"]], "source", "verdict", "accepted_text"
    ).agg(
        F.min_by("file_name", "line_id").alias("file_name"),
        F.count("*").alias("lines"),
        F.min(flight_day()).alias("first_day"),
        F.max(flight_day()).alias("last_day"),
    )
    return groups.groupBy("file_name").agg(
        sum_where(F.isnotnull("verdict"), "lines").alias("total_lines"),
        *(
            sum_where(F.col("verdict") == verdict, "lines").alias(name)
            for name, verdict in _AUDIT_COLUMNS.items()
        ),
        (sum_where(is_accepted, "lines") - F.count("accepted_text")).alias("repeated"),
        F.min(F.when(is_accepted, F.col("first_day"))).alias("first_day"),
        F.max(F.when(is_accepted, F.col("last_day"))).alias("last_day"),
    )


def csv_schema_inference(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each file.

    Reveals schema drift between files and numeric columns widened to strings by malformed values.
    """
    column_names = FLIGHT_RECORD.names
    records = flight_csv.split_lines(flight_csv.filter_record_lines(lines))
    values = F.posexplode(F.array(*map(flight_csv.field_text, column_names))).alias(
        "place", "value"
    )
    return (
        records.select("file_name", values)
        .withColumn(
            "type", F.when(is_non_blank(F.col("value")), narrowest_type(F.col("value")))
        )
        .groupBy("file_name", "place")
        .agg(
            common_type(F.min("type"), F.max("type")).alias("inferred_type"),
            F.count("type").alias("filled_values"),
        )
        .select(
            "file_name",
            (F.col("place") + 1).alias("position"),
            F.get(F.lit(column_names), "place").alias("column_name"),
            "inferred_type",
            "filled_values",
        )
    )
