"""Read, parse and validate source flight CSV files.

Source files contain mid-file headers, blank or malformed lines and invalid values. They are therefore read
as text and validated line by line, which also lets a large file be split across tasks.

Functions that take ``lines`` expect a ``line_text`` column and pass all columns through. Fields are assumed
to be in flight schema order unless :func:`ontime.sources.headers.with_layouts` has attached a layout.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ontime.functions.csv_fields import is_non_blank, parse_field, split_fields
from ontime.schema import FLIGHT_RECORD
from ontime.sources.positions import (
    FILE_PARTITION_PREFIX,
    with_line_numbers,
    source_uri,
)

# Line validation statuses, in the order the checks are applied.
BLANK = "blank"
HEADER = "header"
WRONG_FIELD_COUNT = "wrong_field_count"
BAD_DATE = "bad_date"
BAD_NUMBER = "bad_number"
ACCEPTED = "accepted"

LAYOUT = "layout"

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_SPLIT_COLUMNS = ("field_count", *(f"{name}_text" for name in FLIGHT_RECORD.names))


def read_lines(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """Read a file, or a folder recursively, returning each line's ``source`` URI, ``file_name`` and ``line_text``."""
    return spark.read.options(**_TEXT_OPTIONS).text(location).select(_line_columns())


def read_numbered_lines(spark: SparkSession, location: str | list[str]) -> DataFrame:
    """Like :func:`read_lines`, adding a ``line_id`` ordered by file name and the ``line_number`` within the file."""
    return with_line_numbers(
        spark.read.options(**_TEXT_OPTIONS).text(location), *_line_columns()
    )


def stream_lines(spark: SparkSession, location: str, **options: str) -> DataFrame:
    """Like :func:`read_lines`, but stream files as they arrive in a folder."""
    return (
        spark.readStream.options(**_TEXT_OPTIONS, **options)
        .text(location)
        .select(_line_columns())
    )


def write_lines(lines: DataFrame, location: str, *partition_by: str) -> None:
    """Restore archived lines to CSV files in a new folder, optionally partitioned by the ``partition_by`` columns.

    Each file is written as a ``file_name=<name>`` partition with one part file per task that holds some of
    its lines, so no single task has to write a large file. The readers derive ``file_name`` from the partition.
    Part files follow the partition order of ``lines``.
    """
    partition_cols = [*partition_by, "file_name"]
    sorted_lines = lines.sortWithinPartitions(*partition_cols, "line_id").select(
        *partition_cols, "line_text"
    )
    sorted_lines.write.partitionBy(*partition_cols).text(location)


def filter_record_lines(lines: DataFrame) -> DataFrame:
    """Filter out blank lines and headers."""
    return lines.where(~_is_blank() & ~_is_header(lines))


def split_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``field_count`` and its :func:`field_text` for every flight column.

    The generator expressions act as an optimization barrier. Without them, the optimizer would repeat
    the split in every filter and inline it into generated code too large for the JVM to compile.
    """
    with_fields = lines.withColumn(
        "fields", F.explode(F.array(split_fields(F.col("line_text"))))
    )
    indices = range(len(FLIGHT_RECORD))
    raw_fields = (
        F.get(
            "fields", F.col(LAYOUT).places[index] if LAYOUT in lines.columns else index
        )
        for index in indices
    )
    return with_fields.select(
        *lines.columns,
        F.stack(F.lit(1), F.size("fields"), *raw_fields).alias(*_SPLIT_COLUMNS),
    )


def field_text(name: str) -> Column:
    """Return the raw text of a flight column in a split line, or null if the line has too few fields."""
    return F.col(f"{name}_text")


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse records with the flight schema. Missing or unparseable fields become null; extra fields are ignored."""
    return _with_typed_columns(split_lines(filter_record_lines(lines))).drop(
        *_SPLIT_COLUMNS
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add each line's typed fields and a ``verdict``, which is ``accepted`` or the first failed check."""
    numeric_cols = [
        field.name for field in FLIGHT_RECORD if isinstance(field.dataType, NumericType)
    ]
    has_bad_number = reduce(
        or_, (F.isnull(name) & is_non_blank(field_text(name)) for name in numeric_cols)
    )
    expected_field_count = (
        F.col(LAYOUT).field_count if LAYOUT in lines.columns else len(FLIGHT_RECORD)
    )
    status = (
        F.when(_is_blank(), BLANK)
        .when(_is_header(lines), HEADER)
        .when(F.col("field_count") != expected_field_count, WRONG_FIELD_COUNT)
        .when(F.isnull("fl_date"), BAD_DATE)
        .when(has_bad_number, BAD_NUMBER)
        .otherwise(ACCEPTED)
    )
    return (
        _with_typed_columns(split_lines(lines))
        .withColumn("verdict", status)
        .drop(*_SPLIT_COLUMNS)
    )


def _with_typed_columns(lines: DataFrame) -> DataFrame:
    typed_cols = {
        field.name: parse_field(field_text(field.name), field.dataType)
        for field in FLIGHT_RECORD
    }
    return lines.withColumns(typed_cols)


def _is_blank() -> Column:
    return ~is_non_blank(F.col("line_text"))


def _is_header(lines: DataFrame) -> Column:
    has_header_prefix = F.col("line_text").rlike(r'(?i)\A("?)fl_date\1(?:,|\z)')
    if LAYOUT not in lines.columns:
        return has_header_prefix
    line, header = (
        F.lower(F.replace(col_name, F.lit('"')))
        for col_name in ("line_text", f"{LAYOUT}.header")
    )
    return has_header_prefix | F.equal_null(line, header)


def _line_columns() -> list[Column]:
    name = _url_decode(F.substring_index(source_uri(), "/", -1))
    line = F.col("value")
    # Partition folder names are escaped twice: as a partition value and as part of a URI.
    file_name = F.when(
        name.startswith(FILE_PARTITION_PREFIX),
        _url_decode(F.substr(name, F.lit(len(FILE_PARTITION_PREFIX) + 1))),
    ).otherwise(name)
    line_text = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    return [
        source_uri().alias("source"),
        file_name.alias("file_name"),
        line_text.alias("line_text"),
    ]


def _url_decode(name: Column) -> Column:
    return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
