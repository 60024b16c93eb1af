"""Read flight records for the report and training jobs from any supported storage layout."""

from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ontime.operators.conform import conform_to_schema
from ontime.operators.selection import filter_lowest_keys
from ontime.schema import FLIGHT_CSV_LINES, FLIGHT_RECORD
from ontime.sources.flight_csv import (
    parse_records,
    read_lines,
    read_numbered_lines,
    filter_record_lines,
)
from ontime.sources.folders import literal_path
from ontime.sources.headers import read_headers, with_layouts
from ontime.sources.positions import with_line_numbers

_PARQUET_MAGIC = "PAR1"
_FILE_SCALE_UP_FACTOR = 4


class Layout(Enum):
    """Supported storage layouts for flight records."""

    STANDARD = "standard"
    """CSV files with the 18 flight fields in schema order; header rows may appear anywhere."""

    HEADER = "header"
    """CSV files with a shared header that names the columns in any case and order; extra columns remain strings."""

    INFERRED = "inferred"
    """Like ``HEADER``, but with schema inference for the extra columns, which costs one more pass."""

    MIXED = "mixed"
    """CSV files with per-file headers; files without a header use the standard column order."""

    LINES = "lines"
    """A Parquet archive of the numbered lines of ``STANDARD`` files."""

    TYPED = "typed"
    """A Parquet table with flight columns, such as the output of the load job."""


def detect_layout(spark: SparkSession, location: str) -> Layout:
    """Detect the layout from the first line of each CSV file. Schema inference must be requested explicitly."""
    files = read_lines(spark, location).inputFiles()
    if any(
        header.first_line.startswith(_PARQUET_MAGIC)
        for header in read_headers(spark, files[:1])
    ):
        return (
            Layout.LINES
            if spark.read.parquet(location).columns == FLIGHT_CSV_LINES.names
            else Layout.TYPED
        )
    distinct_headers = {tuple(header.columns) for header in read_headers(spark, files)}
    if distinct_headers <= {tuple(FLIGHT_RECORD.names)}:
        return Layout.STANDARD
    return Layout.HEADER if len(distinct_headers) == 1 else Layout.MIXED


def read_records(
    spark: SparkSession, location: str, layout: Layout = Layout.STANDARD
) -> DataFrame:
    """Read a file or directory, casting flight columns to their declared types. Unparseable values become null."""
    if layout is Layout.LINES:
        return _parse_flight_columns(_read_archived_lines(spark, location))
    if layout in (Layout.STANDARD, Layout.MIXED):
        lines = read_lines(spark, location)
        return _parse_flight_columns(_apply_layouts(lines, lines.inputFiles(), layout))
    return conform_to_schema(_scan_columns(spark, location, layout), FLIGHT_RECORD)


def read_first_records(
    spark: SparkSession, location: str, layout: Layout, limit: int
) -> DataFrame:
    """Read the first ``limit`` records, for trial runs whose cost should not grow with the input size.

    Archived lines are ordered by ``line_id``. Other layouts are ordered by file name and position
    in the file, and only the first files are read.
    """
    if layout is Layout.LINES:
        return _parse_flight_columns(
            first_record_lines(_read_archived_lines(spark, location), limit)
        )
    files = sorted(read_lines(spark, location).inputFiles())
    num_files = 1
    while True:
        records = _read_numbered_records(spark, files[:num_files], layout)
        if num_files >= len(files) or records.count() >= limit:
            return _take_by_line_id(records, records, limit).drop(
                "line_id", "line_number"
            )
        num_files *= _FILE_SCALE_UP_FACTOR


def first_record_lines(lines: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` record lines with the lowest ``line_id``. Only the IDs of later lines are read."""
    return _take_by_line_id(filter_record_lines(lines), lines, limit)


def _take_by_line_id(df: DataFrame, all_lines: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest ``line_id``.

    IDs are nearly contiguous, so the search starts with a pushed-down filter covering just over ``limit`` IDs.
    """
    min_id, max_id = all_lines.select(F.min("line_id"), F.max("line_id")).first()
    id_span = 0 if min_id is None else max_id - min_id + 1
    if id_span <= limit:
        return df
    return filter_lowest_keys(
        df,
        F.col("line_id"),
        limit,
        id_span,
        lambda fraction: min_id + int(fraction * id_span),
    )


def _read_numbered_records(
    spark: SparkSession, files: list[str], layout: Layout
) -> DataFrame:
    paths = list(map(literal_path, files))
    if layout in (Layout.STANDARD, Layout.MIXED):
        return _parse_flight_columns(
            _apply_layouts(read_numbered_lines(spark, paths), files, layout), "line_id"
        )
    return conform_to_schema(
        with_line_numbers(_scan_columns(spark, paths, layout), "*"), FLIGHT_RECORD
    )


def _apply_layouts(lines: DataFrame, files: list[str], layout: Layout) -> DataFrame:
    return (
        with_layouts(lines, read_headers(lines.sparkSession, files))
        if layout is Layout.MIXED
        else lines
    )


def _read_archived_lines(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.load(location, "parquet", FLIGHT_CSV_LINES)


def _parse_flight_columns(lines: DataFrame, *passthrough_columns: str) -> DataFrame:
    return parse_records(lines).select(*passthrough_columns, *FLIGHT_RECORD.names)


def _scan_columns(
    spark: SparkSession, location: str | list[str], layout: Layout
) -> DataFrame:
    if layout is Layout.TYPED:
        return spark.read.load(location, "parquet")
    reader = spark.read.options(
        header=True, enforceSchema=False, escape='"', recursiveFileLookup=True
    )
    # Always read flight columns as strings: inferred timestamps would be parsed in the session time zone.
    fields = [
        (
            StructField(field.name, StringType())
            if field.name.lower() in FLIGHT_RECORD.names
            else field
        )
        for field in reader.csv(location, inferSchema=layout is Layout.INFERRED).schema
    ]
    return reader.csv(location, StructType(fields))
