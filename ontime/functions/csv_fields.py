"""Split CSV lines and parse their fields strictly.

Spark's ``from_csv`` cannot report a line's field count and ends a record at a stray carriage return,
so lines are split with string functions. Spark's casts accept values the input format disallows (``1e3``,
``NaN``, ``2023-1-5``), so each field is validated against a regex before it is cast.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    TimestampNTZType,
)

# Patterns for a valid number and a valid date with an optional time. Both allow surrounding spaces.
NUMBER_PATTERN = r"\A *+-?[0-9]++(?:\.[0-9]++)? *+\z"
DATE_TIME_PATTERN = (
    r"\A *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2})? *+\z"
)

# Candidate types for schema inference, narrowest first.
INFERRED_TYPES = ("int", "bigint", "double", "date", "timestamp", "string")

# Matches a field and its trailing comma. Captures the text inside enclosing quotes, or everything up to the comma.
_FIELD_PATTERN = r'\G"?((?<=")[^"]*+(?=",)|[^,]*+)"?,'


def split_fields(line: Column) -> Column:
    """Split a line into an array of string fields, stripping enclosing quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def split_csv_line(line: str) -> list[str]:
    """Split a single line, such as a header. Pure Python equivalent of :func:`split_fields`."""
    return [
        quoted or unquoted
        for quoted, unquoted in re.findall(r'(?:"([^"]*)"|([^,]*)),', f"{line},")
    ]


def is_non_blank(field: Column) -> Column:
    """Return whether a field contains anything other than spaces, or null if the field is null."""
    return F.trim(field) != ""


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if it is empty or invalid. Integer parsing truncates decimals."""
    if isinstance(data_type, StringType):
        return F.when(field != "", field)
    if isinstance(data_type, TimestampNTZType):
        return F.when(field.rlike(DATE_TIME_PATTERN), field.try_cast("timestamp_ntz"))
    if isinstance(data_type, DoubleType):
        return F.when(field.rlike(NUMBER_PATTERN), field.try_cast("double"))
    if isinstance(data_type, IntegerType):
        return F.when(
            field.rlike(NUMBER_PATTERN),
            F.substring_index(field, ".", 1).try_cast("int"),
        )
    raise TypeError(f"CSV fields cannot be read as {data_type.simpleString()}.")


def narrowest_type(field: Column) -> Column:
    """Return the index of the first type in :data:`INFERRED_TYPES` that can represent a non-blank field."""
    int_idx, bigint_idx, double_idx, date_idx, timestamp_idx, string_idx = range(
        len(INFERRED_TYPES)
    )
    bigint_value = field.try_cast("bigint")
    numeric_idx = (
        F.when(field.contains("."), double_idx)
        .when(bigint_value.between(-(2**31), 2**31 - 1), int_idx)
        .when(bigint_value.isNotNull(), bigint_idx)
        .otherwise(double_idx)
    )
    temporal_idx = F.when(field.contains(":"), timestamp_idx).otherwise(date_idx)
    is_temporal = parse_field(field, TimestampNTZType()).isNotNull()
    return (
        F.when(field.rlike(NUMBER_PATTERN), numeric_idx)
        .when(is_temporal, temporal_idx)
        .otherwise(string_idx)
    )


def common_type(min_type_idx: Column, max_type_idx: Column) -> Column:
    """Return the name of a column's common type, given its minimum and maximum :func:`narrowest_type`.

    Falls back to ``string`` if the column mixes numbers with dates or has no values.
    """
    first_temporal_idx = INFERRED_TYPES.index("date")
    is_same_type_family = (min_type_idx < first_temporal_idx) == (
        max_type_idx < first_temporal_idx
    )
    return F.when(
        is_same_type_family, F.get(F.lit(list(INFERRED_TYPES)), max_type_idx)
    ).otherwise("string")
