"""Cleaning rules shared by the reports and the models."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.functions.delays import is_delayed, minutes_or_zero
from ontime.functions.schedule import dep_hour, distance_group
from ontime.operators.conform import conform_to_schema
from ontime.schema import CARRIER, FLIGHTS

# Columns that identify a flight's route and carrier.
ROUTE_CODES = ("origin", "dest", CARRIER)

# Columns that identify a flight or leak its outcome; no report or model uses them.
IDENTIFIERS = ("fl_num", "unique_carrier", "tail_num", "cancellation_code")


def clean_flights(flights: DataFrame) -> DataFrame:
    """Build the cleaned table shared by all reports, without dropping any rows.

    Conforms column names and types to the schema, drops any identifier columns, and fills missing
    delays with 0. Adds ``is_delayed``, ``fl_month``, ``date_hour`` (the hour of ``fl_date``),
    ``dep_hour`` (the scheduled departure hour) and ``distance_group``.
    """
    return (
        conform_to_schema(flights, FLIGHTS)
        .drop(*IDENTIFIERS)
        .withColumns(
            {
                "dep_delay": minutes_or_zero("dep_delay"),
                "arr_delay": minutes_or_zero("arr_delay"),
                "is_delayed": is_delayed().cast("int"),
                "fl_month": F.month("fl_date"),
                "date_hour": F.hour("fl_date"),
                "dep_hour": dep_hour(),
                "distance_group": distance_group(),
            }
        )
    )


def filter_complete_routes(flights: DataFrame) -> DataFrame:
    """Return flights with a non-null origin, destination and carrier."""
    return filter_not_null(flights, *ROUTE_CODES)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return rows where all ``columns`` are non-null. Unlike ``dropna``, this filter is pushed down to the scan."""
    return df.where(all_not_null(*columns))


def all_not_null(*columns: str) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null."""
    return reduce(and_, map(F.isnotnull, columns))
