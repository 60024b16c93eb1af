"""Training examples for the delay models.

Models use only inputs known before departure: carrier, origin, destination, distance, hour and month.
Many flights share the same inputs, so the history is scanned once and reduced to *aggregated
examples*: one row per input combination, with its total and delayed flight counts.
Their row count scales with the size of the route network rather than the number of flights, and
feature fitting, every training iteration and evaluation all run on them.
"""

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.functions.delays import is_delayed, minutes_or_zero
from ontime.functions.schedule import dep_hour
from ontime.operators.joins import join_lookup
from ontime.operators.materialize import checkpoint, materialize
from ontime.plans.airports import origin_avg_delay
from ontime.plans.cleaning import ROUTE_CODES, all_not_null, filter_complete_routes

NUMERIC_INPUTS = ("distance", "dep_hour", "fl_month")
INPUTS = (*ROUTE_CODES, *NUMERIC_INPUTS)
ORIGIN_MEAN = "avg_delay_origin"
LABEL = "is_delayed"

# Measures of an aggregated example: flight count, delayed flight count and total departure delay.
WEIGHT = "flights"
DELAYED = "delayed"
MINUTES = "delay_minutes"


class HourSource(Enum):
    """Source column for the departure hour feature.

    Most carriers report ``fl_date`` without a time, so the scheduled time is a much better feature.
    """

    SCHEDULE = "crs_dep_time"
    DATE = "fl_date"


def with_model_inputs(
    flights: DataFrame, hour_source: HourSource = HourSource.SCHEDULE
) -> DataFrame:
    """Add ``dep_hour`` and ``fl_month`` to historical or scheduled flights."""
    hour = dep_hour() if hour_source is HourSource.SCHEDULE else F.hour("fl_date")
    return flights.withColumns({"dep_hour": hour, "fl_month": F.month("fl_date")})


def with_label(flights: DataFrame) -> DataFrame:
    """Add the 0/1 label ``is_delayed``; a missing delay counts as on time."""
    return flights.withColumn(LABEL, is_delayed().cast("int"))


def is_usable(hour_source: HourSource = HourSource.SCHEDULE) -> Column:
    """Return a predicate that checks that all source columns of the model inputs are non-null."""
    return all_not_null(*ROUTE_CODES, "fl_date", "distance", hour_source.value)


def build_examples(
    flights: DataFrame, hour_source: HourSource = HourSource.SCHEDULE
) -> DataFrame:
    """Filter to flights with all required columns and add the model inputs and label. Duplicates are kept."""
    return with_label(
        with_model_inputs(flights.where(is_usable(hour_source)), hour_source)
    )


def aggregate_examples(examples: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate :func:`build_examples` output by model inputs and ``group_cols`` (e.g. a fold), and checkpoint it."""
    return checkpoint(examples.groupBy(*group_cols, *INPUTS).agg(*example_aggregates()))


def example_aggregates() -> list[Column]:
    """Return aggregate expressions for flight count, delayed flight count and total departure delay."""
    return [
        F.count("*").alias(WEIGHT),
        F.count_if(is_delayed()).alias(DELAYED),
        F.sum(minutes_or_zero("dep_delay")).alias(MINUTES),
    ]


def attach_origin_avg(flights: DataFrame) -> DataFrame:
    """Return the model inputs, origin mean delay and label for each flight with complete route codes."""
    origin_means = materialize(origin_avg_delay(flights).select("origin", ORIGIN_MEAN))
    labelled = with_label(with_model_inputs(filter_complete_routes(flights)))
    return join_lookup(labelled, origin_means, ["origin"]).select(
        "flight_id", *INPUTS, ORIGIN_MEAN, LABEL
    )
