"""Reliability metrics not captured by the delay rate: cancellations, diversions and chronic delays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontime.functions.delays import is_cancelled, is_delayed, is_diverted
from ontime.functions.measures import percentage, sum_columns
from ontime.functions.schedule import month_start
from ontime.operators.selection import deduplicate_by_key
from ontime.plans.cleaning import filter_not_null
from ontime.schema import CARRIER

# Maps industry cancellation codes to their reasons.
CANCELLATION_REASONS = {
    "A": "carrier",
    "B": "weather",
    "C": "air_system",
    "D": "security",
}

# A service is a recurring flight, identified by carrier, flight number and route.
_SERVICE_KEYS = (CARRIER, "fl_num", "origin", "dest")


def cancellation_breakdown(flights: DataFrame) -> DataFrame:
    """Count cancellations (by reason) and diversions per carrier and month.

    The delay rate counts most of these flights as on time, so a carrier can improve it by cancelling.
    ``disruption_rate`` includes delayed, cancelled and diverted flights, so it cannot be gamed that way.
    """
    reason_counts = (
        F.count_if(F.col("cancellation_code") == code).alias(f"cancelled_by_{reason}")
        for code, reason in CANCELLATION_REASONS.items()
    )
    return flights.groupBy(CARRIER, month_start().alias("month_start")).agg(
        F.count("*").alias("flights"),
        F.count_if(is_cancelled()).alias("cancelled"),
        *reason_counts,
        F.count_if(is_diverted()).alias("diverted"),
        percentage(F.count_if(is_delayed()), F.count("*")).alias("delay_rate"),
        percentage(
            F.count_if(is_delayed() | is_cancelled() | is_diverted()), F.count("*")
        ).alias("disruption_rate"),
    )


def chronically_delayed_flights(flights: DataFrame, min_flights: int = 10) -> DataFrame:
    """Find chronically delayed services, returning one row per run of consecutive chronic months.

    A month is chronic if the service had at least ``min_flights`` distinct flights in it, and more
    than half of them were delayed or cancelled.
    """
    outcomes = filter_not_null(flights, *_SERVICE_KEYS).select(
        "flight_id",
        *_SERVICE_KEYS,
        month_start().alias("month"),
        (is_delayed() | is_cancelled()).alias("has_failed"),
    )
    chronic_months = (
        deduplicate_by_key(outcomes, "flight_id")
        .groupBy(*_SERVICE_KEYS, "month")
        .agg(
            F.count("*").alias("flights"),
            F.count_if("has_failed").alias("delayed_or_cancelled"),
        )
        .where(
            (F.col("flights") >= min_flights)
            & (2 * F.col("delayed_or_cancelled") > F.col("flights"))
        )
    )
    # Gaps and islands: a month minus its row number is constant within a run of consecutive months.
    row_number = F.row_number().over(
        Window.partitionBy(*_SERVICE_KEYS).orderBy("month")
    )
    return (
        chronic_months.withColumn("run", F.add_months("month", -row_number))
        .groupBy(*_SERVICE_KEYS, "run")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").alias("months"),
            *sum_columns("flights", "delayed_or_cancelled"),
        )
        .drop("run")
    )
