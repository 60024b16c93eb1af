"""The four delay reports: by carrier, by hour, by distance and by cause.

Each report is built in two steps: :func:`aggregate_delay_totals` aggregates the flights, and a ``finish_*``
function turns the totals into the report. The totals are additive, so all four reports can be rolled up
from one finer-grained aggregate, computed in a single scan or maintained by a stream.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontime.functions.delays import (
    LATE_THRESHOLD,
    exceeds,
    is_delayed,
    is_late,
    largest_cause_minutes,
    primary_cause,
)
from ontime.functions.measures import flight_counts, percentage, sum_where, sum_columns
from ontime.functions.schedule import dep_hour, distance_group, month_start
from ontime.operators.selection import top_per_group
from ontime.schema import CARRIER

TOP_CARRIERS = 10

DIMENSIONS = {
    CARRIER: lambda: F.col(CARRIER),
    "dep_hour": dep_hour,
    "distance_group": distance_group,
    "primary_delay_cause": lambda: F.when(is_delayed(), primary_cause()),
    "month_start": month_start,
}


def aggregate_delay_totals(
    flights: DataFrame, *dimensions: str, late_threshold: float = LATE_THRESHOLD
) -> DataFrame:
    """Compute additive delay totals grouped by the given :data:`DIMENSIONS`."""
    exceeds_threshold = exceeds("dep_delay", late_threshold)
    return flights.groupBy(
        *(DIMENSIONS[name]().alias(name) for name in dimensions)
    ).agg(
        *flight_counts(),
        F.count_if(exceeds_threshold).alias("late"),
        sum_where(exceeds_threshold, "dep_delay").alias("late_minutes"),
        sum_where(is_delayed(), largest_cause_minutes()).alias("cause_minutes"),
    )


def merge_delay_totals(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sum two :func:`aggregate_delay_totals` results that have the same dimensions."""
    dimensions = [name for name in left.columns if name in DIMENSIONS]
    return (
        left.unionByName(right)
        .groupBy(*dimensions)
        .agg(*sum_columns(*left.drop(*dimensions).columns))
    )


def subtract_delay_totals(totals: DataFrame, subset_totals: DataFrame) -> DataFrame:
    """Subtract the totals of a subset of flights from ``totals``, dropping groups with no flights left."""
    negated = subset_totals.withColumns(
        {name: -F.col(name) for name in subset_totals.columns if name not in DIMENSIONS}
    )
    return merge_delay_totals(totals, negated).where(F.col("flights") > 0)


def finish_top_carriers(totals: DataFrame, limit: int = TOP_CARRIERS) -> DataFrame:
    """Build :func:`top_carriers` from totals that include the carrier dimension."""
    return _carrier_delay_stats(totals).orderBy(*_carrier_sort_order()).limit(limit)


def finish_hourly_delays(totals: DataFrame) -> DataFrame:
    """Build :func:`hourly_delays` from totals that include ``dep_hour``."""
    return (
        _filter_delayed_groups(totals)
        .groupBy("dep_hour")
        .agg(F.sum("delayed").alias("delay_count"))
        .orderBy("dep_hour")
    )


def finish_distance_rate(totals: DataFrame) -> DataFrame:
    """Build :func:`distance_rate` from totals that include ``distance_group``."""
    return (
        totals.groupBy("distance_group")
        .agg(
            F.sum("delayed").alias("total_delayed"),
            F.sum("flights").alias("total_flights"),
        )
        .withColumn("delay_rate", percentage("total_delayed", "total_flights"))
        .orderBy(F.desc("delay_rate"), "distance_group")
    )


def finish_cause_breakdown(totals: DataFrame) -> DataFrame:
    """Build :func:`delay_cause_breakdown`, without percentages, from totals that include ``primary_delay_cause``."""
    return (
        _filter_delayed_groups(totals)
        .groupBy("primary_delay_cause")
        .agg(F.sum("cause_minutes").alias("total_delay_minutes"))
        .orderBy(*_cause_sort_order())
    )


def top_carriers(
    flights: DataFrame,
    limit: int = TOP_CARRIERS,
    late_threshold: float = LATE_THRESHOLD,
) -> DataFrame:
    """Return the top carriers by mean delay of late departures, descending; ties go to the lower carrier code."""
    late_flights = flights.where(exceeds("dep_delay", late_threshold))
    return finish_top_carriers(
        aggregate_delay_totals(late_flights, CARRIER, late_threshold=late_threshold),
        limit,
    )


def monthly_top_carriers(flights: DataFrame, limit: int = TOP_CARRIERS) -> DataFrame:
    """Compute :func:`top_carriers` per month, with each carrier's rank in ``position``."""
    monthly_stats = _carrier_delay_stats(
        aggregate_delay_totals(flights.where(is_late()), "month_start", CARRIER),
        "month_start",
    )
    ranked = top_per_group(monthly_stats, ["month_start"], _carrier_sort_order(), limit)
    return ranked.select(
        "month_start", "position", CARRIER, "avg_dep_delay_min", "total_delayed_flights"
    )


def hourly_delays(flights: DataFrame, midnight_as_zero: bool = False) -> DataFrame:
    """Count delayed flights per scheduled hour to show how delays build through the day.

    Hours with no delays are omitted. A departure at 2400 counts as hour 24 unless ``midnight_as_zero`` is set.
    """
    normalized = (
        flights.replace(2400, 0, "crs_dep_time") if midnight_as_zero else flights
    )
    return finish_hourly_delays(
        aggregate_delay_totals(normalized.where(is_delayed()), "dep_hour")
    )


def distance_rate(flights: DataFrame) -> DataFrame:
    """Return the percentage of delayed departures for short, medium and long flights, highest first."""
    return finish_distance_rate(aggregate_delay_totals(flights, "distance_group"))


def delay_cause_breakdown(flights: DataFrame) -> DataFrame:
    """Return delay minutes and share per primary cause, counting only each delayed flight's largest cause."""
    causes = finish_cause_breakdown(
        aggregate_delay_totals(flights.where(is_delayed()), "primary_delay_cause")
    )
    # The unpartitioned window is safe: it holds one row for each of the five causes.
    total_minutes = F.sum("total_delay_minutes").over(Window.partitionBy())
    shares = causes.withColumn(
        "percentage", percentage("total_delay_minutes", total_minutes)
    )
    return shares.orderBy(*_cause_sort_order())


def primary_delay_causes(flights: DataFrame) -> DataFrame:
    """Return each delayed flight with its largest cause, for drilling down from the cause report."""
    return flights.where(is_delayed()).select(
        "flight_id",
        "dep_delay",
        largest_cause_minutes().alias("max_delay_min"),
        primary_cause().alias("primary_delay_cause"),
    )


def _carrier_delay_stats(totals: DataFrame, *group_cols: str) -> DataFrame:
    return (
        totals.where(F.col("late") > 0)
        .groupBy(*group_cols, CARRIER)
        .agg(
            (F.sum("late_minutes") / F.sum("late")).alias("avg_dep_delay_min"),
            F.sum("late").alias("total_delayed_flights"),
        )
    )


def _carrier_sort_order() -> list[Column]:
    return [F.desc("avg_dep_delay_min"), F.asc(CARRIER)]


def _cause_sort_order() -> list[Column]:
    return [F.desc("total_delay_minutes"), F.asc("primary_delay_cause")]


def _filter_delayed_groups(totals: DataFrame) -> DataFrame:
    return totals.where(F.col("delayed") > 0)
