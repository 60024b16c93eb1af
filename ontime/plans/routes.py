"""Delay and air time metrics by route. Routes are directional."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontime.functions.delays import is_late
from ontime.functions.measures import (
    delay_rate,
    flight_counts,
    mean_dep_delay,
    percentage,
    sum_columns,
    weighted_mean,
)
from ontime.functions.schedule import distance_group, month_start
from ontime.operators.joins import join_lookup
from ontime.operators.materialize import measure
from ontime.operators.quantiles import MEDIAN, quantile, with_cumulative_counts
from ontime.operators.selection import top_per_group
from ontime.plans.cleaning import filter_not_null, filter_complete_routes
from ontime.schema import CARRIER

ROUTE = ["origin", "dest"]
UNKNOWN_CLASS = "unknown"


def route_report(flights: DataFrame) -> DataFrame:
    """Compute flight count, delayed count and mean departure delay per route, carrier and month."""
    return (
        filter_not_null(flights, *ROUTE)
        .groupBy(*ROUTE, CARRIER, month_start().alias("month_start"))
        .agg(*flight_counts(), mean_dep_delay().alias("avg_dep_delay"))
    )


def worst_routes_per_carrier(flights: DataFrame, limit: int = 10) -> DataFrame:
    """Return each carrier's top routes by late departure minutes, with their share of the carrier's total.

    The carrier total passes through the ranking as a subtotal row, so the flights are scanned once and
    the share is computed over at most ``limit + 1`` rows per carrier.
    """
    routes = (
        filter_complete_routes(flights)
        .where(is_late())
        .groupBy(CARRIER, *ROUTE)
        .agg(
            F.count("*").alias("late_flights"), F.sum("dep_delay").alias("late_minutes")
        )
    )
    with_totals = (
        routes.groupingSets([[CARRIER, *ROUTE], [CARRIER]], CARRIER, *ROUTE)
        .agg(*sum_columns("late_flights", "late_minutes"))
        .withColumn("is_route", F.isnotnull("origin"))
    )
    ranked = top_per_group(
        with_totals, [CARRIER, "is_route"], [F.desc("late_minutes"), *ROUTE], limit
    )
    carrier_minutes = F.max("late_minutes").over(Window.partitionBy(CARRIER))
    return (
        ranked.withColumn("minutes_share", percentage("late_minutes", carrier_minutes))
        .where("is_route")
        .withColumn("avg_dep_delay_min", F.col("late_minutes") / F.col("late_flights"))
        .select(
            CARRIER,
            "position",
            *ROUTE,
            "late_flights",
            "late_minutes",
            "avg_dep_delay_min",
            "minutes_share",
        )
    )


def hub_pair_delay_rates(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute delay rates by origin hub class, destination hub class and distance group.

    This shows whether hub traffic explains the distance report. Flights are pre-aggregated by route
    before the airport lookup join.
    """
    routes = flights.groupBy(*ROUTE, distance_group().alias("distance_group")).agg(
        *flight_counts()
    )
    hub_classes = measure(airports.select("airport_code", "hub_class"))
    for airport_col in ROUTE:
        lookup = hub_classes.select(
            F.col("airport_code").alias(airport_col),
            F.col("hub_class").alias(f"{airport_col}_class"),
        )
        routes = join_lookup(routes, lookup, [airport_col])
    return (
        routes.fillna(UNKNOWN_CLASS, ["origin_class", "dest_class"])
        .groupBy("origin_class", "dest_class", "distance_group")
        .agg(*sum_columns("flights", "delayed"))
        .select("*", delay_rate())
    )


def air_time_profile(flights: DataFrame) -> DataFrame:
    """Compute the exact minimum, median, 90th-percentile, maximum and mean air time per route."""
    histogram = (
        filter_not_null(flights, *ROUTE)
        .where(F.col("air_time") > 0)
        .groupBy(*ROUTE, "air_time")
        .agg(F.count("*").alias("flights"))
    )
    return (
        with_cumulative_counts(histogram, ROUTE, "air_time", "flights")
        .groupBy(*ROUTE)
        .agg(
            *sum_columns("flights"),
            F.min("air_time").alias("min_air_time"),
            quantile("air_time", MEDIAN).alias("median_air_time"),
            quantile("air_time", Fraction(9, 10)).alias("p90_air_time"),
            F.max("air_time").alias("max_air_time"),
            weighted_mean("air_time", "flights").alias("avg_air_time"),
        )
    )
