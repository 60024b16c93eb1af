"""Delay propagation across an aircraft's daily rotation.

A *leg* is a non-cancelled flight with a tail number and a scheduled departure time; legs are ordered by
that time within each aircraft and day. A real aircraft flies only a few, but placeholder tail numbers can
produce heavily skewed groups, so legs are processed with :mod:`ontime.operators.ordering`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.functions.delays import (
    UNKNOWN_CAUSE,
    is_cancelled,
    is_delayed,
    largest_cause_minutes,
    minutes_or_zero,
    primary_cause,
)
from ontime.functions.measures import (
    delay_rate,
    flight_counts,
    mean_dep_delay,
    percentage,
)
from ontime.functions.schedule import flight_day, is_valid_hhmm, scheduled_minute
from ontime.operators.ordering import (
    OrderedGroups,
    distinct_in_order,
    max_of,
    min_of,
    row_count,
)
from ontime.plans.cleaning import filter_not_null

_AIRCRAFT_DAY = ["tail_num", "fl_day"]
_LEG_ORDER = ["crs_dep_time", "flight_id"]


def inbound_delay_carryover(flights: DataFrame) -> DataFrame:
    """Return each leg that departs from the previous leg's destination, with the inbound delay carried over."""
    delay_cols = (
        minutes_or_zero(name).alias(name)
        for name in ("dep_delay", "arr_delay", "late_aircraft_delay")
    )
    legs = _ordered_legs(flights, "origin", "dest", *delay_cols).with_preceding(
        inbound=max_of(_leg_struct("dest", "arr_delay"))
    )
    return legs.frame.where(_is_connecting_leg()).select(
        "flight_id",
        F.col("inbound.flight_id").alias("previous_flight_id"),
        F.col("inbound.arr_delay").alias("inbound_arr_delay"),
        "dep_delay",
        "late_aircraft_delay",
        _carryover_minutes().alias("carried_minutes"),
    )


def turnaround_buffer_effect(flights: DataFrame, bucket_minutes: int = 15) -> DataFrame:
    """Measure how much scheduled ground time keeps an inbound delay from propagating to the next departure.

    The buffer between two connecting legs is the time between their scheduled departures minus the first
    leg's air time. It is floored to a multiple of ``bucket_minutes`` and is negative for infeasible schedules.
    Each bucket reports the outbound delay rate after delayed and after on-time arrivals.
    """
    departure_minute = F.when(is_valid_hhmm(), scheduled_minute())
    arrival_minute = departure_minute + F.when(F.col("air_time") > 0, F.col("air_time"))
    delay_cols = (
        minutes_or_zero(name).alias(name) for name in ("dep_delay", "arr_delay")
    )
    legs = _ordered_legs(
        flights,
        "origin",
        "dest",
        departure_minute.alias("leaves_at"),
        arrival_minute.alias("lands_at"),
        *delay_cols
    )
    buffer = F.col("leaves_at") - F.col("inbound.lands_at")
    bucket = F.floor(buffer / bucket_minutes) * bucket_minutes
    inbound_delayed = is_delayed("inbound.arr_delay")
    return (
        legs.with_preceding(
            inbound=max_of(_leg_struct("dest", "arr_delay", "lands_at"))
        )
        .frame.where(_is_connecting_leg() & buffer.isNotNull())
        .groupBy(bucket.alias("buffer_minutes"))
        .agg(
            F.count("*").alias("turnarounds"),
            F.count_if(inbound_delayed).alias("delayed_inbounds"),
            percentage(
                F.count_if(inbound_delayed & is_delayed()), F.count_if(inbound_delayed)
            ).alias("rate_after_delayed"),
            percentage(
                F.count_if(~inbound_delayed & is_delayed()),
                F.count_if(~inbound_delayed),
            ).alias("rate_after_punctual"),
            F.avg(
                F.when(
                    inbound_delayed, F.col("inbound.arr_delay") - _carryover_minutes()
                )
            ).alias("avg_minutes_absorbed"),
        )
    )


def delay_by_leg_of_day(flights: DataFrame) -> DataFrame:
    """Aggregate delays by leg number within the aircraft's day and by whether the first leg was delayed."""
    legs = _ordered_legs(flights, "dep_delay").with_preceding(
        earlier_legs=row_count(), first=min_of(_leg_struct("dep_delay"))
    )
    started_late = F.when(F.isnull("first"), is_delayed()).otherwise(
        is_delayed("first.dep_delay")
    )
    leg_number = (F.col("earlier_legs") + 1).cast("int")
    return (
        legs.frame.groupBy(
            leg_number.alias("leg_number"), started_late.alias("started_late")
        )
        .agg(*flight_counts(), mean_dep_delay().alias("avg_dep_delay"))
        .select(
            "leg_number",
            "started_late",
            "flights",
            "delayed",
            delay_rate(),
            "avg_dep_delay",
        )
    )


def delay_chains(flights: DataFrame) -> DataFrame:
    """Find chains of consecutive legs that inherit late-aircraft delay, with each chain's root flight and cause.

    A leg's root is the latest preceding leg with no inherited delay, so chains of any length
    are found in a single pass.
    """
    cause = F.when(largest_cause_minutes() > 0, primary_cause()).otherwise(
        UNKNOWN_CAUSE
    )
    knock_on_delay = minutes_or_zero("late_aircraft_delay")
    legs = (
        _ordered_legs(
            flights,
            "origin",
            "dest",
            cause.alias("cause"),
            knock_on_delay.alias("knock_on"),
        )
        .with_preceding(inbound=max_of(_leg_struct("dest")))
        .with_columns(
            inherits=F.coalesce(
                _is_connecting_leg() & (F.col("knock_on") > 0), F.lit(False)
            )
        )
        .with_preceding(root=max_of(F.when(~F.col("inherits"), _leg_struct("cause"))))
    )
    # Aircraft and day are redundant in this key, but they match the existing partitioning and avoid a shuffle.
    chain_key = [
        *_AIRCRAFT_DAY,
        F.col("root.flight_id").alias("root_flight_id"),
        F.col("root.cause").alias("root_cause"),
    ]
    return (
        legs.frame.where("inherits")
        .groupBy(*chain_key)
        .agg(
            F.max(_leg_struct())["flight_id"].alias("last_flight_id"),
            F.count("*").alias("knock_on_flights"),
            F.sum("knock_on").alias("knock_on_minutes"),
        )
        .select(
            "root_flight_id",
            "last_flight_id",
            "root_cause",
            "knock_on_flights",
            "knock_on_minutes",
        )
    )


def infer_missing_airports(flights: DataFrame) -> DataFrame:
    """Infer ``implied_origin`` or ``implied_dest`` from the adjacent leg for legs with a null airport."""
    legs = (
        _ordered_legs(flights, "origin", "dest")
        .with_preceding(inbound=max_of(_leg_struct("dest")))
        .frame
    )
    is_origin_null = F.isnull("origin")
    return (
        legs.where(
            F.isnotnull("inbound") & (is_origin_null != F.isnull("inbound.dest"))
        )
        .groupBy(
            F.when(is_origin_null, F.col("flight_id"))
            .otherwise(F.col("inbound.flight_id"))
            .alias("flight_id")
        )
        .agg(
            F.max("inbound.dest").alias("implied_origin"),
            F.max("origin").alias("implied_dest"),
        )
    )


def _ordered_legs(flights: DataFrame, *extra_cols: Column | str) -> OrderedGroups:
    operated_flights = filter_not_null(flights, "tail_num", "crs_dep_time").where(
        ~is_cancelled()
    )
    legs = operated_flights.select(
        "tail_num", flight_day().alias("fl_day"), *_LEG_ORDER, *extra_cols
    )
    return distinct_in_order(legs, _AIRCRAFT_DAY, _LEG_ORDER)


def _leg_struct(*extra_cols: str) -> Column:
    """Pack the sort key and ``extra_cols`` into a struct that sorts in leg order."""
    return F.struct(*_LEG_ORDER, *extra_cols)


def _is_connecting_leg() -> Column:
    return F.col("inbound.dest") == F.col("origin")


def _carryover_minutes() -> Column:
    return F.greatest(F.least("inbound.arr_delay", "dep_delay"), F.lit(0.0))
