"""Schedule padding and connection analyses based on each flight's latest departure and arrival events.

Times are computed in microseconds, so whole and half minutes are represented exactly.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.functions.clock import to_timestamp_ltz
from ontime.functions.delays import DELAY_THRESHOLD, is_known
from ontime.functions.measures import percentage, sum_columns
from ontime.functions.messages import ARRIVED, DEPARTED, is_event_type, latest_value
from ontime.operators.joins import join_distinct, join_lookup
from ontime.operators.materialize import checkpoint, materialize
from ontime.operators.quantiles import quantile, with_cumulative_counts
from ontime.operators.range_counts import count_in_ranges
from ontime.plans.cleaning import ROUTE_CODES, filter_not_null, filter_complete_routes
from ontime.plans.routes import ROUTE
from ontime.schema import CARRIER

_MICROS_PER_MINUTE = 60_000_000
_UNIMPEDED_QUANTILE = Fraction(1, 10)
_HUB_KEYS = ("airport", CARRIER)


def schedule_padding(flights: DataFrame, events: DataFrame) -> DataFrame:
    """Compute schedule padding by carrier and route, and count arrivals that are on time only because of it.

    A route's unimpeded duration is the 10th percentile of actual durations across all carriers. A flight's
    padding is its planned duration minus the unimpeded duration. ``hidden_late`` counts on-time arrivals
    that would be delayed without their padding.
    """
    actual, planned = (
        F.col(f"arrival.{field}") - F.col(f"departure.{field}")
        for field in ("actual", "planned")
    )
    movements = _get_latest_movements(events).where((actual > 0) & (planned > 0))
    durations = movements.select(
        "flight_id",
        actual.alias("actual"),
        planned.alias("planned"),
        "arrival.delay_minutes",
    )
    routes = filter_complete_routes(flights).select("flight_id", *ROUTE_CODES)
    route_durations = checkpoint(
        join_distinct(routes, materialize(durations), "flight_id")
    )

    histogram = with_cumulative_counts(
        route_durations.groupBy(*ROUTE, "actual").count(), ROUTE, "actual", "count"
    )
    unimpeded = materialize(
        histogram.groupBy(*ROUTE).agg(
            quantile("actual", _UNIMPEDED_QUANTILE).alias("unimpeded")
        )
    )
    padding = F.col("planned") - F.col("unimpeded")
    on_time_margin = (DELAY_THRESHOLD - F.col("delay_minutes")) * _MICROS_PER_MINUTE
    return (
        join_lookup(route_durations, unimpeded, ROUTE)
        .groupBy(CARRIER, *ROUTE)
        .agg(
            F.count("*").alias("flights"),
            F.avg(F.col("planned") / _MICROS_PER_MINUTE).alias("avg_planned_minutes"),
            F.avg(F.col("actual") / _MICROS_PER_MINUTE).alias("avg_actual_minutes"),
            F.min(F.col("unimpeded") / _MICROS_PER_MINUTE).alias("unimpeded_minutes"),
            F.avg(padding / _MICROS_PER_MINUTE).alias("avg_padding_minutes"),
            F.count_if((on_time_margin >= 0) & (padding > on_time_margin)).alias(
                "hidden_late"
            ),
        )
    )


def missed_connections(
    events: DataFrame, min_minutes: int = 30, max_minutes: int = 180
) -> DataFrame:
    """Count planned and missed connections by airport and carrier.

    An arrival connects to the carrier's other departures that are planned ``min_minutes`` to ``max_minutes``
    after it. A connection is missed if the actual departure is less than ``min_minutes`` after the actual
    arrival. Arrival/departure pairs are counted without being materialized.
    """
    movements = checkpoint(_get_latest_movements(events, *_HUB_KEYS))

    def offset_arrival_time(time_field: str, minutes: int) -> Column:
        return F.col(f"arrival.{time_field}") + minutes * _MICROS_PER_MINUTE

    planned_dep = F.col("departure.planned")
    actual_dep = F.col("departure.actual")
    range_start, range_end = (
        offset_arrival_time("planned", minutes)
        for minutes in (min_minutes, max_minutes)
    )
    cutoff = offset_arrival_time("actual", min_minutes)

    def select_hub_movements(movement_type: str, **columns: Column) -> DataFrame:
        aliased = (
            column.alias(name)
            for name, column in {"id": F.col("flight_id"), **columns}.items()
        )
        return filter_not_null(
            movements.select(
                *(f"{movement_type}.{key}" for key in _HUB_KEYS), *aliased
            ),
            *_HUB_KEYS,
        )

    same_airport, same_carrier = (
        F.col(f"departure.{key}") == F.col(f"arrival.{key}") for key in _HUB_KEYS
    )
    is_self_match = (
        same_airport & same_carrier & planned_dep.between(range_start, range_end)
    )
    self_matches, self_misses = (
        F.when(condition, 1).otherwise(0)
        for condition in (is_self_match, is_self_match & (actual_dep < cutoff))
    )
    arrivals = select_hub_movements(
        "arrival",
        x_from=range_start,
        x_to=range_end,
        y=cutoff,
        own=self_matches,
        own_missed=self_misses,
    )
    departures = select_hub_movements("departure", x=planned_dep, y=actual_dep)
    return (
        count_in_ranges(
            departures,
            filter_not_null(arrivals, "id"),
            _HUB_KEYS,
            keep=[*_HUB_KEYS, "own", "own_missed"],
        )
        .withColumns(
            {
                "connections": F.col("points") - F.col("own"),
                "missed": F.col("below") - F.col("own_missed"),
            }
        )
        .where(F.col("connections") > 0)
        .groupBy(*_HUB_KEYS)
        .agg(
            *sum_columns("connections", "missed"),
            percentage(F.sum("missed"), F.sum("connections")).alias("missed_rate"),
            F.count_if(F.col("missed") > 0).alias("arrivals_affected"),
        )
    )


def _get_latest_movements(events: DataFrame, *codes: str) -> DataFrame:
    """Return each flight's latest ``departure`` and ``arrival`` with a known delay.

    Each struct holds the delay, the actual and planned times, and the requested ``codes``. Spark cannot prune
    an aggregated struct, so only required fields are aggregated and the times are derived after the shuffle.
    """
    fields = [*codes, "delay_minutes"]
    airport = F.when(is_event_type(DEPARTED), F.col("origin")).otherwise(F.col("dest"))

    def build_movement_struct(movement_type: str) -> Column:
        actual = F.unix_micros(f"{movement_type}.event_time")
        planned = actual - F.col(f"{movement_type}.delay_minutes") * _MICROS_PER_MINUTE
        return F.struct(
            *(f"{movement_type}.{name}" for name in fields),
            actual.alias("actual"),
            planned.alias("planned"),
        )

    return (
        events.where(is_event_type(DEPARTED, ARRIVED) & is_known("delay_minutes"))
        .withColumns({"airport": airport, "event_time": to_timestamp_ltz("event_time")})
        .groupBy("flight_id")
        .agg(
            latest_value(fields, is_event_type(DEPARTED)).alias("departure"),
            latest_value(fields, is_event_type(ARRIVED)).alias("arrival"),
        )
        .withColumns(
            {
                movement_type: build_movement_struct(movement_type)
                for movement_type in ("departure", "arrival")
            }
        )
    )
