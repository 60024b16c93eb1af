"""Reconcile the live movement feed against the flights that carriers report later."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.functions.clock import date_literal
from ontime.functions.delays import is_cancelled, nan_to_null
from ontime.functions.messages import ARRIVED, DEPARTED, latest_delay
from ontime.functions.schedule import flight_day
from ontime.operators.joins import join_lookup
from ontime.operators.materialize import materialize
from ontime.operators.selection import deduplicate_by_key


def feed_reconciliation(
    flights: DataFrame, events: DataFrame, tolerance_minutes: float = 1.0
) -> DataFrame:
    """Measure the feed's daily completeness and accuracy, to assess the reliability of its live metrics.

    ``silent_flights`` counts the day's reported ``flights`` that have no events. A departure or arrival is
    missing if a non-cancelled flight reports its delay but no event does. ``differing_delays`` counts departure
    delays that differ by more than ``tolerance_minutes``. ``unknown_flights`` have events but no report and are
    counted on the date of their first event. Days with no events still get a row if they fall within the feed's
    date range. Outside that range, only flights with events are counted.
    """
    events_by_flight = events.groupBy("flight_id").agg(
        F.min(F.to_date("event_time")).alias("first_heard"),
        latest_delay(DEPARTED).alias("live_dep_delay"),
        latest_delay(ARRIVED).alias("live_arr_delay"),
    )
    first_day, last_day = events.select(
        F.to_date(F.min("event_time")), F.to_date(F.max("event_time"))
    ).first()
    feed_flights = materialize(events_by_flight)
    is_covered = flight_day().between(
        date_literal(first_day), date_literal(last_day)
    ) | F.isnotnull("first_heard")
    covered = join_lookup(
        flights, feed_flights.select("flight_id", "first_heard"), ["flight_id"]
    ).where(is_covered)
    reported_flights = covered.select(
        "flight_id",
        flight_day().alias("reported_day"),
        *(
            F.when(~is_cancelled(), nan_to_null(column)).alias(column)
            for column in ("dep_delay", "arr_delay")
        ),
    )
    delays_differ = (
        F.abs(F.col("dep_delay") - F.col("live_dep_delay")) > tolerance_minutes
    )
    return (
        deduplicate_by_key(reported_flights, "flight_id")
        .join(feed_flights.frame, "flight_id", "full")
        .groupBy(F.coalesce("reported_day", "first_heard").alias("fl_day"))
        .agg(
            F.count("reported_day").alias("flights"),
            F.count_if(F.isnull("first_heard")).alias("silent_flights"),
            F.count_if(F.isnotnull("dep_delay") & F.isnull("live_dep_delay")).alias(
                "missing_departures"
            ),
            F.count_if(F.isnotnull("arr_delay") & F.isnull("live_arr_delay")).alias(
                "missing_arrivals"
            ),
            F.count_if(delays_differ).alias("differing_delays"),
            F.count_if(F.isnull("reported_day")).alias("unknown_flights"),
        )
    )
