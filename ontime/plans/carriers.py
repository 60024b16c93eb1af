"""Carrier-level delay analyses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontime.functions.delays import (
    DELAY_THRESHOLD,
    LATE_THRESHOLD,
    exceeds,
    is_cancelled,
    is_delayed,
    is_known,
    is_late,
    minutes_or_zero,
    primary_cause,
)
from ontime.functions.measures import (
    delay_rate,
    flight_counts,
    mean_dep_delay,
    percentage,
    sum_where,
    has_multiple_values,
)
from ontime.functions.schedule import distance_group, month_start
from ontime.schema import CARRIER, CAUSES


def monthly_seasonality(flights: DataFrame) -> DataFrame:
    """Compute each carrier's monthly delay rate and its percentage-point change from the previous calendar month."""
    monthly_totals = flights.groupBy(CARRIER, month_start().alias("month_start")).agg(
        *flight_counts(), mean_dep_delay().alias("avg_dep_delay")
    )
    carrier_window = Window.partitionBy(CARRIER).orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(carrier_window) == F.add_months(
        "month_start", -1
    )
    rate_change = F.when(
        is_consecutive_month,
        F.col("delay_rate") - F.lag("delay_rate").over(carrier_window),
    )
    rates = monthly_totals.select(
        CARRIER, "month_start", "flights", "delayed", delay_rate(), "avg_dep_delay"
    )
    return rates.withColumn("rate_change", rate_change)


def carrier_scorecard(flights: DataFrame, carriers: DataFrame) -> DataFrame:
    """Summarize each carrier's volume, cancellations and delays, with the overall delay rate of its carrier type."""
    totals = flights.groupBy(CARRIER).agg(
        *flight_counts(),
        F.count_if(is_cancelled()).alias("cancelled"),
        F.avg(F.when(is_late(), F.col("dep_delay"))).alias("avg_dep_delay_min"),
    )
    has_type = F.isnotnull("carrier_type")
    # Carriers without a type each get their own window partition, so no partition exceeds the carrier lookup table.
    peer_window = Window.partitionBy("carrier_type", F.when(~has_type, F.col(CARRIER)))
    peer_rate = percentage(
        F.sum("delayed").over(peer_window), F.sum("flights").over(peer_window)
    )
    return totals.join(
        carriers, F.col(CARRIER) == F.col("carrier_code"), "left"
    ).select(
        CARRIER,
        "carrier_name",
        "carrier_type",
        "flights",
        "cancelled",
        delay_rate(),
        "avg_dep_delay_min",
        F.when(has_type, peer_rate).alias("peer_delay_rate"),
    )


def cause_minutes_by_carrier(flights: DataFrame) -> DataFrame:
    """Sum delay minutes by carrier and cause, both in total and for flights where it was the primary cause."""
    delayed_flights = flights.where(is_delayed()).select(
        CARRIER,
        primary_cause().alias("primary"),
        *(minutes_or_zero(column).alias(column) for column in CAUSES),
    )
    cause_aggs = [
        F.struct(
            F.lit(name).alias("cause"),
            F.count_if(F.col(column) > 0).alias("flights_affected"),
            F.sum(column).alias("all_minutes"),
            sum_where(F.col("primary") == name, column).alias("primary_minutes"),
        )
        for column, name in CAUSES.items()
    ]
    return (
        delayed_flights.groupBy(CARRIER)
        .agg(
            F.array(*cause_aggs).alias("causes"),
            sum(map(F.sum, CAUSES)).alias("carrier_minutes"),
        )
        .select(CARRIER, F.inline("causes"), "carrier_minutes")
        .withColumn("percentage", percentage("all_minutes", "carrier_minutes"))
        .drop("carrier_minutes")
    )


def departure_arrival_correlation(flights: DataFrame) -> DataFrame:
    """Compute the departure/arrival delay correlation and minutes recovered, by carrier and distance group."""
    # Computed manually because ``corr`` fails under ANSI mode when a column is constant.
    pearson = F.try_divide(
        F.covar_pop("dep_delay", "arr_delay"),
        F.stddev_pop("dep_delay") * F.stddev_pop("arr_delay"),
    )
    return (
        flights.where(is_known("dep_delay") & is_known("arr_delay"))
        .groupBy(CARRIER, distance_group().alias("distance_group"))
        .agg(
            F.count("*").alias("flights"),
            F.when(
                has_multiple_values("dep_delay") & has_multiple_values("arr_delay"),
                pearson,
            ).alias("correlation"),
            F.avg(F.col("dep_delay") - F.col("arr_delay")).alias(
                "avg_minutes_recovered"
            ),
            F.count_if(is_delayed() & ~is_delayed("arr_delay")).alias("recovered"),
        )
    )


def delay_rule_sensitivity(
    flights: DataFrame, thresholds: Sequence[int] = (LATE_THRESHOLD, DELAY_THRESHOLD)
) -> DataFrame:
    """Compute each carrier's delay rate per threshold, with missing delays either imputed as on time or dropped."""
    threshold_aggs = [
        F.struct(
            F.lit(threshold).alias("threshold"),
            F.count_if(exceeds("dep_delay", threshold)).alias("late"),
            F.avg(F.when(exceeds("dep_delay", threshold), F.col("dep_delay"))).alias(
                "avg_late_min"
            ),
        )
        for threshold in thresholds
    ]
    totals = flights.groupBy(CARRIER).agg(
        F.count("*").alias("flights"),
        F.count_if(~is_known("dep_delay")).alias("missing"),
        F.array(*threshold_aggs).alias("rules"),
    )
    return totals.select("*", F.inline("rules")).select(
        CARRIER,
        "threshold",
        "flights",
        "missing",
        "late",
        "avg_late_min",
        percentage("late", "flights").alias("rate_imputed"),
        percentage("late", F.col("flights") - F.col("missing")).alias("rate_dropped"),
    )
