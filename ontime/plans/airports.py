"""Congestion and disruption metrics per airport."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontime.functions.delays import is_cancelled, is_delayed, is_known, minutes_or_zero
from ontime.functions.measures import (
    delay_rate,
    flight_counts,
    mean_dep_delay,
    sum_columns,
)
from ontime.functions.schedule import (
    MINUTES_PER_DAY,
    flight_day,
    is_valid_hhmm,
    scheduled_minute,
)
from ontime.operators.joins import join_lookup
from ontime.operators.materialize import checkpoint, materialize
from ontime.operators.pagerank import pagerank
from ontime.operators.quantiles import quantile, with_cumulative_counts
from ontime.operators.selection import deduplicate_by_key
from ontime.plans.cleaning import filter_not_null, filter_complete_routes


def origin_avg_delay(flights: DataFrame) -> DataFrame:
    """Measure each airport's congestion as the mean departure delay of its flights with complete route codes."""
    return (
        filter_complete_routes(flights)
        .groupBy("origin")
        .agg(F.count("*").alias("flights"), mean_dep_delay().alias("avg_delay_origin"))
    )


def origin_history_avg_delay(flights: DataFrame) -> DataFrame:
    """Return each flight with its origin's mean delay over strictly earlier days, which avoids target leakage.

    The running mean is computed over daily aggregates per airport and then joined back to the flights.
    """
    valid_flights = filter_complete_routes(flights).withColumn("fl_day", flight_day())
    daily_totals = valid_flights.groupBy("origin", "fl_day").agg(
        F.count("*").alias("flights"),
        F.sum(minutes_or_zero("dep_delay")).alias("minutes"),
    )
    history_window = (
        Window.partitionBy("origin")
        .orderBy("fl_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history_flights = F.sum("flights").over(history_window)
    history = daily_totals.select(
        "origin",
        "fl_day",
        F.zeroifnull(history_flights).alias("history_flights"),
        (F.sum("minutes").over(history_window) / history_flights).alias(
            "history_avg_delay"
        ),
    )
    departures = deduplicate_by_key(
        valid_flights.select("flight_id", "origin", "fl_day"), "flight_id"
    )
    return join_lookup(departures, materialize(history), ["origin", "fl_day"])


def departure_congestion(flights: DataFrame, within_minutes: int = 30) -> DataFrame:
    """Compute each airport's delay rate by the number of other departures scheduled ``within_minutes`` of a flight.

    Flights are counted per airport and scheduled minute. Nearby departures are the difference between two
    running totals of those counts, which avoids a self-join. The totals are partitioned by day, so a minute
    near midnight is replicated into the adjacent day, where it counts towards the totals but is not output.
    """
    valid_flights = filter_not_null(flights, "origin").where(is_valid_hhmm())
    departures = valid_flights.select(
        "flight_id", "origin", scheduled_minute().alias("minute"), "dep_delay"
    )

    def get_day_index(offset_minutes: int) -> Column:
        return F.floor((F.col("minute") + offset_minutes) / MINUTES_PER_DAY)

    def count_flights_up_to(offset_minutes: int) -> Column:
        day_window = Window.partitionBy("origin", "day").orderBy("minute")
        return F.zeroifnull(
            F.sum("flights").over(
                day_window.rangeBetween(Window.unboundedPreceding, offset_minutes)
            )
        )

    return (
        deduplicate_by_key(departures, "flight_id")
        .groupBy("origin", "minute")
        .agg(*flight_counts())
        .withColumn(
            "day",
            F.explode(
                F.sequence(
                    get_day_index(-within_minutes), get_day_index(within_minutes)
                )
            ),
        )
        .withColumn(
            "nearby_departures",
            count_flights_up_to(within_minutes)
            - count_flights_up_to(-within_minutes - 1)
            - 1,
        )
        .where(F.col("day") == get_day_index(0))
        .groupBy("origin", "nearby_departures")
        .agg(*sum_columns("flights", "delayed"))
        .select("*", delay_rate())
    )


def airport_disruption_days(
    flights: DataFrame,
    lookback_days: int = 28,
    min_delayed: int = 3,
    rate_factor: int = 2,
) -> DataFrame:
    """Return daily counts per airport, flagging delay rates of at least ``rate_factor`` times the lookback rate."""
    daily_counts = (
        filter_not_null(flights, "origin")
        .groupBy("origin", flight_day().alias("fl_day"))
        .agg(*flight_counts(), F.count_if(is_cancelled()).alias("cancelled"))
    )
    lookback_window = (
        Window.partitionBy("origin")
        .orderBy(F.unix_date("fl_day"))
        .rangeBetween(-lookback_days, -1)
    )
    prior_counts = {
        f"prior_{name}": F.zeroifnull(F.sum(name).over(lookback_window))
        for name in ("flights", "delayed")
    }
    # Compare the two rates by cross-multiplying, using decimals to avoid rounding and overflow.
    delayed, prior_delayed = (
        F.col(name).cast("decimal(19, 0)") for name in ("delayed", "prior_delayed")
    )
    is_rate_spike = delayed * F.col("prior_flights") >= prior_delayed * (
        F.col("flights") * rate_factor
    )
    is_disrupted = (
        (F.col("delayed") >= min_delayed) & (F.col("prior_flights") > 0) & is_rate_spike
    )
    return daily_counts.withColumns(prior_counts).withColumn(
        "is_disrupted", is_disrupted
    )


def airport_delay_influence(flights: DataFrame) -> DataFrame:
    """Measure how much delay each airport propagates through the network, directly and via other airports.

    ``influence`` is the PageRank of the reversed delay graph: each flight that both departed and
    arrived late contributes an edge from its destination to its origin.
    """
    late_flights = flights.where(
        (F.col("origin") != F.col("dest")) & is_delayed() & is_delayed("arr_delay")
    )
    edges = checkpoint(
        late_flights.groupBy(
            F.col("dest").alias("source"), F.col("origin").alias("target")
        ).agg(F.count("*").alias("weight"))
    )
    outbound = edges.select("target", "weight", F.lit(0))
    inbound = edges.select("source", F.lit(0), "weight")
    traffic = outbound.union(inbound).toDF("airport", "late_sent", "late_received")
    ranks = pagerank(edges).toDF("airport", "influence")
    return (
        traffic.groupBy("airport")
        .agg(*sum_columns("late_sent", "late_received"))
        .join(ranks, "airport")
    )


def approx_delay_percentiles(flights: DataFrame) -> DataFrame:
    """Compute each airport's median, 90th and 99th percentile of departure delay.

    Delays have low cardinality, so value counts are cheaper than a sketch and give exact results.
    """
    counts = (
        filter_not_null(flights, "origin")
        .where(is_known("dep_delay"))
        .groupBy("origin", "dep_delay")
        .count()
    )
    percentiles = (
        quantile("dep_delay", Fraction(percent, 100)).alias(f"p{percent}")
        for percent in (50, 90, 99)
    )
    cumulative = with_cumulative_counts(counts, ["origin"], "dep_delay", "count")
    return cumulative.groupBy("origin").agg(
        F.sum("count").alias("flights"), *percentiles
    )


def approx_delayed_aircraft(flights: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct delayed aircraft per airport and month, plus an airport total in the row with a null month.

    Flights are pre-aggregated per aircraft because Spark sorts its input rows when building many sketches.
    The monthly HyperLogLog sketches are merged for the total, so the flights are read only once.
    The default sketch size has a standard error below 1%.
    """
    # Hash tail numbers first because the sketch would skip empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("tail_num"), sketch_bits)
    monthly_sketches = (
        filter_not_null(flights, "origin", "tail_num")
        .where(is_delayed())
        .groupBy("origin", F.month("fl_date").alias("fl_month"), "tail_num")
        .count()
        .groupBy("origin", "fl_month")
        .agg(F.sum("count").alias("delayed_flights"), sketch.alias("sketch"))
    )
    return monthly_sketches.groupingSets(
        [["origin", "fl_month"], ["origin"]], "origin", "fl_month"
    ).agg(
        *sum_columns("delayed_flights"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("aircraft"),
    )
