"""Network-wide summaries for charts and drill-down."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.functions.delays import is_delayed, minutes_or_zero
from ontime.functions.measures import (
    delay_rate,
    flight_counts,
    sum_columns,
    weighted_mean,
)
from ontime.functions.schedule import dep_hour
from ontime.operators.quantiles import MEDIAN, quantile, with_cumulative_counts
from ontime.schema import CARRIER


def hourly_delay_severity(flights: DataFrame) -> DataFrame:
    """Compute each hour's delay rate and mean and exact median delay, to separate traffic volume from severity."""
    delay = F.when(is_delayed(), F.col("dep_delay"))
    histogram = flights.groupBy(dep_hour().alias("dep_hour"), delay.alias("delay")).agg(
        *flight_counts()
    )
    return (
        with_cumulative_counts(histogram, ["dep_hour"], "delay", "delayed")
        .groupBy("dep_hour")
        .agg(
            *sum_columns("flights", "delayed"),
            weighted_mean("delay", "delayed").alias("avg_delay_min"),
            quantile("delay", MEDIAN).alias("median_delay_min"),
        )
        .select(
            "dep_hour",
            "flights",
            "delayed",
            delay_rate(),
            "avg_delay_min",
            "median_delay_min",
        )
    )


def delay_summary_cube(flights: DataFrame) -> DataFrame:
    """Compute delay totals for every combination of carrier, origin and month, with all subtotals.

    ``rolled_up`` is the grouping ID bitmask (carrier = 4, origin = 2, month = 1), which distinguishes
    subtotals from null dimension values. The cube runs on pre-aggregated totals rather than individual flights.
    """
    dimensions = [CARRIER, "origin", "fl_month"]
    base_totals = (
        flights.withColumn("fl_month", F.month("fl_date"))
        .groupBy(*dimensions)
        .agg(*flight_counts(), F.sum(minutes_or_zero("dep_delay")).alias("minutes"))
    )
    cube = base_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *sum_columns("flights", "delayed", "minutes"),
    )
    avg_delay = F.col("minutes") / F.col("flights")
    return cube.select(
        "rolled_up",
        *dimensions,
        "flights",
        "delayed",
        delay_rate(),
        avg_delay.alias("avg_dep_delay"),
    )
