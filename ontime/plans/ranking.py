"""Statistical stability of the worst-carrier ranking."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.functions.delays import is_late
from ontime.operators.ordering import in_order, sum_of
from ontime.operators.selection import deduplicate_by_key
from ontime.schema import CARRIER

# Z-score for a two-sided 95% confidence interval.
_Z_SCORE_95 = 1.96

# Interval point types, in tie-break order for the descending sweep, so that touching intervals count as overlapping.
_UPPER, _MEAN, _LOWER = range(3)


def carrier_rank_stability(flights: DataFrame, min_flights: int = 30) -> DataFrame:
    """Compute each carrier's rank (``position``) by mean delay of late departures, and its plausible rank range.

    A misspelt code with few flights can top the ranking by chance. Flights are deduplicated, and carriers with
    at least ``min_flights`` late flights get a 95% confidence interval. ``first_position`` and ``last_position``
    exclude only the ranks of carriers whose intervals lie entirely above or below the carrier's own; a carrier
    without an interval could hold any rank. A single sweep over the endpoints avoids pairwise comparisons.
    """
    late_flights = deduplicate_by_key(
        flights.where(is_late()).select("flight_id", CARRIER, "dep_delay"), "flight_id"
    )
    count, mean = F.count("*"), F.avg("dep_delay")
    margin = F.when(
        count >= min_flights, _Z_SCORE_95 * F.stddev_samp("dep_delay") / F.sqrt(count)
    )
    carrier_stats = late_flights.groupBy(CARRIER).agg(
        count.alias("late_flights"),
        mean.alias("avg_dep_delay_min"),
        (mean - margin).alias("lower_bound"),
        (mean + margin).alias("upper_bound"),
    )
    point_values = F.array(
        F.coalesce("upper_bound", F.lit(float("inf"))),
        "avg_dep_delay_min",
        F.coalesce("lower_bound", F.lit(float("-inf"))),
    )
    points = carrier_stats.select(
        "*", F.posexplode(point_values).alias("point", "minutes")
    )
    sweep = in_order(points, [], [F.desc("minutes"), "point", CARRIER]).with_preceding(
        **{
            f"passed_{point}": sum_of((F.col("point") == point).cast("int"))
            for point in (_UPPER, _MEAN, _LOWER)
        }
    )

    def count_preceding(point_type: int, before: int) -> Column:
        return F.max(F.when(F.col("point") == before, F.col(f"passed_{point_type}")))

    return sweep.frame.groupBy(carrier_stats.columns).agg(
        (count_preceding(_MEAN, before=_MEAN) + 1).alias("position"),
        (count_preceding(_LOWER, before=_UPPER) + 1).alias("first_position"),
        count_preceding(_UPPER, before=_LOWER).alias("last_position"),
    )
