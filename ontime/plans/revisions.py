"""Select the latest correction per flight and measure the impact of corrections on carrier metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.functions.delays import is_delayed, minutes_or_zero
from ontime.functions.measures import sum_where
from ontime.operators.joins import join_distinct
from ontime.operators.materialize import materialize
from ontime.operators.selection import top_per_group
from ontime.schema import CARRIER, FLIGHT_CORRECTIONS

# Sort key for a flight's corrections; the highest value takes precedence.
PRECEDENCE = ("issued_at", "correction_id")


def to_baseline_corrections(flights: DataFrame) -> DataFrame:
    """Convert flight rows to baseline corrections, which any real correction supersedes."""
    null_precedence_cols = {
        name: F.lit(None).cast(FLIGHT_CORRECTIONS[name].dataType) for name in PRECEDENCE
    }
    return flights.withColumns({**null_precedence_cols, "is_deleted": F.lit(False)})


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each flight."""
    return top_per_group(
        corrections, ["flight_id"], [F.desc(name) for name in PRECEDENCE], 1
    ).drop("position")


def get_unapplied_corrections(corrections: DataFrame, applied: DataFrame) -> DataFrame:
    """Return each flight's latest correction, unless ``applied`` already contains it or a newer one.

    ``applied`` must have one row per flight. The ``replaced`` column holds that row, or null if there is none.
    All of ``applied`` is joined, so pass only the rows of the corrected flights.
    """
    latest = get_latest_corrections(corrections)
    existing = applied.select("flight_id", F.struct("*").alias("replaced")).hint(
        "merge"
    )
    is_newer = F.struct(*PRECEDENCE) > F.struct(
        *(f"replaced.{name}" for name in PRECEDENCE)
    )
    return latest.join(existing, "flight_id", "left").where(
        F.isnull("replaced") | is_newer
    )


def correction_impact(flights: DataFrame, corrections: DataFrame) -> DataFrame:
    """Summarize each carrier's corrections to show whether they are biased towards making flights on time.

    A corrected flight is ``revised``, ``added`` if it had not been reported, or ``withdrawn``. It is attributed
    to the carrier that first reported it, falling back to the correction's carrier. The last three columns
    compare the revised flights with their original records.
    """
    columns = ("flight_id", CARRIER, "dep_delay")
    latest = materialize(
        get_latest_corrections(corrections).select(*columns, "is_deleted")
    )
    originals = join_distinct(
        flights.select(*columns), latest.select("flight_id"), "flight_id"
    )
    was_reported = F.isnotnull("first")
    is_deleted = F.col("is_deleted")
    is_revised = was_reported & ~is_deleted
    was_delayed = is_delayed("first.dep_delay")
    delay_change = minutes_or_zero("dep_delay") - minutes_or_zero("first.dep_delay")
    return (
        latest.frame.join(
            originals.select("flight_id", F.struct("*").alias("first")),
            "flight_id",
            "left",
        )
        .where(was_reported | ~is_deleted)
        .groupBy(
            F.when(was_reported, F.col(f"first.{CARRIER}"))
            .otherwise(F.col(CARRIER))
            .alias(CARRIER)
        )
        .agg(
            F.count_if(is_revised).alias("revised"),
            F.count_if(~was_reported).alias("added"),
            F.count_if(is_deleted).alias("withdrawn"),
            F.count_if(is_revised & was_delayed & ~is_delayed()).alias(
                "became_on_time"
            ),
            F.count_if(is_revised & ~was_delayed & is_delayed()).alias(
                "became_delayed"
            ),
            sum_where(is_revised, delay_change).alias("minutes_change"),
        )
    )
