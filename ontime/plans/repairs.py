"""Repair codes, airports and distances that would cause reports and models to drop or misclassify a flight."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.operators.joins import join_lookup
from ontime.operators.materialize import materialize, measure
from ontime.operators.selection import top_per_group
from ontime.plans.cleaning import filter_not_null
from ontime.plans.rotations import infer_missing_airports
from ontime.plans.routes import ROUTE
from ontime.schema import CARRIER

REPAIRED_COLUMNS = (CARRIER, "origin", "dest", "distance")
ORIGINAL_VALUES = "given"


def repair_flights(
    flights: DataFrame, airports: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Repair a stored table of deduplicated flights, preserving the four original values in the ``given`` struct.

    1. Fill null carriers from ``unique_carrier``. Trim and upper-case unknown codes if that yields a known code.
    2. Infer null airports from the aircraft's adjacent leg.
    3. Replace null or non-positive distances with the route's mode, breaking ties by the smallest distance.
    """
    repaired = flights.withColumns(
        {
            ORIGINAL_VALUES: F.struct(*REPAIRED_COLUMNS),
            CARRIER: F.coalesce(CARRIER, "unique_carrier"),
        }
    )
    repaired = _normalize_codes(repaired, CARRIER, carriers.select("carrier_code"))
    for airport_col in ROUTE:
        repaired = _normalize_codes(
            repaired, airport_col, airports.select("airport_code")
        )

    imputed_airports = {
        airport_col: F.coalesce(airport_col, f"implied_{airport_col}")
        for airport_col in ROUTE
    }
    repaired = join_lookup(
        repaired, materialize(infer_missing_airports(repaired)), ["flight_id"]
    ).withColumns(imputed_airports)

    is_valid_distance = F.col("distance") > 0
    distance_counts = (
        filter_not_null(repaired, *ROUTE)
        .where(is_valid_distance)
        .groupBy(*ROUTE, F.col("distance").alias("usual"))
        .count()
    )
    distance_modes = materialize(
        top_per_group(distance_counts, ROUTE, [F.desc("count"), "usual"], 1).select(
            *ROUTE, "usual"
        )
    )
    distance = F.coalesce(
        F.when(is_valid_distance, F.col("distance")), "usual", "distance"
    )
    return (
        join_lookup(repaired, distance_modes, ROUTE)
        .withColumn("distance", distance)
        .select(*flights.columns, ORIGINAL_VALUES)
    )


def changed_values() -> Column:
    """Return a repaired flight's changes as an array of (``column_name``, ``old_value``, ``new_value``) structs."""
    values = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(ORIGINAL_VALUES)[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in REPAIRED_COLUMNS
    )
    return F.filter(
        F.array(*values), lambda value: ~F.equal_null(value.old_value, value.new_value)
    )


def _normalize_codes(
    flights: DataFrame, column: str, valid_codes: DataFrame
) -> DataFrame:
    lookup = measure(valid_codes.toDF("code"))
    code = F.col("code")
    normalized = flights.withColumn(
        "tidied", F.translate(F.trim(column), ascii_lowercase, ascii_uppercase)
    )
    with_exact_match = join_lookup(
        normalized, lookup.select(code.alias(column), code.alias("listed")), [column]
    )
    with_normalized_match = join_lookup(
        with_exact_match,
        lookup.select(code.alias("tidied"), code.alias("listed_tidied")),
        ["tidied"],
    )
    return with_normalized_match.withColumn(
        column, F.coalesce("listed", "listed_tidied", column)
    ).select(flights.columns)
