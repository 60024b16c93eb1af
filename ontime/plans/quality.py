"""Data quality checks and imputation for the flight history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.functions.delays import (
    is_cancelled,
    is_delayed,
    is_known,
    nan_to_null,
    largest_cause_minutes,
)
from ontime.functions.measures import has_multiple_values
from ontime.functions.schedule import is_valid_hhmm
from ontime.operators.joins import join_lookup
from ontime.operators.materialize import materialize, measure
from ontime.plans.cleaning import ROUTE_CODES
from ontime.schema import CARRIER


def flight_record_checks(
    flights: DataFrame, airports: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Flag flights that reports and models would silently drop, impute or misclassify: one row per flight and problem.

    Checks run map-side, so only an ID, a count and a bitmask per flight are shuffled.
    """
    airport_codes = measure(airports.select(F.col("airport_code").alias("code")))
    carrier_codes = measure(carriers.select(F.col("carrier_code").alias("code")))
    for name in ROUTE_CODES:
        codes = carrier_codes if name == CARRIER else airport_codes
        code_lookup = codes.select(
            F.col("code").alias(name), F.lit(True).alias(f"{name}_listed")
        )
        flights = join_lookup(flights, code_lookup, [name])

    checks = {
        "missing_key": F.greatest(*map(F.isnull, ROUTE_CODES)),
        "unknown_code": F.greatest(
            *(F.isnotnull(name) & F.isnull(f"{name}_listed") for name in ROUTE_CODES)
        ),
        "bad_time": ~is_valid_hhmm(),
        "bad_distance": F.zeroifnull("distance") <= 0,
        "missing_delay": ~is_known("dep_delay") & ~is_cancelled(),
        "no_cause": is_delayed() & (largest_cause_minutes() <= 0),
    }
    failure_mask = sum(
        F.shiftleft(failed.cast("int"), bit)
        for bit, failed in enumerate(checks.values())
    )
    problems = [
        F.when(F.getbit("mask", F.lit(bit)) == 1, problem)
        for bit, problem in enumerate(checks)
    ]
    problems.append(F.when(F.col("copies") > 1, "repeated"))
    return (
        flights.groupBy("flight_id")
        .agg(F.count("*").alias("copies"), F.max(failure_mask).alias("mask"))
        .where((F.col("mask") > 0) | (F.col("copies") > 1))
        .select("flight_id", F.explode(F.array(*problems)).alias("problem"), "copies")
        .where(F.isnotnull("problem"))
    )


def dep_delay_imputation(flights: DataFrame) -> DataFrame:
    """Impute missing departure delays of non-cancelled flights from their arrival delay.

    Fits a least-squares linear regression per carrier. If there is no fit or no arrival delay,
    the imputed delay is 0; ``method`` records whether the regression or the fallback was used.
    """
    coefficients = (
        flights.where(is_known("dep_delay") & is_known("arr_delay"))
        .groupBy(CARRIER)
        .agg(
            F.when(
                has_multiple_values("arr_delay"), F.regr_slope("dep_delay", "arr_delay")
            ).alias("slope"),
            F.regr_intercept("dep_delay", "arr_delay").alias("intercept"),
        )
    )
    missing_delays = (
        flights.where(~is_known("dep_delay") & ~is_cancelled())
        .select("flight_id", CARRIER, "arr_delay")
        .distinct()
    )
    estimate = F.col("intercept") + F.col("slope") * nan_to_null("arr_delay")
    return join_lookup(missing_delays, materialize(coefficients), [CARRIER]).select(
        "flight_id",
        F.zeroifnull(estimate).alias("imputed_dep_delay"),
        F.when(estimate.isNull(), "zero").otherwise("regression").alias("method"),
    )
