"""Estimate each carrier's effect on delays, controlling for origin airport and departure hour."""

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.errors import NoTrainingDataError
from ontime.functions.measures import sum_columns
from ontime.functions.schedule import dep_hour
from ontime.ml.examples import MINUTES, WEIGHT, example_aggregates
from ontime.operators.additive_fit import fit_additive
from ontime.operators.joins import join_lookup
from ontime.operators.materialize import Sized, checkpoint, materialize
from ontime.operators.ordering import in_order, row_count
from ontime.plans.cleaning import filter_not_null
from ontime.schema import CARRIER
from ontime.settings import max_model_terms
from ontime.sources.tables import create_local_dataframe

_FACTORS = ("carrier", "origin", "hour")


def adjusted_delay_effects(flights: DataFrame, penalty: float = 10.0) -> DataFrame:
    """Estimate the minutes each carrier, origin and hour adds to the mean delay, raw and adjusted for the other two.

    The adjusted effects minimise the squared errors plus ``penalty`` times the squared effects (ridge
    regression). Flights with the same three factor levels are aggregated into one weighted row, which does not
    change the solution. MLlib solves it in one pass unless there are too many levels for one coefficient vector.
    """
    factors = (
        F.col(CARRIER).alias("carrier"),
        "origin",
        dep_hour().cast("string").alias("hour"),
    )
    agg_examples = checkpoint(
        filter_not_null(flights, CARRIER, "origin", "crs_dep_time")
        .groupBy(*factors)
        .agg(*example_aggregates())
    )
    by_level = agg_examples.unpivot(
        [WEIGHT, MINUTES], list(_FACTORS), "factor", "label"
    ).groupBy("factor", "label")
    ranked = in_order(
        by_level.agg(*sum_columns(WEIGHT, MINUTES)), ["factor"], ["label"]
    )
    levels = materialize(ranked.with_preceding(level=row_count()).frame)

    summary = (
        levels.frame.groupBy("factor")
        .agg(F.count("*"), F.sum(MINUTES) / F.sum(WEIGHT))
        .collect()
    )
    if not summary:
        raise NoTrainingDataError(
            "There are no flights with a carrier, an origin and a scheduled time."
        )
    cardinalities = {factor: cardinality for factor, cardinality, _ in summary}
    excess = F.col(MINUTES) / F.col(WEIGHT) - summary[0][2]

    if levels.rows <= max_model_terms(flights.sparkSession):
        design = _design(
            agg_examples.withColumn("excess", excess), levels, cardinalities, penalty
        )
        fitted = levels.frame.join(
            _fit_least_squares(design, cardinalities), ["factor", "level"]
        )
    else:
        observations = agg_examples.select(
            *_FACTORS, excess.alias("value"), F.col(WEIGHT).alias("weight")
        )
        fitted = levels.frame.join(
            fit_additive(observations, _FACTORS, penalty), ["factor", "label"]
        )
    effects = excess.alias("raw_effect"), F.col("effect").alias("adjusted_effect")
    return fitted.select("factor", "label", WEIGHT, *effects)


def _design(
    agg_examples: DataFrame,
    levels: Sized,
    cardinalities: dict[str, int],
    penalty: float,
) -> DataFrame:
    """Build the regression input: one level index per factor, the ``excess`` delay target and a weight.

    The ridge penalty is applied through one pseudo-observation per level that shrinks its effect towards 0.
    The other factors in that row get the index after their last level. This is exact, whereas MLlib's built-in
    penalty is rescaled by the label's standard deviation and skips factors with only one level.
    """
    factor = F.col("factor")
    for name in _FACTORS:
        level_lookup = levels.where(factor == name).select(
            F.col("label").alias(name), F.col("level").alias(f"{name}_level")
        )
        agg_examples = join_lookup(agg_examples, level_lookup, [name])
    observations = agg_examples.select(
        *(f"{name}_level" for name in _FACTORS), "excess", WEIGHT
    )
    penalty_levels = (
        F.when(factor == name, F.col("level")).otherwise(cardinalities[name])
        for name in _FACTORS
    )
    return observations.union(
        levels.frame.select(*penalty_levels, F.lit(0.0), F.lit(penalty))
    )


def _fit_least_squares(design: DataFrame, cardinalities: dict[str, int]) -> DataFrame:
    """Fit weighted least squares and return the ``effect`` of each ``factor`` and ``level``."""
    index_cols, dummy_cols = (
        [f"{name}_{suffix}" for name in _FACTORS] for suffix in ("level", "dummies")
    )
    encoded = (
        OneHotEncoder(inputCols=index_cols, outputCols=dummy_cols, dropLast=True)
        .fit(design)
        .transform(design)
    )
    vectors = VectorAssembler(inputCols=dummy_cols, outputCol="features").transform(
        encoded
    )
    estimator = LinearRegression(
        labelCol="excess", weightCol=WEIGHT, fitIntercept=False, maxIter=1000, tol=1e-12
    )
    effects = estimator.fit(vectors).coefficients.toArray().tolist()
    terms = ((name, level) for name in _FACTORS for level in range(cardinalities[name]))
    rows = [(*term, effect) for term, effect in zip(terms, effects, strict=True)]
    return create_local_dataframe(
        design.sparkSession, rows, "factor string, level bigint, effect double"
    )
