"""Ridge regression on categorical factors of any cardinality.

The effects are stored in a table, one row per level, and solved by preconditioned conjugate gradients. Each
iteration joins the search direction to the rows and re-aggregates by level. Frequent levels are therefore
partially aggregated before the shuffle, and only five sums are collected to the driver.
"""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.functions.measures import sum_columns
from ontime.operators.joins import join_lookup
from ontime.operators.materialize import Sized, materialize
from ontime.sources.tables import publish_table
from ontime.sources.workspace import new_scratch_path

_LEVEL_KEYS = ("factor", "label")
_MAX_ITERATIONS = 1000


def fit_additive(
    df: DataFrame, factors: Sequence[str], penalty: float, tolerance: float = 1e-6
) -> DataFrame:
    """Model each row's ``value`` as the sum of one effect per factor; factors are non-null string columns.

    Minimises the squared errors weighted by ``weight``, with a positive L2 ``penalty`` on the effects.
    Returns ``factor``, ``label`` and an ``effect`` within ``tolerance`` of the exact solution. ``df`` is
    scanned in every iteration, so it should be materialized.
    """
    if penalty <= 0:
        raise ValueError("Without a positive penalty the effects are not unique.")
    effect, residual, direction, response = map(
        F.col, ("effect", "residual", "direction", "response")
    )
    diagonal = F.col("weight") + penalty
    weighted_df = df.withColumn("residual", F.col("weight") * F.col("value"))
    totals = _sum_by_level(
        weighted_df.unpivot(["weight", "residual"], list(factors), *_LEVEL_KEYS)
    )
    levels = materialize(
        totals.withColumns({"effect": F.lit(0.0), "direction": residual / diagonal})
    )

    scratch_dir = new_scratch_path(df.sparkSession, "additive-fit")
    products = (
        residual**2 / diagonal,
        residual * response / diagonal,
        response**2 / diagonal,
        direction * response,
    )
    for iteration in range(_MAX_ITERATIONS):
        # A checkpoint would retain the joins' size estimate, which compounds each iteration until planning stalls.
        state = publish_table(
            _with_response(levels, df, factors, penalty),
            scratch_dir,
            f"step={iteration}",
        )
        norm_sq, rho, cross_term, response_sq, curvature = state.select(
            F.sum(residual**2), *map(F.sum, products)
        ).first()
        # The error in each effect is bounded by the residual's L2 norm divided by the penalty.
        if math.sqrt(norm_sq or 0.0) <= tolerance * penalty:
            return state.select(*_LEVEL_KEYS, "effect")
        alpha = rho / curvature
        beta = (rho - 2 * alpha * cross_term + alpha**2 * response_sq) / rho
        updated_df = state.withColumns(
            {
                "effect": effect + alpha * direction,
                "residual": residual - alpha * response,
            }
        )
        next_state = updated_df.withColumn(
            "direction", residual / diagonal + beta * direction
        )
        levels = replace(levels, frame=next_state.drop("response"))
    raise RuntimeError(f"The effects did not settle within {_MAX_ITERATIONS} steps.")


def _with_response(
    levels: Sized, df: DataFrame, factors: Sequence[str], penalty: float
) -> DataFrame:
    """Add ``response``, the product of the regularised normal-equations matrix and the search ``direction``."""
    direction_cols = {factor: f"{factor}_direction" for factor in factors}
    for factor, name in direction_cols.items():
        lookup = levels.where(F.col("factor") == factor)
        df = join_lookup(
            df,
            lookup.select(F.col("label").alias(factor), F.col("direction").alias(name)),
            [factor],
        )
    weighted_df = df.withColumn(
        "response", F.col("weight") * sum(map(F.col, direction_cols.values()))
    )
    data_terms = weighted_df.unpivot("response", list(factors), *_LEVEL_KEYS)
    penalty_terms = levels.frame.withColumn("response", penalty * F.col("direction"))
    return _sum_by_level(
        penalty_terms.unionByName(data_terms, allowMissingColumns=True)
    )


def _sum_by_level(df: DataFrame) -> DataFrame:
    return df.groupBy(*_LEVEL_KEYS).agg(*sum_columns(*df.drop(*_LEVEL_KEYS).columns))
