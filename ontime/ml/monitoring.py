"""Input drift and model quality checks to run before acting on predictions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.functions.measures import sum_where, sum_columns
from ontime.ml.evaluation import probability_metrics_by_group, to_score_counts
from ontime.ml.examples import build_examples, with_model_inputs
from ontime.ml.learners import FOREST, LOGISTIC, forest_learner, logistic_learner
from ontime.ml.trials import Trial, run_trials, split_by_month
from ontime.operators.materialize import checkpoint
from ontime.operators.roc import roc_curve, roc_steps
from ontime.operators.selection import deduplicate_by_key
from ontime.plans.cleaning import ROUTE_CODES
from ontime.schema import CARRIER

# Month is excluded because, unlike the history, a schedule never spans the full year.
_DRIFT_COLUMNS = (*ROUTE_CODES, "distance", "dep_hour")
_DISTANCE_BIN_WIDTH = 250


def schedule_input_drift(flights: DataFrame, schedule: DataFrame) -> DataFrame:
    """Measure the drift of each model input between the training history and the scheduled flights.

    ``missing`` counts scheduled flights with a null value, and ``unseen`` those with a value absent from
    the history. ``shifted_share`` is the total variation distance between the two distributions, and
    ``largest_gain`` is the value whose relative frequency increased most. Distances are grouped into
    250-mile bins.
    """
    history = build_examples(flights).select(
        *_DRIFT_COLUMNS, F.lit(1).alias("flown"), F.lit(0).alias("planned")
    )
    planned = with_model_inputs(deduplicate_by_key(schedule, "schedule_id")).select(
        *_DRIFT_COLUMNS, F.lit(0), F.lit(1)
    )
    counts = checkpoint(
        history.union(planned)
        .withColumn(
            "distance",
            F.floor(F.col("distance") / _DISTANCE_BIN_WIDTH) * _DISTANCE_BIN_WIDTH,
        )
        .groupBy(*_DRIFT_COLUMNS)
        .agg(*sum_columns("flown", "planned"))
        .withColumns({name: F.col(name).cast("string") for name in _DRIFT_COLUMNS})
        .unpivot(["flown", "planned"], list(_DRIFT_COLUMNS), "input", "value")
        .groupBy("input", "value")
        .agg(*sum_columns("flown", "planned"))
    )
    num_flown, num_planned = (
        counts.where(F.col("input") == "origin")
        .select(*sum_columns("flown", "planned"))
        .first()
    )
    delta = F.try_divide("planned", F.lit(num_planned or 0)) - F.try_divide(
        "flown", F.lit(num_flown or 0)
    )
    has_value = F.isnotnull("value")
    return counts.groupBy("input").agg(
        F.sum("planned").alias("planned_flights"),
        sum_where(~has_value, "planned").alias("missing"),
        sum_where(has_value & (F.col("flown") == 0), "planned").alias("unseen"),
        (F.sum(F.abs(delta)) / 2).alias("shifted_share"),
        F.max(F.when(has_value & (delta > 0), F.struct(delta, "value")))["value"].alias(
            "largest_gain"
        ),
    )


def decision_threshold_tradeoff(flights: DataFrame) -> DataFrame:
    """Compute the logistic model's precision, recall, F1 and accuracy at each decision threshold.

    Delays are rare, so few predicted probabilities reach 0.5. These metrics, computed on the held-out
    months, help choose a better threshold. A flight is classified as delayed if its probability is at
    least ``threshold``; every distinct predicted probability is evaluated as a threshold.
    """
    predictions = Trial(logistic_learner(), *split_by_month(flights)).run()
    precision = F.col("true_positives") / (
        F.col("true_positives") + F.col("false_positives")
    )
    recall = F.col("tpr")
    return roc_curve(roc_steps(to_score_counts(predictions))).select(
        "threshold",
        "true_positives",
        "false_positives",
        precision.alias("precision"),
        recall.alias("recall"),
        F.zeroifnull(F.try_divide(2 * precision * recall, precision + recall)).alias(
            "f1"
        ),
        "accuracy",
    )


def model_quality_by_carrier(flights: DataFrame) -> DataFrame:
    """Evaluate the logistic and random forest models per carrier on the held-out months.

    Good overall metrics can hide carriers for which a model ranks poorly or is miscalibrated.
    """
    splits = split_by_month(flights)
    trials = {
        LOGISTIC: Trial(logistic_learner(), *splits),
        FOREST: Trial(forest_learner(), *splits),
    }
    return probability_metrics_by_group(run_trials(trials, "model"), ["model", CARRIER])
