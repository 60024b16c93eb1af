"""Evaluate simple delay scores as baselines for the trained models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.functions.delays import DELAY_THRESHOLD, is_known
from ontime.functions.measures import sum_columns
from ontime.functions.messages import ESTIMATE, is_event_type, latest_value
from ontime.ml.evaluation import to_score_counts
from ontime.ml.examples import (
    DELAYED,
    MINUTES,
    ORIGIN_MEAN,
    WEIGHT,
    example_aggregates,
    build_examples,
    with_model_inputs,
)
from ontime.ml.splits import TEST, TRAIN, filter_split, assign_split_by_month
from ontime.operators.joins import join_distinct, join_lookup
from ontime.operators.materialize import checkpoint, materialize
from ontime.operators.roc import (
    auc_by_group,
    downsample_roc_steps,
    confusion_by_group,
    roc_curve,
    roc_steps,
)
from ontime.plans.cleaning import ROUTE_CODES, filter_not_null
from ontime.schema import CARRIER


def feature_auc(flights: DataFrame) -> DataFrame:
    """Compute the exact univariate AUC of each numeric feature as a delay score.

    Flights are counted by feature value in a single pass. The origin's mean delay needs no join:
    flights are grouped by origin, and the same aggregation computes the mean.
    """
    numeric_features = ("distance", "dep_hour", "date_hour", "fl_month")
    entries = [f"'{name}', double({name}), NULL" for name in numeric_features] + [
        f"'{ORIGIN_MEAN}', NULL, origin"
    ]
    unpivot_expr = F.expr(f"stack({len(entries)}, {', '.join(entries)})").alias(
        "feature", "number", "airport"
    )
    value_counts = (
        build_examples(flights)
        .groupBy(
            "origin",
            "distance",
            "dep_hour",
            "fl_month",
            F.hour("fl_date").alias("date_hour"),
        )
        .agg(*example_aggregates())
        .select(unpivot_expr, WEIGHT, DELAYED, MINUTES)
        .groupBy("feature", "number", "airport")
        .agg(
            *sum_columns(WEIGHT, DELAYED),
            F.coalesce("number", _mean_delay()).alias("score"),
        )
    )
    return auc_by_group(
        roc_steps(to_score_counts(value_counts, "score", ["feature"]), ["feature"]),
        ["feature"],
    )


def baseline_roc_curve(flights: DataFrame) -> DataFrame:
    """Return the full ROC curve of the historical-average score on the held-out months, with per-point accuracy."""
    return roc_curve(roc_steps(historical_average_score_counts(flights)))


def baseline_auc_binned(flights: DataFrame, max_thresholds: int = 1000) -> DataFrame:
    """Return the historical-average score's AUC per held-out month, using at most ``max_thresholds`` ROC points."""
    steps = roc_steps(historical_average_score_counts(flights), ["fl_month"])
    return auc_by_group(
        downsample_roc_steps(steps, ["fl_month"], max_thresholds), ["fl_month"]
    )


def historical_average_score_counts(flights: DataFrame) -> DataFrame:
    """Count delayed and on-time flights in the held-out months by ``fl_month`` and ``score``.

    A flight's score is the mean delay for its origin and departure hour in the earlier training months.
    Unseen origin-hour pairs fall back to the overall training mean.
    """
    join_keys = ["origin", "dep_hour"]
    examples = with_model_inputs(filter_not_null(flights, *ROUTE_CODES, "crs_dep_time"))
    monthly_totals = checkpoint(
        examples.groupBy(*join_keys, "fl_month", assign_split_by_month()).agg(
            *example_aggregates()
        )
    )
    train_totals = filter_split(monthly_totals, TRAIN)
    overall_mean = train_totals.select(_mean_delay()).scalar()
    scores = materialize(
        train_totals.groupBy(*join_keys).agg(_mean_delay().alias("score"))
    )
    scored = join_lookup(
        filter_split(monthly_totals, TEST), scores, join_keys
    ).withColumn("score", F.coalesce("score", overall_mean))
    return to_score_counts(scored, "score", ["fl_month"])


def gate_estimate_accuracy(flights: DataFrame, events: DataFrame) -> DataFrame:
    """Return per-carrier confusion counts, accuracy and exact AUC for the latest gate estimate as a delay predictor."""
    latest_estimates = materialize(
        events.where(is_event_type(ESTIMATE) & is_known("delay_minutes"))
        .groupBy("flight_id")
        .agg(latest_value("delay_minutes").alias("score"))
    )
    scored = join_distinct(
        flights.select("flight_id", CARRIER, "dep_delay"), latest_estimates, "flight_id"
    )
    score_counts = to_score_counts(
        scored.groupBy(CARRIER, "score").agg(*example_aggregates()), "score", [CARRIER]
    )
    return confusion_by_group(
        roc_steps(score_counts, [CARRIER]), [CARRIER], DELAY_THRESHOLD
    )


def _mean_delay() -> Column:
    return F.sum(MINUTES) / F.sum(WEIGHT)
