"""Analyses of delay models trained on the flight history."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.concurrency import map_concurrently
from ontime.functions.clock import date_literal
from ontime.functions.measures import sum_where, weighted_mean
from ontime.functions.schedule import month_start
from ontime.ml.evaluation import evaluate, probability_metrics_by_group
from ontime.ml.examples import (
    DELAYED,
    INPUTS,
    LABEL,
    WEIGHT,
    build_examples,
    aggregate_examples,
)
from ontime.ml.features import FEATURES
from ontime.ml.learners import Learner, logistic_learner
from ontime.ml.models import DelayModel, fit_logistic_baseline
from ontime.ml.splits import (
    TEST,
    TRAIN,
    flight_split_random,
    filter_split,
    assign_split,
    assign_split_by_month,
)
from ontime.ml.trials import Trial, run_trials, split_by_month
from ontime.operators.joins import fits_broadcast, join_lookup
from ontime.operators.materialize import checkpoint, materialize
from ontime.operators.quantiles import split_into_quantile_bins
from ontime.sources.tables import create_local_dataframe

_log = logging.getLogger(__name__)

_BACKTEST_SCHEMA = "month_start date, train_rows bigint, test_rows bigint, mean_probability double, delayed_share double, auc double"


def logistic_coefficients(flights: DataFrame) -> DataFrame:
    """Return each feature's coefficient and odds ratio per standard deviation, fitted on the full history."""
    model = fit_logistic_baseline(flights)
    weights = model.predictor.coefficients.toArray().tolist()
    terms = [
        (feature, weight, model.features.deviations[feature])
        for feature, weight in zip(FEATURES, weights)
    ]
    terms.append(("intercept", model.predictor.intercept, None))
    df = create_local_dataframe(
        flights.sparkSession,
        terms,
        "term string, coefficient double, feature_std double",
    )
    return df.select(
        "term", "coefficient", F.exp("coefficient").alias("odds_ratio"), "feature_std"
    )


def holdout_predictions(flights: DataFrame, learner: Learner) -> DataFrame:
    """Score every valid flight with a model fitted only on the training set of a random split.

    The feature pipeline is also fitted on the training set, so test labels cannot leak into the predictions.
    Logs AUC and accuracy on the test set.
    """
    examples = build_examples(flights).select("*", assign_split(flight_split_random()))
    aggregated_df = aggregate_examples(examples, "side")
    model = DelayModel.fit(learner, filter_split(aggregated_df, TRAIN))
    scores = materialize(
        model.predict(aggregated_df).select(
            *aggregated_df.columns, "probability", "prediction"
        )
    )
    _log.info(
        "%s on the test side: %s",
        type(learner).__name__,
        evaluate(filter_split(scores.frame, TEST)),
    )

    # Joining the aggregated scores is cheaper than rescoring each flight, provided a broadcast avoids the shuffle.
    scored_df = (
        join_lookup(examples, scores, ["side", *INPUTS])
        if fits_broadcast(scores)
        else model.predict(examples)
    )
    distinct_flights = scored_df.select(
        "flight_id", LABEL, "probability", "prediction"
    ).distinct()
    return distinct_flights.select(
        "flight_id",
        LABEL,
        assign_split(flight_split_random()),
        "probability",
        "prediction",
    )


def class_balance_comparison(flights: DataFrame) -> DataFrame:
    """Compare recall and accuracy on the held-out months with and without balanced class weights."""
    train_df, test_df = split_by_month(flights)
    trials = {
        "none": Trial(logistic_learner(), train_df, test_df),
        "balanced": Trial(logistic_learner(), _with_class_weights(train_df), test_df),
    }
    predicted_delayed = F.col("prediction") == 1
    on_time = F.col(WEIGHT) - F.col(DELAYED)
    true_positives = sum_where(predicted_delayed, DELAYED)
    true_negatives = sum_where(~predicted_delayed, on_time)
    return (
        run_trials(trials, "weighting")
        .groupBy("weighting")
        .agg(
            F.sum(WEIGHT).alias("test_rows"),
            F.sum(DELAYED).alias("delayed_rows"),
            true_positives.alias("true_positives"),
            sum_where(predicted_delayed, on_time).alias("false_positives"),
            F.try_divide(true_positives, F.sum(DELAYED)).alias("recall"),
            ((true_positives + true_negatives) / F.sum(WEIGHT)).alias("accuracy"),
        )
    )


def monthly_model_backtest(flights: DataFrame, min_train_rows: int = 1000) -> DataFrame:
    """Backtest monthly retraining by evaluating each month with a logistic model fitted on all earlier months.

    The flights are read once, and the monthly models are fitted concurrently from the same aggregated examples.
    """
    spark = flights.sparkSession
    aggregated_df = aggregate_examples(
        build_examples(flights), month_start().alias("month_start")
    )
    rows_by_month = dict(
        aggregated_df.groupBy("month_start").agg(F.sum(WEIGHT)).collect()
    )
    train_rows = {
        month: sum(rows for other, rows in rows_by_month.items() if other < month)
        for month in rows_by_month
    }
    months = sorted(
        (month for month, rows in train_rows.items() if rows >= min_train_rows),
        reverse=True,
    )
    if not months:
        return create_local_dataframe(spark, [], _BACKTEST_SCHEMA)

    def backtest_month(month: date) -> DataFrame:
        model = DelayModel.fit(
            logistic_learner(),
            aggregated_df.where(F.col("month_start") < date_literal(month)),
        )
        predictions = model.predict(
            aggregated_df.where(F.col("month_start") == date_literal(month))
        )
        train_size = F.lit(train_rows[month]).cast("bigint").alias("train_rows")
        return checkpoint(
            predictions.select(
                "month_start", train_size, "probability", WEIGHT, DELAYED
            )
        )

    scored_df = reduce(
        DataFrame.union, map_concurrently(spark, backtest_month, months, parallelism=6)
    )
    return probability_metrics_by_group(scored_df, ["month_start", "train_rows"]).drop(
        "brier_score"
    )


def logistic_calibration(flights: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compare predicted and observed delay rates on the held-out months, by quantile bin of predicted probability."""
    examples = build_examples(flights).select("*", assign_split_by_month())
    aggregated_df = aggregate_examples(examples, "side")
    model = DelayModel.fit(logistic_learner(), filter_split(aggregated_df, TRAIN))
    counts = (
        model.predict(filter_split(aggregated_df, TEST))
        .groupBy("probability")
        .agg(F.sum(WEIGHT).alias("rows"), F.sum(DELAYED).alias("positives"))
    )
    binned_df = split_into_quantile_bins(
        counts,
        model.predict(filter_split(examples, TEST)),
        "probability",
        "flight_id",
        LABEL,
        num_bins,
    )
    # Clamp the mean to the bin's range so that rounding error cannot push it above the next bin's mean.
    mean = F.greatest(
        F.min("probability"),
        F.least(F.max("probability"), weighted_mean("probability", "rows")),
    )
    return binned_df.groupBy("band").agg(
        F.sum("rows").alias("flights"),
        mean.alias("mean_probability"),
        F.sum("positives").alias("delayed"),
        (F.sum("positives") / F.sum("rows")).alias("delayed_share"),
    )


def _with_class_weights(aggregated_df: DataFrame) -> DataFrame:
    """Reweight the delayed flights so that both classes have the same total weight."""
    total_flights, total_delayed = aggregated_df.select(
        F.sum(WEIGHT), F.sum(DELAYED)
    ).first()
    if total_delayed in (0, total_flights):
        return aggregated_df
    delayed_weight = F.col(DELAYED) * ((total_flights - total_delayed) / total_delayed)
    return aggregated_df.withColumns(
        {
            WEIGHT: F.col(WEIGHT) - F.col(DELAYED) + delayed_weight,
            DELAYED: delayed_weight,
        }
    )
