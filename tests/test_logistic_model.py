"""Verify that logistic regression on weighted aggregates matches an exact fit on individual flights."""

import logging

import numpy as np
import pytest
from pyspark.sql import functions as F

from ontime.jobs.queries import schedule_scoring_job
from ontime.ml import queries, studies
from ontime.ml.features import FEATURES
from ontime.ml.learners import logistic_learner
from ontime.ml.models import fit_logistic_baseline
from ontime.ml.splits import TEST, flight_split_random, assign_split
from ontime.sources.tables import read_flights
from ontime.streaming.queries import stream_schedule_scoring
from tests.brute_force import ExactLogistic, auc, read_rows, usable_rows
from tests.support import assert_same_rows, make_flights_df, collect_sorted_rows

TOLERANCE = 1e-3


def test_coefficients_match_reference_model(spark, data_dir):
    reference_model = ExactLogistic(usable_rows(data_dir))
    result = queries.logistic_coefficients(spark, data_dir).toPandas()
    assert list(result.term) == [*FEATURES, "intercept"]
    np.testing.assert_allclose(
        result.odds_ratio, np.exp(reference_model.weights), rtol=TOLERANCE
    )
    np.testing.assert_allclose(
        result.feature_std, [*reference_model.deviations, np.nan], rtol=1e-9
    )


def test_predictions_match_reference_model_fit_on_training_split(
    spark, data_dir, caplog
):
    with caplog.at_level(logging.INFO, "ontime"):
        result = (
            queries.logistic_predictions(spark, data_dir)
            .toPandas()
            .set_index("flight_id", verify_integrity=True)
        )
    rows = usable_rows(data_dir)
    assert set(result.index) == set(rows.flight_id)
    predictions = result.loc[rows.flight_id]
    reference_model = ExactLogistic(rows[predictions.side.to_numpy() == "train"])
    np.testing.assert_allclose(
        predictions.probability, reference_model.probabilities(rows), rtol=TOLERANCE
    )
    assert list(predictions.is_delayed) == list(rows.is_delayed)
    assert (result.prediction == (result.probability > 0.5)).all()
    assert "AUC 0." in caplog.text and "accuracy 0." in caplog.text


def test_holdout_labels_do_not_leak_into_predictions(spark, awkward_dir):
    flights_df = read_flights(spark, awkward_dir)
    is_test = assign_split(flight_split_random()) == TEST
    modified_df = flights_df.withColumn(
        "dep_delay", F.when(is_test, 999.0).otherwise(F.col("dep_delay"))
    )
    before_df, after_df = (
        studies.holdout_predictions(df, logistic_learner())
        for df in (flights_df, modified_df)
    )
    assert_same_rows(before_df.drop("is_delayed"), after_df.drop("is_delayed"))


def test_class_balance_counts_match_reference_models(spark, data_dir):
    rows = usable_rows(data_dir)
    train = rows[rows.fl_month <= 9]
    test = rows[rows.fl_month > 9]
    result = queries.class_balance_comparison(spark, data_dir).collect()
    assert {row.weighting for row in result} == {"none", "balanced"}
    for row in result:
        probs = ExactLogistic(
            train, balanced=row.weighting == "balanced"
        ).probabilities(test)
        for count, label in ((row.true_positives, 1), (row.false_positives, 0)):
            class_probs = probs[test.is_delayed == label]
            assert (
                (class_probs > 0.5 + TOLERANCE).sum()
                <= count
                <= (class_probs > 0.5 - TOLERANCE).sum()
            )
        assert (row.test_rows, row.delayed_rows) == (len(test), test.is_delayed.sum())
        assert row.recall == pytest.approx(row.true_positives / row.delayed_rows)
        misclassified = row.false_positives + row.delayed_rows - row.true_positives
        assert row.accuracy == pytest.approx(1 - misclassified / row.test_rows)


def test_backtest_uses_expanding_training_window(spark, data_dir):
    rows = usable_rows(data_dir)
    result = {
        row.month_start.month: row
        for row in queries.monthly_model_backtest(spark, data_dir).collect()
    }
    assert set(result) == {
        month for month in set(rows.fl_month) if (rows.fl_month < month).sum() >= 1000
    }
    for month, row in result.items():
        train = rows[rows.fl_month < month]
        test = rows[rows.fl_month == month]
        probs = ExactLogistic(train).probabilities(test)
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        assert row.delayed_share == pytest.approx(test.is_delayed.mean())
        assert row.mean_probability == pytest.approx(probs.mean(), rel=TOLERANCE)
        assert row.auc == pytest.approx(auc(probs, test.is_delayed), abs=TOLERANCE)


def test_backtest_is_empty_with_insufficient_history(spark):
    result = studies.monthly_model_backtest(
        make_flights_df(spark, {}, {"dep_delay": 30.0})
    )
    assert result.columns[0] == "month_start" and result.count() == 0


def test_calibration_bins_match_full_sort(spark, data_dir):
    rows = usable_rows(data_dir)
    test = rows[rows.fl_month > 9]
    test = test.assign(
        chance=ExactLogistic(rows[rows.fl_month <= 9]).probabilities(test)
    )
    bins = test.sort_values(["chance", "flight_id"]).groupby(
        10 * np.arange(len(test)) // len(test)
    )
    result = (
        queries.logistic_calibration(spark, data_dir).toPandas().sort_values("band")
    )
    assert list(result.band) == list(range(10))
    assert list(result.flights) == list(bins.size())
    assert result.mean_probability.is_monotonic_increasing
    np.testing.assert_allclose(
        result.mean_probability, bins.chance.mean(), rtol=TOLERANCE
    )
    np.testing.assert_allclose(result.delayed, bins.is_delayed.sum(), atol=1)


def test_saved_model_scores_every_scheduled_flight(spark, data_dir):
    schedule = (
        read_rows(data_dir, "flight_schedule")
        .drop_duplicates("schedule_id")
        .sort_values("schedule_id")
    )
    result = schedule_scoring_job(spark, data_dir).toPandas().sort_values("schedule_id")
    assert list(result.schedule_id) == list(schedule.schedule_id)
    reference_model = ExactLogistic(usable_rows(data_dir))
    np.testing.assert_allclose(
        result.probability, reference_model.probabilities(schedule), rtol=TOLERANCE
    )


@pytest.mark.parametrize("limits", [None, "tight_limits"])
def test_streaming_scores_are_aggregated_by_airport_and_day(
    spark, awkward_dir, limits, request
):
    if limits:
        request.getfixturevalue(limits)
    schedule = read_rows(awkward_dir, "flight_schedule").drop_duplicates("schedule_id")
    schedule = schedule.assign(
        chance=ExactLogistic(usable_rows(awkward_dir)).probabilities(schedule)
    )
    by_origin_day = schedule.groupby(
        [schedule.origin.fillna("~"), schedule.fl_date.dt.date]
    )
    result = (
        stream_schedule_scoring(spark, awkward_dir)
        .toPandas()
        .fillna("~")
        .sort_values(["origin", "fl_day"])
    )
    assert list(zip(result.origin, result.fl_day)) == list(by_origin_day.size().index)
    assert list(result.flights) == list(by_origin_day.size())
    np.testing.assert_allclose(
        result.expected_delayed, by_origin_day.chance.sum(), rtol=TOLERANCE
    )


def test_constant_features_have_zero_coefficients(spark):
    morning = {"crs_dep_time": 600}
    evening = {"crs_dep_time": 1800}
    delayed = {"dep_delay": 40.0}
    df = make_flights_df(
        spark,
        morning,
        morning,
        morning | delayed,
        evening,
        evening | delayed,
        evening | delayed,
    )
    coefficients = dict(
        collect_sorted_rows(studies.logistic_coefficients(df), "term", "coefficient")
    )
    assert coefficients["dep_hour"] > 0
    assert all(
        coefficients[feature] == 0 for feature in FEATURES if feature != "dep_hour"
    )


def test_model_trained_without_delays_predicts_no_delays(spark):
    df = make_flights_df(spark, {}, {"distance": 900})
    assert (
        collect_sorted_rows(
            fit_logistic_baseline(df).score(df).select("probability", "prediction")
        )
        == [(0.0, 0)] * 2
    )


def test_fit_raises_without_usable_flights(spark):
    with pytest.raises(ValueError, match="no usable flights"):
        fit_logistic_baseline(make_flights_df(spark, {"distance": None}))
