"""Verify model input and prediction monitoring against reference metrics computed from individual flights."""

import numpy as np
import pytest

from ontime.ml import queries
from ontime.ml.learners import FOREST, LOGISTIC
from ontime.ml.monitoring import schedule_input_drift
from ontime.schema import FLIGHT_SCHEDULE
from tests.brute_force import ExactLogistic, auc, usable_rows
from tests.support import DEFAULT_FLIGHT, make_flights_df, make_df, collect_sorted_rows

TOLERANCE = 1e-4


def score_holdout_flights(data_dir):
    rows = usable_rows(data_dir)
    test = rows[rows.fl_month > 9]
    return test.assign(
        chance=ExactLogistic(rows[rows.fl_month <= 9]).probabilities(test)
    )


def test_flights_at_or_above_each_threshold_are_predicted_positive(spark, data_dir):
    test = score_holdout_flights(data_dir)
    result = (
        queries.decision_threshold_tradeoff(spark, data_dir)
        .orderBy("threshold")
        .collect()
    )
    assert (result[0].true_positives + result[0].false_positives, result[0].recall) == (
        len(test),
        1,
    )
    assert len(result) == test.chance.nunique()
    on_time_probs, delayed_probs = (
        test.chance[test.is_delayed == label].to_numpy() for label in (0, 1)
    )
    for row in result:
        for count, probs in (
            (row.true_positives, delayed_probs),
            (row.false_positives, on_time_probs),
        ):
            assert (
                (probs >= row.threshold + TOLERANCE).sum()
                <= count
                <= (probs >= row.threshold - TOLERANCE).sum()
            )
        predicted_positives = row.true_positives + row.false_positives
        assert row.precision == pytest.approx(row.true_positives / predicted_positives)
        assert row.f1 == pytest.approx(
            2 * row.true_positives / (predicted_positives + test.is_delayed.sum())
        )


def test_both_models_are_evaluated_per_carrier(spark, awkward_dir):
    by_carrier = score_holdout_flights(awkward_dir).groupby("op_unique_carrier")
    result = (
        queries.model_quality_by_carrier(spark, awkward_dir)
        .toPandas()
        .set_index(["model", "op_unique_carrier"])
    )
    assert len(result) == 2 * len(by_carrier)
    for carrier, group in by_carrier:
        logistic = result.loc[LOGISTIC, carrier]
        forest = result.loc[FOREST, carrier]
        assert logistic.test_rows == forest.test_rows == len(group)
        assert (
            logistic.delayed_share
            == forest.delayed_share
            == pytest.approx(group.is_delayed.mean())
        )
        assert logistic.mean_probability == pytest.approx(
            group.chance.mean(), abs=TOLERANCE
        )
        assert logistic.brier_score == pytest.approx(
            ((group.chance - group.is_delayed) ** 2).mean(), abs=TOLERANCE
        )
        expected_auc = (
            auc(group.chance, group.is_delayed)
            if group.is_delayed.nunique() == 2
            else np.nan
        )
        assert logistic.auc == pytest.approx(expected_auc, abs=1e-3, nan_ok=True)
        assert 0 < forest.mean_probability < 1 and 0 < forest.brier_score < 1


def test_input_drift_distinguishes_unseen_values_from_nulls(spark):
    overrides = [{}, {"distance": 499}, {"origin": "NEW"}, {"origin": None}]
    schedule_rows = [
        {"schedule_id": i, **DEFAULT_FLIGHT, **override}
        for i, override in enumerate(overrides)
    ]
    schedule_df = make_df(
        spark, schedule_rows + schedule_rows[2:3] * 5, FLIGHT_SCHEDULE
    )
    drift = {
        name: metrics
        for name, *metrics in collect_sorted_rows(
            schedule_input_drift(make_flights_df(spark, {}), schedule_df)
        )
    }
    assert drift["origin"] == [4, 1, 1, 0.5, "NEW"]
    assert drift["distance"] == [4, 0, 0, 0, None]
