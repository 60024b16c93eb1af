"""Tests for the random forest. There is no exact reference result, so quality is checked on held-out flights."""

from random import Random

import numpy as np
import pytest

from ontime.functions.hashing import mix64
from ontime.jobs.queries import schedule_forest_scoring
from ontime.ml import queries
from ontime.ml.evaluation import Metrics
from ontime.ml.examples import INPUTS, build_examples, aggregate_examples
from ontime.ml.features import FEATURES
from ontime.ml.forest import ForestParams, sample_poisson
from ontime.ml.learners import forest_learner
from ontime.ml.models import DelayModel
from ontime.ml.studies import holdout_predictions
from ontime.ml.tuning import GridSearch, feature_importance, fit_tuned_forest
from ontime.sources.tables import read_flights
from tests.brute_force import auc, read_rows, usable_rows
from tests.support import NAN, make_flights_df, collect_sorted_rows, settings


def test_forest_holdout_auc_meets_departure_hour_baseline(spark, sample_dir):
    flights = usable_rows(sample_dir).drop_duplicates("flight_id")
    result = queries.forest_predictions(spark, sample_dir).toPandas()
    result = result.merge(
        flights, on=["flight_id", "is_delayed"], validate="one_to_one"
    )
    test = result[result.side == "test"]
    assert len(result) == len(flights)
    assert 0.18 <= len(test) / len(result) <= 0.22
    assert auc(test.probability, test.is_delayed) >= auc(test.dep_hour, test.is_delayed)
    assert test.probability.mean() == pytest.approx(test.is_delayed.mean(), abs=0.02)
    assert result.groupby(list(INPUTS)).probability.nunique().max() == 1


def test_grid_search_scores_every_param_combination_on_every_fold(spark, sample_dir):
    rows = usable_rows(sample_dir)
    result = queries.forest_grid_search(spark, sample_dir).toPandas()
    by_params = result.groupby(["num_trees", "max_depth"])
    assert set(by_params.groups) == {(10, 5), (10, 10), (20, 5), (20, 10)}
    assert all(sorted(folds) == [0, 1, 2] for _, folds in by_params.fold)
    assert set(by_params.fold_rows.sum()) == set(result.usable_rows) == {len(rows)}
    assert (result.fold_rows / len(rows)).between(0.31, 0.36).all()
    np.testing.assert_allclose(result.mean_auc, by_params.auc.transform("mean"))
    best = result[result.is_best]
    assert len(best) == 3
    assert (
        best.mean_auc.min()
        == result.mean_auc.max()
        >= auc(rows.dep_hour, rows.is_delayed)
    )


def test_grid_search_selects_simplest_model_on_tie():
    def make_fold_metrics(*aucs: float | None) -> list[Metrics]:
        return [Metrics(0, 0, 0, 1, 1.0, value) for value in aucs]

    metrics_by_params = {
        ForestParams(20, 5): make_fold_metrics(0.75, 0.75),
        ForestParams(10, 10): make_fold_metrics(0.75, None),
        ForestParams(10, 5): make_fold_metrics(None, None),
    }
    assert GridSearch(metrics_by_params).best == ForestParams(10, 10)


def test_predictive_feature_has_highest_importance(spark):
    rows = [
        {
            "crs_dep_time": 100 * (i % 24),
            "distance": 100 + i % 7,
            "dep_delay": 60.0 * (i % 24 >= 15),
        }
        for i in range(500)
    ]
    result = feature_importance(
        fit_tuned_forest(make_flights_df(spark, *rows), [ForestParams(10, 5)])
    ).collect()
    assert {row.feature for row in result} == set(FEATURES)
    assert (result[0].position, result[0].feature, result[0].num_trees) == (
        1,
        "dep_hour",
        10,
    )
    assert result[0].importance > 0.5
    assert sum(row.importance for row in result) == pytest.approx(1)


def test_saved_forest_scores_every_scheduled_flight(spark, awkward_dir):
    result = schedule_forest_scoring(spark, awkward_dir).toPandas()
    assert sorted(result.schedule_id) == sorted(
        set(read_rows(awkward_dir, "flight_schedule").schedule_id)
    )
    assert result.probability.between(0, 1).all() and result.probability.nunique() > 1


def test_forest_trained_on_single_class_returns_valid_probability(spark):
    flights = make_flights_df(
        spark, *({"distance": miles} for miles in range(100, 130))
    )
    model = DelayModel.fit(
        forest_learner(), aggregate_examples(build_examples(flights))
    )
    assert set(collect_sorted_rows(model.score(flights).select("probability"))) == {
        (0.0,)
    }


def test_forest_separates_risk_levels_when_delays_are_always_the_minority_class(spark):
    delayed_per_ten_flights = {600: 1, 1200: 2, 1800: 4}
    rows = [
        {
            "crs_dep_time": time,
            "distance": miles,
            "dep_delay": 60.0 * (i < delayed_count),
        }
        for time, delayed_count in delayed_per_ten_flights.items()
        for miles in range(100, 120)
        for i in range(10)
    ]
    flights = make_flights_df(spark, *rows)
    scores = DelayModel.fit(
        forest_learner(), aggregate_examples(build_examples(flights))
    ).score(flights)
    probabilities = (
        scores.select("crs_dep_time", "probability")
        .toPandas()
        .groupby("crs_dep_time")
        .probability
    )
    min_prob = probabilities.min()
    max_prob = probabilities.max()
    assert (
        max_prob[600] < min_prob[1200]
        and max_prob[1200] < min_prob[1800]
        and max_prob[1800] < 0.5
    )


def test_forest_learns_synthetic_rule_despite_dirty_rows(spark):
    rng = Random(5)
    valid_rows = [
        {
            "crs_dep_time": time,
            "origin": rng.choice("ABC"),
            "distance": rng.randrange(3000),
            "dep_delay": 45.0 if time >= 1400 else rng.choice([None, NAN, -5.0, 15.0]),
        }
        for time in rng.choices(range(2400), k=2000)
    ]
    dirty_rows = [
        {"origin": None},
        {"distance": None},
        {"crs_dep_time": None},
        *[{"flight_id": 0, "crs_dep_time": -5}] * 1000,
    ]
    result = holdout_predictions(
        make_flights_df(spark, *valid_rows, *dirty_rows), forest_learner()
    ).toPandas()
    test = result[result.side == "test"]
    assert sorted(result.flight_id) == list(range(len(valid_rows) + 1))
    assert (
        auc(test.probability, test.is_delayed) > 0.99
        and (test.prediction == test.is_delayed).mean() > 0.95
    )


def test_predictions_do_not_depend_on_size_limits_or_partitioning(
    spark, awkward_dir, request
):
    expected = collect_sorted_rows(queries.forest_predictions(spark, awkward_dir))
    request.getfixturevalue("tight_limits")
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert (
            collect_sorted_rows(queries.forest_predictions(spark, awkward_dir))
            == expected
        )


def test_bootstrap_samples_individual_flights_without_dropping_large_groups(spark):
    rows = [{"crs_dep_time": 600 * i, "dep_delay": 60.0 * (i % 2)} for i in range(4)]
    flights = make_flights_df(spark, *rows * 1000)
    model = DelayModel.fit(
        forest_learner(), aggregate_examples(build_examples(flights))
    )
    assert np.mean(
        collect_sorted_rows(model.score(flights).select("probability"))
    ) == pytest.approx(0.5, abs=0.01)
    assert 0.003 < model.predictor.share[:, 1].std() < 0.02


def test_samples_follow_poisson_distribution():
    means = np.array([0, 1, 7, 1000, 10**9])
    samples = sample_poisson(
        means, mix64(np.arange(200_000, dtype=np.uint64)).reshape(-1, len(means))
    )
    assert samples.mean(axis=0) == pytest.approx(means, rel=0.02)
    assert samples.var(axis=0) == pytest.approx(means, rel=0.04)
    assert (samples[:, 1] == 0).mean() == pytest.approx(np.exp(-1), abs=0.01)


def test_truncated_forest_matches_forest_trained_with_smaller_params(
    spark, awkward_dir
):
    aggregated_examples = aggregate_examples(
        build_examples(read_flights(spark, awkward_dir))
    )
    small_params = ForestParams(3, 2)
    small_forest, large_forest = (
        DelayModel.fit(forest_learner(params), aggregated_examples).predictor
        for params in (small_params, ForestParams(5, 4))
    )
    assert large_forest.cut_to(small_params).to_lists() == small_forest.to_lists()
