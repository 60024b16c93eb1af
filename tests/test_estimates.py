"""Tests that samples, sketches and iterative solvers match the exact results within their error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ontime.catalog import load_sql
from ontime.ml import queries as ml
from ontime.ml.baselines import baseline_auc_binned
from ontime.ml.effects import adjusted_delay_effects
from ontime.ml.splits import train_test_split
from ontime.plans import queries as plans
from ontime.plans.sampling import flight_sample
from ontime.settings import MAX_MODEL_TERMS
from ontime.sources.tables import read_flights
from tests.brute_force import CODE_COLUMNS, auc, read_rows
from tests.support import assert_same_rows, run_sql, settings


def test_split_has_expected_sizes_overall_and_per_stratum(spark, data_dir):
    rows = read_rows(data_dir).dropna(subset=CODE_COLUMNS)
    result = ml.train_test_split(spark, data_dir).toPandas()
    assert dict(zip(result.flight_id, result.copies)) == dict(
        rows.flight_id.value_counts()
    )
    assert (result.fold.isna() == (result.side == "test")).all()
    flights = result.merge(rows.drop_duplicates("flight_id")).assign(everything=0)
    for stratum in ("everything", "fl_month", "op_unique_carrier", "is_delayed"):
        for _, group in flights.groupby(stratum):
            sizes = [
                (group.side == "test").sum(),
                *((group.fold == fold).sum() for fold in range(3)),
            ]
            np.testing.assert_allclose(
                sizes,
                len(group) * np.array([0.2, *[0.8 / 3] * 3]),
                atol=2.5 * len(group) ** 0.5,
            )


def test_split_and_sample_do_not_depend_on_row_order(spark, awkward_dir):
    flights = read_flights(spark, awkward_dir)
    shuffled = flights.repartition(7).sortWithinPartitions(F.rand(1))
    assert_same_rows(train_test_split(flights), train_test_split(shuffled))
    assert_same_rows(
        flight_sample(flights, 300), flight_sample(shuffled.distinct(), 300)
    )


def test_sample_has_exact_size_and_is_representative(spark, sample_dir):
    population = read_rows(sample_dir).drop_duplicates("flight_id")
    sampled_ids = (
        flight_sample(read_flights(spark, sample_dir), 20_000)
        .select("flight_id")
        .toPandas()
        .flight_id
    )
    assert len(sampled_ids) == sampled_ids.nunique() == 20_000
    sample = population[population.flight_id.isin(sampled_ids)]
    for column in ("fl_month", "op_unique_carrier", "origin", "is_delayed"):
        proportions = [
            df[column].value_counts(normalize=True) for df in (population, sample)
        ]
        assert proportions[0].sub(proportions[1], fill_value=0).abs().max() < 0.006


def test_sample_of_small_table_returns_all_distinct_flights(spark, awkward_dir):
    assert_same_rows(
        plans.flight_sample(spark, awkward_dir),
        run_sql("SELECT DISTINCT * FROM flights", awkward_dir),
    )


def test_sampled_delay_rate_is_within_tolerance(spark, data_dir):
    exact = {
        row.distance_group: row
        for row in plans.distance_rate(spark, data_dir).collect()
    }
    result = plans.sampled_distance_rate(spark, data_dir).collect()
    assert len(result) == len(exact)
    for row in result:
        exact_row = exact[row.distance_group]
        sample_size = row.sampled_flights
        assert row.total_flights == exact_row.total_flights
        assert sample_size == pytest.approx(
            exact_row.total_flights / 10, abs=1 + 1.5 * exact_row.total_flights**0.5
        )
        assert row.delay_rate == pytest.approx(
            exact_row.delay_rate, abs=250 / sample_size**0.5
        )
        assert row.standard_error == pytest.approx(
            (row.delay_rate * (100 - row.delay_rate) / sample_size) ** 0.5
        )


@pytest.mark.parametrize("thresholds", [1000, 20])
def test_binned_auc_is_within_tolerance(spark, data_dir, thresholds):
    scores_by_month = (
        run_sql(load_sql("ontime.ml", "historical_average_scores"), data_dir)
        .to_pandas()
        .groupby("fl_month")
    )
    result = baseline_auc_binned(read_flights(spark, data_dir), thresholds).collect()
    assert sorted(row.fl_month for row in result) == [10, 11, 12]
    for row in result:
        scores = scores_by_month.get_group(row.fl_month)
        assert (row.positives, row.negatives) == (
            scores.is_delayed.sum(),
            (~scores.is_delayed).sum(),
        )
        assert row.auc == pytest.approx(
            auc(scores.score, scores.is_delayed), abs=2 / thresholds
        )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    delays_by_origin = (
        read_rows(data_dir)
        .dropna(subset=["origin", "dep_delay"])
        .groupby("origin")
        .dep_delay
    )
    result = plans.approx_delay_percentiles(spark, data_dir).collect()
    assert {row.origin: row.flights for row in result} == dict(delays_by_origin.size())
    for row in result:
        delays = delays_by_origin.get_group(row.origin)
        tolerance = 1 + 0.002 * row.flights
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = (delays < estimate).sum() + 1
            max_rank = (delays <= estimate).sum()
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * row.flights <= max_rank + tolerance
            )


def test_approx_distinct_aircraft_counts_are_within_tolerance(spark, data_dir):
    rows = (
        read_rows(data_dir)
        .dropna(subset=["origin", "tail_num"])
        .query("is_delayed == 1")
    )
    groups = (
        pd.concat([rows, rows.assign(fl_month=0)])
        .groupby(["origin", "fl_month"])
        .tail_num
    )
    result = (
        plans.approx_delayed_aircraft(spark, data_dir)
        .toPandas()
        .fillna(0)
        .sort_values(["origin", "fl_month"])
    )
    assert list(zip(result.origin, result.fl_month)) == list(groups.size().index)
    assert list(result.delayed_flights) == list(groups.size())
    np.testing.assert_allclose(result.aircraft, groups.nunique(), rtol=0.03)


def test_airport_influence_matches_exact_pagerank(spark, data_dir):
    delayed_flights = (
        read_rows(data_dir)
        .dropna(subset=["origin", "dest"])
        .query("origin != dest and dep_delay > 15 < arr_delay")
    )
    airports = sorted({*delayed_flights.origin, *delayed_flights.dest})
    route_counts = pd.crosstab(delayed_flights.dest, delayed_flights.origin).reindex(
        index=airports, columns=airports, fill_value=0
    )
    transition_matrix = (
        route_counts.div(route_counts.sum(axis=1), axis=0)
        .fillna(1 / len(airports))
        .to_numpy()
    )
    exact = np.linalg.solve(
        np.eye(len(airports)) - 0.85 * transition_matrix.T,
        np.full(len(airports), 0.15 / len(airports)),
    )
    result = (
        plans.airport_delay_influence(spark, data_dir).toPandas().sort_values("airport")
    )
    assert list(result.airport) == airports
    assert list(result.late_sent) == list(route_counts.sum(axis=0))
    assert list(result.late_received) == list(route_counts.sum(axis=1))
    np.testing.assert_allclose(result.influence, exact, rtol=0, atol=1e-8)


@pytest.mark.parametrize(
    "limits", [{}, {MAX_MODEL_TERMS: "0"}], ids=["in one go", "step by step"]
)
@pytest.mark.parametrize("only_carrier", [None, "C1"])
def test_adjusted_effects_match_closed_form_ridge_regression(
    spark, awkward_dir, only_carrier, limits
):
    flights = read_flights(spark, awkward_dir)
    rows = read_rows(awkward_dir)
    if only_carrier:
        flights = flights.where(F.col("op_unique_carrier") == only_carrier)
        rows = rows[rows.op_unique_carrier == only_carrier]
    rows = rows.dropna(subset=["op_unique_carrier", "origin", "dep_hour"])
    labels = {
        "carrier": rows.op_unique_carrier,
        "origin": rows.origin,
        "hour": rows.dep_hour.astype(int).astype(str),
    }
    design = pd.concat(
        {
            factor: pd.get_dummies(column, dtype=float)
            for factor, column in labels.items()
        },
        axis=1,
    )
    centered_delays = rows.minutes - rows.minutes.mean()
    exact = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]), design.T @ centered_delays
    )

    with settings(spark, limits):
        result = (
            adjusted_delay_effects(flights).toPandas().set_index(["factor", "label"])
        )
    assert sorted(result.index) == sorted(design.columns)
    result = result.loc[design.columns]
    assert list(result.flights) == list(design.sum())
    np.testing.assert_allclose(
        result.raw_effect, (design.T @ centered_delays) / design.sum(), atol=1e-9
    )
    np.testing.assert_allclose(result.adjusted_effect, exact, atol=1e-6)
