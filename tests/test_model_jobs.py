"""Tests for the training, smoke training and scoring jobs, including model persistence."""

import json

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from ontime.catalog import load_sql
from ontime.errors import ModelSaveError
from ontime.jobs.portable_models import export_model, run_portable_models
from ontime.jobs.queries import smoke_training_job
from ontime.jobs.scoring import run_scoring
from ontime.jobs.training import run_smoke_training, run_training
from ontime.ml import portable
from ontime.ml.examples import INPUTS, HourSource, build_examples, aggregate_examples
from ontime.ml.features import FeatureSteps
from ontime.ml.learners import FOREST, LOGISTIC, forest_learner, logistic_learner
from ontime.ml.models import DelayModel, fit_logistic_baseline, read_manifest
from ontime.ml.splits import aggregate_by_split
from ontime.sources.flight_csv import write_lines
from ontime.sources.records import first_record_lines
from ontime.sources.tables import read_flights, read_table, table_location
from tests.brute_force import ExactLogistic, auc, read_rows, usable_rows
from tests.support import (
    assert_same_rows,
    make_csv_record,
    make_flights_df,
    physical_plan,
    collect_sorted_rows,
    run_sql,
)


def read_delivered_records(data_dir):
    lines = run_sql(load_sql("ontime.plans", "judged_csv_lines"), data_dir).to_pandas()
    return lines[~lines.verdict.isin(["blank", "header"])]


def drop_incomplete_records(records):
    return records.dropna(
        subset=["origin", "dest", "op_unique_carrier", "fl_date", "distance"]
    )


@pytest.fixture
def learnable_csv(tmp_path):
    """Write a CSV in which all evening flights are delayed and all other flights are on time."""
    hours = [i % 24 for i in range(600)]
    lines = (
        make_csv_record(crs_dep_time=100 * hour, dep_delay=60 * (hour >= 18))
        for hour in hours
    )
    (tmp_path / "flights.csv").write_text("\n".join(lines))
    return str(tmp_path / "flights.csv")


def test_training_reports_row_counts_and_saves_both_models(spark, large_dir, tmp_path):
    write_lines(read_table(spark, large_dir, "flight_csv_lines"), f"{tmp_path}/csv")
    logistic, forest = run_training(
        spark, f"{tmp_path}/csv", f"{tmp_path}/models"
    ).collect()
    records = drop_incomplete_records(read_delivered_records(large_dir))
    delayed_count = (records.dep_delay > 15).sum()
    origin_means = records.dep_delay.fillna(0).groupby(records.origin).transform("mean")
    origin_mean_auc = auc(origin_means, records.dep_delay > 15)
    assert (logistic.model, logistic.num_trees, logistic.max_depth) == (
        LOGISTIC,
        None,
        None,
    )
    assert (
        forest.model == FOREST
        and forest.num_trees in (10, 20)
        and forest.max_depth in (5, 10)
    )
    assert (
        logistic.test_rows
        == forest.test_rows
        == pytest.approx(0.2 * len(records), rel=0.1)
    )
    for row in (logistic, forest):
        assert (
            row.usable_rows == row.train_rows + row.test_rows == len(records)
            and row.delayed_rows == delayed_count
        )
        assert row.auc >= origin_mean_auc - 0.03 and row.auc > 0.5
        assert row.accuracy >= 1 - delayed_count / len(records) - 0.03
        assert (
            DelayModel.load(spark, f"{tmp_path}/models/{row.model}").hour_source
            is HourSource.DATE
        )
        assert (
            read_manifest(spark, f"{tmp_path}/models/{row.model}")["results"]["test"][
                "auc"
            ]
            == row.auc
        )
    cv_results = read_manifest(spark, f"{tmp_path}/models/{FOREST}")["results"][
        "cross_validation"
    ]
    best = max(cv_results, key=lambda cv_result: cv_result["mean_auc"])
    assert len(cv_results) == 4 and (best["num_trees"], best["max_depth"]) == (
        forest.num_trees,
        forest.max_depth,
    )


def test_save_failure_is_reported_and_other_model_is_still_saved(
    spark, learnable_csv, tmp_path, caplog
):
    (tmp_path / LOGISTIC).write_text("a file in the way")
    with pytest.raises(ModelSaveError, match=LOGISTIC):
        run_training(
            spark,
            learnable_csv,
            str(tmp_path),
            hour_source=HourSource.SCHEDULE,
            strict_holdout=True,
        )
    assert "Could not save" in caplog.text
    scores_df = DelayModel.load(spark, f"{tmp_path}/{FOREST}").score(
        make_flights_df(spark, {}, {"crs_dep_time": 2100})
    )
    assert collect_sorted_rows(scores_df.select("flight_id", "prediction")) == [
        (1, 0),
        (2, 1),
    ]


def test_smoke_training_reports_row_counts(spark, data_dir):
    records = read_delivered_records(data_dir)
    result = smoke_training_job(spark, data_dir).collect()
    assert [row.model for row in result] == [LOGISTIC, FOREST]
    for row in result:
        assert (row.loaded_rows, row.usable_rows) == (
            len(records),
            len(drop_incomplete_records(records)),
        )
        assert (
            row.delayed_rows == (drop_incomplete_records(records).dep_delay > 15).sum()
        )
        assert row.test_rows == pytest.approx(
            0.2 * row.usable_rows, abs=2 * row.usable_rows**0.5
        )
        assert row.accuracy == row.correct_rows / row.test_rows


def test_smoke_training_accuracy_meets_majority_class_baseline(spark, large_dir):
    for row in smoke_training_job(spark, large_dir).collect():
        assert row.accuracy >= 1 - row.delayed_rows / row.usable_rows - 0.03
        assert 0.18 <= row.test_rows / row.usable_rows <= 0.22


def test_split_assignment_is_independent_of_partitioning(spark, awkward_dir):
    examples_df = build_examples(read_flights(spark, awkward_dir).drop("flight_id"))
    agg_df = aggregate_by_split(examples_df)
    assert_same_rows(aggregate_by_split(examples_df.repartition(7)), agg_df)
    sum_exprs = [
        F.sum(name).alias(name) for name in ("flights", "delayed", "delay_minutes")
    ]
    assert_same_rows(
        agg_df.groupBy(*INPUTS).agg(*sum_exprs), aggregate_examples(examples_df)
    )
    fractions = [
        count / examples_df.count()
        for (count,) in collect_sorted_rows(
            agg_df.groupBy("side", "fold").agg(*sum_exprs), "flights"
        )
    ]
    assert fractions == pytest.approx([0.2, 0.8 / 3, 0.8 / 3, 0.8 / 3], abs=0.03)


def test_portable_models_match_library_scores_using_only_builtin_stages(
    spark, awkward_dir, tmp_path
):
    result = run_portable_models(
        spark, table_location(awkward_dir, "flights"), str(tmp_path)
    ).toPandas()
    flights = (
        read_rows(awkward_dir)
        .drop_duplicates("flight_id")
        .merge(result, on=["flight_id", "is_delayed"])
    )
    assert len(flights) == len(result) == read_rows(awkward_dir).flight_id.nunique()
    expected_logistic_probs = ExactLogistic(usable_rows(awkward_dir)).probabilities(
        flights
    )
    np.testing.assert_allclose(
        flights.logistic_probability, expected_logistic_probs, rtol=0.01
    )
    np.testing.assert_allclose(
        1 / (1 + np.exp(-flights.logistic_raw_score)), flights.logistic_probability
    )
    np.testing.assert_allclose(
        flights.forest_raw_score, 20 * flights.forest_probability
    )

    history_df = read_flights(spark, awkward_dir)
    expected_df = DelayModel.fit(
        forest_learner(), aggregate_examples(build_examples(history_df))
    ).score(history_df)
    expected_forest_probs = dict(
        collect_sorted_rows(expected_df.select("flight_id", "probability"))
    )
    np.testing.assert_allclose(
        flights.forest_probability, flights.flight_id.map(expected_forest_probs)
    )

    input_cols = [
        "fl_date",
        "op_unique_carrier",
        "origin",
        "dest",
        "crs_dep_time",
        "distance",
    ]
    for name in (LOGISTIC, FOREST):
        pipeline_model = PipelineModel.load(f"{tmp_path}/{name}")
        assert all(
            type(stage).__module__.startswith("pyspark.ml.")
            for stage in pipeline_model.stages
        )
        scores_df = pipeline_model.transform(
            build_examples(history_df).select(*input_cols, "is_delayed")
        )
        expected_auc = BinaryClassificationEvaluator(
            labelCol="is_delayed", numBins=0
        ).evaluate(scores_df)
        assert json.loads((tmp_path / name / "metrics.json").read_text())[
            "auc"
        ] == pytest.approx(expected_auc)


def test_portable_forest_uses_codegen_unless_node_limit_is_exceeded(
    spark, awkward_dir, monkeypatch
):
    history_df = read_flights(spark, awkward_dir)
    model = DelayModel.fit(
        forest_learner(), aggregate_examples(build_examples(history_df))
    )
    inlined_df = portable.to_pipeline_model(model).transform(history_df)
    assert "lambdafunction" not in physical_plan(inlined_df.select("rawPrediction"))
    monkeypatch.setattr(portable, "_MAX_SPELT_OUT_NODES", 0)
    fallback_df = portable.to_pipeline_model(model).transform(history_df)
    raw_score = vector_to_array("rawPrediction")[1]
    assert collect_sorted_rows(
        inlined_df.select("flight_id", raw_score)
    ) == collect_sorted_rows(fallback_df.select("flight_id", raw_score))


def test_portable_models_deduplicate_inputs_before_scoring(
    spark, tmp_path, monkeypatch
):
    same_hour_flights = (
        {"crs_dep_time": 900 + minute, "dep_delay": float(minute)}
        for minute in range(40)
    )
    make_flights_df(
        spark, *same_hour_flights, {"origin": None}, {"origin": None}
    ).write.parquet(f"{tmp_path}/flights")
    scored_row_counts = []
    original_transform = PipelineModel.transform

    def counting_transform(self, df):
        scored_row_counts.append(df.count())
        return original_transform(self, df)

    monkeypatch.setattr(PipelineModel, "transform", counting_transform)
    result = run_portable_models(spark, f"{tmp_path}/flights", f"{tmp_path}/models")
    assert collect_sorted_rows(result.dropna(), "flight_id") == [
        (flight_id,) for flight_id in range(1, 43)
    ]
    assert scored_row_counts == [2, 2]


def test_export_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not a model")
    with pytest.raises(ModelSaveError):
        export_model(
            fit_logistic_baseline(make_flights_df(spark, {}, {"dep_delay": 30.0})),
            str(tmp_path),
        )
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_smoke_training_accepts_csv_files(spark, learnable_csv):
    assert (
        collect_sorted_rows(
            run_smoke_training(spark, learnable_csv, 250), "loaded_rows"
        )
        == [(250,)] * 2
    )


def test_first_record_lines_returns_lowest_line_ids(spark, awkward_dir):
    result = first_record_lines(read_table(spark, awkward_dir, "flight_csv_lines"), 400)
    assert [line_id for (line_id,) in collect_sorted_rows(result, "line_id")] == sorted(
        read_delivered_records(awkward_dir).line_id
    )[:400]


def test_save_overwrites_previous_model_and_preserves_predictions(
    spark, awkward_dir, tmp_path
):
    agg_df = aggregate_examples(build_examples(read_flights(spark, awkward_dir)))
    schedule_df = read_table(spark, awkward_dir, "flight_schedule").distinct()
    for learner in (forest_learner(), logistic_learner()):
        model = DelayModel.fit(learner, agg_df)
        model.save(f"{tmp_path}/model")
        result = run_scoring(
            spark,
            f"{tmp_path}/model",
            table_location(awkward_dir, "flight_schedule"),
            str(tmp_path),
        )
        assert_same_rows(result, model.score(schedule_df).select(result.columns))
        id_filter = F.col("schedule_id") == 3
        assert_same_rows(
            result.where(id_filter),
            model.score(schedule_df.where(id_filter)).select(result.columns),
        )


def test_partially_saved_model_cannot_be_loaded(spark, tmp_path, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    model = fit_logistic_baseline(make_flights_df(spark, {}, {"dep_delay": 30.0}))
    model.save(str(tmp_path))
    monkeypatch.setattr(FeatureSteps, "save", raise_interrupt)
    with pytest.raises(KeyboardInterrupt):
        model.save(str(tmp_path))
    with pytest.raises(FileNotFoundError, match="no completely saved model"):
        DelayModel.load(spark, str(tmp_path))
