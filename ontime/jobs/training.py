"""The training run and its quick trial: from raw CSV records to measured delay models."""

import logging
from dataclasses import asdict, astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.concurrency import map_concurrently, run_concurrently
from ontime.functions.measures import sum_where
from ontime.ml.evaluation import Metrics, evaluate
from ontime.ml.examples import DELAYED, WEIGHT, HourSource, is_usable, with_model_inputs
from ontime.ml.features import SCALED_FEATURES, VECTOR_COLUMN, FeatureSteps
from ontime.ml.forest import ForestParams
from ontime.ml.learners import (
    FOREST,
    LOGISTIC,
    Learner,
    Predictor,
    fit_predictor,
    forest_learner,
    logistic_learner,
    predict,
)
from ontime.ml.models import DelayModel, reporting_failed_save
from ontime.ml.splits import TEST, TRAIN, filter_split, aggregate_by_split
from ontime.ml.tuning import grow_for_grid, search_grid
from ontime.operators.materialize import checkpoint
from ontime.plans.sampling import DEFAULT_SAMPLE_SIZE
from ontime.sources.records import Layout, read_first_records, read_records
from ontime.sources.tables import create_local_dataframe

_log = logging.getLogger(__name__)

_SMOKE_ITERATIONS = 10
_SMOKE_FOREST = ForestParams(num_trees=10, max_depth=5)

_TRAINING_SUMMARY_SCHEMA = (
    "model string, usable_rows bigint, delayed_rows bigint, train_rows bigint, test_rows bigint, "
    "num_trees int, max_depth int, auc double, accuracy double"
)
_SMOKE_SUMMARY_SCHEMA = (
    "model string, loaded_rows bigint, usable_rows bigint, delayed_rows bigint, "
    "test_rows bigint, correct_rows bigint, accuracy double"
)


class _TrainingData:
    """Flight records, read once, with the random split and the feature vectors that all models of a run share."""

    def __init__(
        self, records: DataFrame, hour_source: HourSource, strict_holdout: bool
    ):
        rows = with_model_inputs(records, hour_source).withColumn(
            "is_usable", is_usable(hour_source)
        )
        all_cells = checkpoint(aggregate_by_split(rows, "is_usable"))
        usable = F.col("is_usable")
        self.loaded_rows, self.usable_rows, self.delayed_rows = all_cells.select(
            F.sum(WEIGHT), sum_where(usable, WEIGHT), sum_where(usable, DELAYED)
        ).first()
        _log.info(
            "Read %s records, of which %d are usable",
            self.loaded_rows,
            self.usable_rows,
        )
        cells = all_cells.where(usable)
        self.features = FeatureSteps.fit(
            filter_split(cells, TRAIN) if strict_holdout else cells
        )
        vectors = checkpoint(
            self.features.transform(cells).select(
                "side", "fold", *SCALED_FEATURES, VECTOR_COLUMN, WEIGHT, DELAYED
            )
        )
        self.training = filter_split(vectors, TRAIN)
        self.test = filter_split(vectors, TEST)
        self.hour_source = hour_source

    def train(self, learner: Learner) -> tuple[DelayModel, Metrics]:
        """Fit a model on the training side and measure it on the test side."""
        return self.measure(fit_predictor(learner, self.training))

    def measure(self, predictor: Predictor) -> tuple[DelayModel, Metrics]:
        """Complete a predictor to a model and measure it on the test side."""
        metrics = evaluate(predict(predictor, self.test))
        _log.info("%s: %s", type(predictor).__name__, metrics)
        return DelayModel(self.features, predictor, self.hour_source), metrics


def run_training(
    spark: SparkSession,
    source: str,
    models: str,
    layout: Layout = Layout.STANDARD,
    hour_source: HourSource = HourSource.DATE,
    strict_holdout: bool = False,
) -> DataFrame:
    """Train a logistic baseline and a cross-validated forest on the flight records at ``source``.

    Both use the same 80/20 split and features, and are saved below ``models`` with their feature steps
    and results. They are trained side by side, and a save that fails does not cost the other model.
    Returns one row of counts and test metrics per model. The features are fitted on all usable records
    unless ``strict_holdout`` keeps the test side out of them.
    """
    data = _TrainingData(
        read_records(spark, source, layout), hour_source, strict_holdout
    )

    def publish(
        name: str,
        predictor: Predictor,
        size: tuple[int | None, int | None],
        **results: object,
    ) -> tuple:
        model, test = data.measure(predictor)
        with reporting_failed_save(f"{models}/{name}"):
            model.save(f"{models}/{name}", {"test": asdict(test), **results})
        counts = (
            data.usable_rows,
            data.delayed_rows,
            data.usable_rows - test.rows,
            test.rows,
        )
        return name, *counts, *size, test.auc, test.accuracy

    def publish_baseline() -> tuple:
        return publish(
            LOGISTIC, fit_predictor(logistic_learner(), data.training), (None, None)
        )

    def publish_tuned_forest() -> tuple:
        search, forest = map_concurrently(
            spark, lambda step: step(data.training), [search_grid, grow_for_grid]
        )
        tried = [
            {**asdict(setting), "mean_auc": search.mean_auc(setting)}
            for setting in search.folds
        ]
        _log.info("Chose %s from %s", search.best, tried)
        return publish(
            FOREST,
            forest.cut_to(search.best),
            astuple(search.best),
            cross_validation=tried,
        )

    return create_local_dataframe(
        spark,
        run_concurrently(spark, publish_baseline, publish_tuned_forest),
        _TRAINING_SUMMARY_SCHEMA,
    )


def run_smoke_training(
    spark: SparkSession,
    source: str,
    limit: int = DEFAULT_SAMPLE_SIZE,
    layout: Layout = Layout.STANDARD,
) -> DataFrame:
    """Try the training flow on the first ``limit`` records at ``source`` with two small models, and save nothing.

    Returns one row of counts and test accuracy per model.
    """
    data = _TrainingData(
        read_first_records(spark, source, layout, limit),
        HourSource.DATE,
        strict_holdout=False,
    )
    learners = {
        LOGISTIC: logistic_learner(_SMOKE_ITERATIONS),
        FOREST: forest_learner(_SMOKE_FOREST),
    }
    rows = [
        (
            name,
            data.loaded_rows,
            data.usable_rows,
            data.delayed_rows,
            test.rows,
            test.correct_rows,
            test.accuracy,
        )
        for name, (_, test) in zip(
            learners, map_concurrently(spark, data.train, learners.values())
        )
    ]
    return create_local_dataframe(spark, rows, _SMOKE_SUMMARY_SCHEMA)
