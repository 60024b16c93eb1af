"""Export both delay models as standard Spark ML pipelines that run without this package."""

import logging
from dataclasses import asdict

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.concurrency import map_concurrently
from ontime.ml.evaluation import evaluate
from ontime.ml.examples import (
    LABEL,
    example_aggregates,
    is_usable,
    with_model_inputs,
    with_label,
)
from ontime.ml.features import FeatureSteps
from ontime.ml.learners import (
    DEFAULT_FOREST_PARAMS,
    FOREST,
    LOGISTIC,
    fit_predictor,
    forest_learner,
    logistic_learner,
)
from ontime.ml.models import DelayModel, reporting_failed_save
from ontime.ml.portable import to_pipeline_model
from ontime.operators.joins import join_lookup
from ontime.operators.materialize import checkpoint, materialize
from ontime.operators.selection import deduplicate_by_key
from ontime.plans.cleaning import ROUTE_CODES
from ontime.sources.folders import Folder
from ontime.sources.replacing import validate_folder_contents

_log = logging.getLogger(__name__)

_RAW_INPUTS = ("fl_date", *ROUTE_CODES, "crs_dep_time", "distance")
_METRICS_FILE = "metrics.json"
_MODEL_COLUMN_PREFIXES = {LOGISTIC: "logistic_", FOREST: "forest_"}

# The hash comes first so that sorting by this key rarely has to compare the route codes of different groups.
_FEATURE_GROUP_KEY = ("input_hash", *_RAW_INPUTS)

# The raw score at which each model predicts a probability of 0.5.
_RAW_SCORE_THRESHOLDS = {LOGISTIC: 0.0, FOREST: DEFAULT_FOREST_PARAMS.num_trees / 2}


def run_portable_models(spark: SparkSession, flights: str, output: str) -> DataFrame:
    """Fit both models on the Parquet table ``flights`` and save each as a ``PipelineModel`` under ``output``.

    Each model is reloaded and evaluated on the usable flights; its AUC and accuracy are logged and saved
    with it. Returns every flight with the scores from both reloaded models. Each distinct combination of inputs
    is scored once, so inference cost scales with the route network rather than the number of flights.
    """
    history_df = spark.read.parquet(flights).select(
        "flight_id", *_RAW_INPUTS, "dep_delay"
    )
    truncated_df = _truncate_date_and_time(history_df)
    raw_groups = checkpoint(
        truncated_df.groupBy(*_FEATURE_GROUP_KEY).agg(*example_aggregates())
    )
    training_df = with_model_inputs(raw_groups.where(is_usable()))
    feature_pipeline = FeatureSteps.fit(training_df)
    learners = {LOGISTIC: logistic_learner(), FOREST: forest_learner()}

    def fit_and_export(name: str) -> PipelineModel:
        model = DelayModel(
            feature_pipeline,
            fit_predictor(learners[name], feature_pipeline.transform(training_df)),
        )
        return export_model(model, f"{output}/{name}")

    logistic, forest = map_concurrently(spark, fit_and_export, learners)
    scores = materialize(
        _add_model_scores(
            _add_model_scores(raw_groups, logistic, LOGISTIC), forest, FOREST
        )
    )

    def publish_metrics(name: str) -> None:
        metrics = evaluate(
            scores.frame.where(is_usable()),
            f"{_MODEL_COLUMN_PREFIXES[name]}raw_score",
            _RAW_SCORE_THRESHOLDS[name],
        )
        _log.info("%s as reloaded: %s", name, metrics)
        Folder(spark, f"{output}/{name}").write_json(_METRICS_FILE, asdict(metrics))

    map_concurrently(spark, publish_metrics, learners)
    score_columns = scores.frame.columns[len(raw_groups.columns) :]
    scored_df = join_lookup(
        with_label(truncated_df),
        scores.select(*_FEATURE_GROUP_KEY, *score_columns),
        _FEATURE_GROUP_KEY,
    )
    return deduplicate_by_key(
        scored_df.select("flight_id", LABEL, *score_columns), "flight_id"
    )


def export_model(model: DelayModel, location: str) -> PipelineModel:
    """Save a model as a ``PipelineModel``, overwriting any existing one, and return the reloaded copy."""
    with reporting_failed_save(location):
        validate_folder_contents(
            Folder(model.features.spark, location), "metadata", "stages", _METRICS_FILE
        )
        to_pipeline_model(model).write().overwrite().save(location)
    return PipelineModel.load(location)


def _truncate_date_and_time(flights: DataFrame) -> DataFrame:
    """Truncate to month and hour so that flights with identical features share a :data:`_FEATURE_GROUP_KEY`."""
    month = F.trunc("fl_date", "month")
    hour = F.floor(F.col("crs_dep_time") / 100) * 100
    truncated_df = flights.withColumns({"fl_date": month, "crs_dep_time": hour})
    return truncated_df.withColumn("input_hash", F.xxhash64(*_RAW_INPUTS))


def _add_model_scores(
    flights: DataFrame, model: PipelineModel, model_name: str
) -> DataFrame:
    prefix = _MODEL_COLUMN_PREFIXES[model_name]
    return model.transform(flights).select(
        *flights.columns,
        vector_to_array("rawPrediction")[1].alias(f"{prefix}raw_score"),
        vector_to_array("probability")[1].alias(f"{prefix}probability"),
        F.col("prediction").cast("int").alias(f"{prefix}prediction"),
    )
