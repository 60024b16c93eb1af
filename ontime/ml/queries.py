"""Entry points that run the modelling steps and analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ontime.ml import (
    baselines,
    effects,
    examples,
    features,
    monitoring,
    splits,
    studies,
    tuning,
)
from ontime.ml.features import FEATURES, SCALED_FEATURES, FeatureSteps
from ontime.ml.learners import forest_learner, logistic_learner
from ontime.operators.selection import deduplicate_by_key
from ontime.sources.tables import read_flights, read_table
from ontime.sources.workspace import new_scratch_path


def attach_origin_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model input table: each flight with its inputs, its origin's mean delay and its label."""
    return examples.attach_origin_avg(read_flights(spark, data_dir))


def category_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category indexes for origin, destination and carrier codes."""
    return features.category_indexes(read_flights(spark, data_dir))


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and seven scaled features for each valid flight."""
    examples_df = examples.build_examples(read_flights(spark, data_dir))
    features_df = FeatureSteps.fit(examples.aggregate_examples(examples_df)).transform(
        examples_df
    )
    return features_df.select("flight_id", examples.LABEL, *SCALED_FEATURES)


def schedule_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Featurize the scheduled flights with a pipeline that is fitted on the history, saved and reloaded."""
    location = new_scratch_path(spark, "feature-steps")
    FeatureSteps.fit(
        examples.aggregate_examples(
            examples.build_examples(read_flights(spark, data_dir))
        )
    ).save(location)
    schedule = examples.with_model_inputs(
        deduplicate_by_key(
            read_table(spark, data_dir, "flight_schedule"), "schedule_id"
        )
    )
    return (
        FeatureSteps.load(spark, location)
        .transform(schedule)
        .select("schedule_id", *FEATURES, *SCALED_FEATURES)
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's 80/20 train/test assignment and cross-validation fold."""
    return splits.train_test_split(read_flights(spark, data_dir))


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUC of each numeric feature as a predictor of delay."""
    return baselines.feature_auc(read_flights(spark, data_dir))


def baseline_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve of the historical-average baseline on the held-out months."""
    return baselines.baseline_roc_curve(read_flights(spark, data_dir))


def baseline_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the historical-average baseline's AUC per held-out month from a binned ROC curve."""
    return baselines.baseline_auc_binned(read_flights(spark, data_dir))


def estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the latest gate estimate as a predictor of delay for each carrier."""
    return baselines.gate_estimate_accuracy(
        read_flights(spark, data_dir), read_table(spark, data_dir, "flight_events")
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and odds ratios of the logistic model fitted on the full history."""
    return studies.logistic_coefficients(read_flights(spark, data_dir))


def logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid flight with a logistic model fitted on the training split only."""
    return studies.holdout_predictions(
        read_flights(spark, data_dir), logistic_learner()
    )


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid flight with a random forest fitted on the training split only."""
    return studies.holdout_predictions(read_flights(spark, data_dir), forest_learner())


def forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AUC for each forest parameter set and fold, flagging the best parameters."""
    return tuning.forest_grid_search(read_flights(spark, data_dir))


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature importances of the tuned random forest."""
    return tuning.feature_importance(
        tuning.fit_tuned_forest(read_flights(spark, data_dir))
    )


def class_balance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logistic model with and without balanced class weights."""
    return studies.class_balance_comparison(read_flights(spark, data_dir))


def monthly_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a logistic model that is retrained every month."""
    return studies.monthly_model_backtest(read_flights(spark, data_dir))


def logistic_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed delay rates by decile of predicted probability."""
    return studies.logistic_calibration(read_flights(spark, data_dir))


def adjusted_delay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the minutes of delay added by each carrier, origin and hour, controlling for the other factors."""
    return effects.adjusted_delay_effects(read_flights(spark, data_dir))


def decision_threshold_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision and recall of the logistic model at every threshold."""
    return monitoring.decision_threshold_tradeoff(read_flights(spark, data_dir))


def model_quality_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate both models on each carrier's held-out flights."""
    return monitoring.model_quality_by_carrier(read_flights(spark, data_dir))


def schedule_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure model input drift between the historical and scheduled flights."""
    schedule = read_table(spark, data_dir, "flight_schedule")
    return monitoring.schedule_input_drift(read_flights(spark, data_dir), schedule)
