"""Logistic regression and random forest learners that estimate delay probability from aggregated examples."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.functions.draws import SEED
from ontime.ml.examples import DELAYED, WEIGHT
from ontime.ml.features import SCALED_FEATURES, VECTOR_COLUMN
from ontime.ml.forest import Forest, ForestLearner, ForestParams

Learner = LogisticRegression | ForestLearner
Predictor = LogisticRegressionModel | Forest

LOGISTIC = "logistic_regression"
FOREST = "random_forest"

DEFAULT_FOREST_PARAMS = ForestParams(num_trees=20, max_depth=5)

# A flight is classified as delayed when its predicted probability exceeds this threshold.
DECISION_THRESHOLD = 0.5

_TARGET = "target"


def logistic_learner(max_iterations: int = 100) -> LogisticRegression:
    """Create an unregularised logistic regression with an intercept. Aggregating rows does not change its optimum."""
    column_params = {
        "featuresCol": VECTOR_COLUMN,
        "labelCol": _TARGET,
        "weightCol": WEIGHT,
    }
    return LogisticRegression(
        family="binomial", maxIter=max_iterations, tol=1e-7, **column_params
    )


def forest_learner(
    params: ForestParams = DEFAULT_FOREST_PARAMS, seed: int = SEED
) -> ForestLearner:
    """Create a random forest learner on the scaled features. Each leaf stores the delay rate of its flights."""
    return ForestLearner(SCALED_FEATURES, params, seed)


def fit_predictor(learner: Learner, features_df: DataFrame) -> Predictor:
    """Fit the learner on aggregated examples already transformed by the feature pipeline."""
    if isinstance(learner, ForestLearner):
        return learner.fit(features_df)
    weight, delayed = F.col(WEIGHT), F.col(DELAYED)
    weighted_labels = F.stack(
        F.lit(2), F.lit(1), delayed, F.lit(0), weight - delayed
    ).alias(_TARGET, WEIGHT)
    return learner.fit(
        features_df.select(VECTOR_COLUMN, weighted_labels).where(weight > 0)
    )


def predict(predictor: Predictor, features_df: DataFrame) -> DataFrame:
    """Add the delay ``probability`` and the 0/1 ``prediction`` columns to featurized rows."""
    is_forest = isinstance(predictor, Forest)
    probability = (
        predictor.probability(features_df.sparkSession)
        if is_forest
        else _logistic_probability(predictor)
    )
    prediction = (F.col("probability") > DECISION_THRESHOLD).cast("int")
    return features_df.withColumn("probability", probability).withColumn(
        "prediction", prediction
    )


def _logistic_probability(model: LogisticRegressionModel) -> Column:
    """Return the probability as a column expression, which stays in whole-stage codegen and builds no vectors."""
    terms = (
        F.col(feature) * weight
        for feature, weight in zip(
            SCALED_FEATURES, model.coefficients.toArray().tolist()
        )
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
