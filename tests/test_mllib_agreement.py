"""Verify that the pipeline on aggregated examples matches the standard MLlib stages on individual flights."""

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array

from ontime.ml.evaluation import evaluate
from ontime.ml.examples import (
    LABEL,
    attach_origin_avg,
    build_examples,
    aggregate_examples,
)
from ontime.ml.features import FEATURES, INDEX_COLUMNS, VECTOR_COLUMN
from ontime.ml.models import fit_logistic_baseline
from ontime.sources.tables import read_flights
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def flights(spark, sample_dir):
    return read_flights(spark, sample_dir)


@pytest.fixture(scope="module")
def model(flights):
    return fit_logistic_baseline(flights)


@pytest.fixture(scope="module")
def by_mllib(flights):
    stages = [
        StringIndexer(
            inputCols=list(INDEX_COLUMNS.values()), outputCols=list(INDEX_COLUMNS)
        ),
        VectorAssembler(inputCols=list(FEATURES), outputCol="unscaled"),
        StandardScaler(inputCol="unscaled", outputCol=VECTOR_COLUMN),
        LogisticRegression(labelCol=LABEL),
    ]
    examples_df = attach_origin_avg(build_examples(flights))
    return Pipeline(stages=stages).fit(examples_df).transform(examples_df)


def test_feature_vectors_match_mllib(flights, model, by_mllib):
    feature_cols = [
        vector_to_array(VECTOR_COLUMN)[i].alias(feature)
        for i, feature in enumerate(FEATURES)
    ]
    actual_df = model.features.transform(build_examples(flights))
    assert_same_rows(
        actual_df.select("flight_id", *feature_cols),
        by_mllib.select("flight_id", *feature_cols),
    )


def test_auc_and_accuracy_match_mllib(flights, model, by_mllib):
    metrics = evaluate(model.predict(aggregate_examples(build_examples(flights))))
    expected_auc = BinaryClassificationEvaluator(labelCol=LABEL, numBins=0).evaluate(
        by_mllib
    )
    expected_accuracy = MulticlassClassificationEvaluator(
        labelCol=LABEL, metricName="accuracy"
    ).evaluate(by_mllib)
    assert (metrics.auc, metrics.accuracy) == pytest.approx(
        (expected_auc, expected_accuracy), abs=1e-5
    )
