"""Fit, apply, save and load an end-to-end delay model."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession

from ontime.errors import ModelSaveError, ArtifactNotFoundError, OutputInUseError
from ontime.ml.examples import (
    HourSource,
    build_examples,
    aggregate_examples,
    with_model_inputs,
)
from ontime.ml.features import FeatureSteps
from ontime.ml.forest import Forest
from ontime.ml.learners import (
    Learner,
    Predictor,
    fit_predictor,
    logistic_learner,
    predict,
)
from ontime.sources.folders import Folder
from ontime.sources.replacing import validate_folder_contents

_log = logging.getLogger(__name__)

_FOLDER = "predictor"
_MANIFEST = "model.json"
_FOREST_FILE = "forest.json"
_MLLIB_ENTRIES = ("data", "metadata", "treesMetadata")


@dataclass(frozen=True)
class DelayModel:
    """A trained predictor bundled with the preprocessing needed to score raw flights."""

    features: FeatureSteps
    predictor: Predictor
    hour_source: HourSource = HourSource.SCHEDULE

    @classmethod
    def fit(cls, learner: Learner, aggregated_df: DataFrame) -> DelayModel:
        """Fit the feature pipeline and then the predictor on the same aggregated examples."""
        features = FeatureSteps.fit(aggregated_df)
        return cls(features, fit_predictor(learner, features.transform(aggregated_df)))

    def predict(self, examples_df: DataFrame) -> DataFrame:
        """Add the features, ``probability`` and ``prediction`` to row-level or aggregated examples."""
        return predict(self.predictor, self.features.transform(examples_df))

    def score(self, flights: DataFrame) -> DataFrame:
        """Derive the model inputs from raw historical or scheduled flights, then apply :meth:`predict`."""
        return self.predict(with_model_inputs(flights, self.hour_source))

    def save(self, location: str, results: Mapping[str, object] | None = None) -> None:
        """Save the predictor and its feature pipeline under ``location``, overwriting any existing model.

        ``results``, such as test metrics, are recorded in the manifest for downstream consumers.
        """
        folder = Folder(self.features.spark, f"{location}/{_FOLDER}")
        validate_folder_contents(folder, _MANIFEST, _FOREST_FILE, *_MLLIB_ENTRIES)
        # Clear the manifest first and write it last, so a partially saved model cannot be loaded.
        folder.write_json(_MANIFEST, {})
        if isinstance(self.predictor, Forest):
            folder.write_json(_FOREST_FILE, self.predictor.to_lists())
        else:
            self.predictor.write().overwrite().save(folder.location)
        self.features.save(location)
        manifest = {
            "predictor": type(self.predictor).__name__,
            "hour_source": self.hour_source.value,
        }
        folder.write_json(_MANIFEST, {**manifest, "results": dict(results or {})})

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> DelayModel:
        """Load a saved model from ``location``."""
        manifest = read_manifest(spark, location)
        folder = Folder(spark, f"{location}/{_FOLDER}")
        if manifest["predictor"] == Forest.__name__:
            predictor = Forest.from_lists(**folder.read_json(_FOREST_FILE))
        else:
            predictor = LogisticRegressionModel.load(folder.location)
        return cls(
            FeatureSteps.load(spark, location),
            predictor,
            HourSource(manifest["hour_source"]),
        )


def read_manifest(spark: SparkSession, location: str) -> dict:
    """Read a saved model's metadata: its ``predictor`` type, ``hour_source`` and ``results``."""
    folder = Folder(spark, f"{location}/{_FOLDER}")
    manifest = folder.read_json(_MANIFEST) if _MANIFEST in folder.entries() else {}
    if manifest.get("predictor") not in (
        Forest.__name__,
        LogisticRegressionModel.__name__,
    ):
        raise ArtifactNotFoundError(
            f"There is no completely saved model of a known kind at {location}."
        )
    return manifest


@contextmanager
def reporting_failed_save(location: str) -> Iterator[None]:
    """Log the outcome of a save, and wrap failures in a ``ModelSaveError`` that includes the location."""
    try:
        yield
    except (OutputInUseError, PySparkException, Py4JJavaError) as error:
        _log.error("Could not save the model at %s: %s", location, error)
        raise ModelSaveError(f"Could not save the model at {location}.") from error
    _log.info("Saved the model at %s", location)


def fit_logistic_baseline(flights: DataFrame) -> DelayModel:
    """Fit a logistic regression model on all valid flights."""
    return DelayModel.fit(
        logistic_learner(), aggregate_examples(build_examples(flights))
    )
