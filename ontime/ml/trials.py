"""Train several models concurrently and union their held-out predictions for evaluation in a single pass."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.concurrency import map_concurrently
from ontime.ml.examples import build_examples, aggregate_examples
from ontime.ml.features import FeatureSteps
from ontime.ml.learners import Learner, fit_predictor, predict
from ontime.ml.splits import TEST, TRAIN, filter_split, assign_split_by_month
from ontime.operators.materialize import checkpoint

# Each fit is a sequence of short stages, so several must run concurrently to saturate even a small cluster.
_MAX_CONCURRENT_FITS = 9


@dataclass(frozen=True)
class Trial:
    """A learner with its training and test sets, both aggregated and featurized."""

    learner: Learner
    training: DataFrame
    test: DataFrame

    def run(self) -> DataFrame:
        """Fit on the training set and return the test set with predictions."""
        return predict(fit_predictor(self.learner, self.training), self.test)


def run_trials(trials: Mapping[str | int, Trial], key_col: str) -> DataFrame:
    """Run trials concurrently, starting in order, and union their predictions with the trial key in ``key_col``."""
    spark = next(iter(trials.values())).training.sparkSession
    predictions = map_concurrently(
        spark, Trial.run, trials.values(), _MAX_CONCURRENT_FITS
    )
    return reduce(
        DataFrame.union,
        (df.withColumn(key_col, F.lit(key)) for key, df in zip(trials, predictions)),
    )


def split_by_month(flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return aggregated training and test sets split by month, with features fitted on the training months only."""
    aggregated_df = aggregate_examples(build_examples(flights), assign_split_by_month())
    features_df = checkpoint(
        FeatureSteps.fit(filter_split(aggregated_df, TRAIN)).transform(aggregated_df)
    )
    return filter_split(features_df, TRAIN), filter_split(features_df, TEST)
