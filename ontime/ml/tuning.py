"""Tune the random forest's tree count and depth by cross-validation.

A smaller forest is a subset of a larger one trained with the same seed. Each fold therefore trains a single
forest with the grid's maximum tree count and depth, then truncates it for each parameter set.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.concurrency import map_concurrently, run_concurrently
from ontime.ml.evaluation import Metrics, metrics_by_group
from ontime.ml.examples import DELAYED, WEIGHT, build_examples, aggregate_examples
from ontime.ml.features import FEATURES, SCALED_FEATURES, FeatureSteps
from ontime.ml.forest import Forest, ForestParams
from ontime.ml.learners import forest_learner
from ontime.ml.models import DelayModel
from ontime.ml.splits import FOLDS, flight_split_random, assign_fold
from ontime.operators.materialize import checkpoint
from ontime.sources.tables import create_local_dataframe

FOREST_GRID = tuple(
    ForestParams(num_trees, max_depth)
    for num_trees, max_depth in product((10, 20), (5, 10))
)


@dataclass(frozen=True)
class GridSearch:
    """Cross-validation metrics for each parameter set and fold."""

    folds: dict[ForestParams, list[Metrics]]

    def mean_auc(self, params: ForestParams) -> float | None:
        """Return the mean AUC for ``params`` over the folds that contain both classes."""
        aucs = [
            metrics.auc for metrics in self.folds[params] if metrics.auc is not None
        ]
        return fmean(aucs) if aucs else None

    @property
    def best(self) -> ForestParams:
        """The parameters with the highest mean AUC; ties are broken by fewer trees, then lower depth."""
        return max(sorted(self.folds), key=lambda params: self.mean_auc(params) or 0.0)


def search_grid(
    cells: DataFrame, grid: Sequence[ForestParams] = FOREST_GRID
) -> GridSearch:
    """Cross-validate each parameter set on the aggregated examples in ``cells``, using their ``fold`` column.

    Unless ``cells`` is already featurized, the feature pipeline is also fitted without the validation fold.
    """
    trials = list(product(grid, range(FOLDS)))

    def predict_fold(fold: int) -> DataFrame:
        features_df = _featurize_for_fold(fold, cells)
        is_held_out = F.col("fold") == fold
        forest = grow_for_grid(features_df.where(~is_held_out), grid)
        trial_ids = [F.lit(trials.index((params, fold))) for params in grid]
        scores = [
            forest.cut_to(params).probability(cells.sparkSession) for params in grid
        ]
        by_trial = F.explode(
            F.map_from_arrays(F.array(*trial_ids), F.array(*scores))
        ).alias("trial", "probability")
        return features_df.where(is_held_out).select(by_trial, WEIGHT, DELAYED)

    predictions = reduce(
        DataFrame.union,
        map_concurrently(cells.sparkSession, predict_fold, range(FOLDS)),
    )
    metric_rows = metrics_by_group(predictions, ["trial"]).collect()
    metrics = {trials[trial_id]: Metrics(*values) for trial_id, *values in metric_rows}
    return GridSearch(
        {
            params: [metrics.get((params, fold), Metrics()) for fold in range(FOLDS)]
            for params in grid
        }
    )


def grow_for_grid(
    vectors: DataFrame, grid: Sequence[ForestParams] = FOREST_GRID
) -> Forest:
    """Fit a forest that can be truncated to any parameter set in the grid, so a refit need not wait for the search."""
    max_params = ForestParams(*map(max, zip(*map(astuple, grid))))
    return forest_learner(max_params).fit(vectors)


def fit_tuned_forest(
    flights: DataFrame, grid: Sequence[ForestParams] = FOREST_GRID
) -> DelayModel:
    """Run the grid search and return the forest with the best parameters, refitted on all valid flights."""
    df = _aggregate_by_fold(flights)

    def refit() -> tuple[FeatureSteps, Forest]:
        features = FeatureSteps.fit(df)
        return features, grow_for_grid(features.transform(df), grid)

    search, (features, forest) = run_concurrently(
        flights.sparkSession, lambda: search_grid(df, grid), refit
    )
    return DelayModel(features, forest.cut_to(search.best))


def forest_grid_search(
    flights: DataFrame, grid: Sequence[ForestParams] = FOREST_GRID
) -> DataFrame:
    """Return the per-fold and mean AUC of each parameter set on the valid flights, flagging the best one."""
    search = search_grid(_aggregate_by_fold(flights), grid)
    best_params = search.best
    usable_rows = sum(metrics.rows for metrics in search.folds[best_params])
    rows = [
        (
            *astuple(params),
            fold,
            usable_rows,
            metrics.rows,
            metrics.auc,
            search.mean_auc(params),
            params == best_params,
        )
        for params, fold_metrics in search.folds.items()
        for fold, metrics in enumerate(fold_metrics)
    ]
    schema = (
        "num_trees int, max_depth int, fold int, usable_rows bigint, fold_rows bigint, "
        "auc double, mean_auc double, is_best boolean"
    )
    return create_local_dataframe(flights.sparkSession, rows, schema)


def feature_importance(model: DelayModel) -> DataFrame:
    """Return the forest's normalised impurity-based feature importances in descending order."""
    forest = model.predictor
    importances = sorted(zip(FEATURES, forest.importances()), key=lambda pair: -pair[1])
    params = astuple(forest.setting)
    rows = [
        (rank, feature, importance, *params)
        for rank, (feature, importance) in enumerate(importances, start=1)
    ]
    schema = (
        "position int, feature string, importance double, num_trees int, max_depth int"
    )
    return create_local_dataframe(model.features.spark, rows, schema)


def _aggregate_by_fold(flights: DataFrame) -> DataFrame:
    return aggregate_examples(
        build_examples(flights), assign_fold(flight_split_random())
    )


def _featurize_for_fold(fold: int, cells: DataFrame) -> DataFrame:
    if set(SCALED_FEATURES) <= set(cells.columns):
        return cells
    pipeline = FeatureSteps.fit(cells.where(F.col("fold") != fold))
    return checkpoint(
        pipeline.transform(cells).select("fold", *SCALED_FEATURES, WEIGHT, DELAYED)
    )
