"""Random forest that predicts delay rates, trained on aggregated cells with a flight-level bootstrap.

MLlib resamples rows, so it is as likely to drop a cell of a million flights as a cell of one, and its samples
depend on the partitioning. Here, each tree weights a cell's delayed and on-time flights with Poisson samples
derived from a hash of the seed, tree and cell. Each level of all trees is computed in one Spark aggregation
over integers, so the model is deterministic regardless of Spark configuration, partitioning or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.functions.draws import SEED
from ontime.functions.hashing import mix64, generate_odd_multipliers
from ontime.functions.measures import sum_columns
from ontime.ml.examples import DELAYED, WEIGHT
from ontime.operators.materialize import checkpoint
from ontime.operators.ordering import in_order, row_count, sum_of
from ontime.session import _add_package_to_worker_path

_BIN_BITS = 5
_BINS = 1 << _BIN_BITS
_MIN_INFO_GAIN = 1e-9


@dataclass(frozen=True, order=True)
class ForestParams:
    """Random forest hyperparameters. Instances sort from simplest to most complex."""

    num_trees: int
    max_depth: int


@dataclass(frozen=True)
class Forest:
    """A trained forest stored as arrays, with one complete binary tree per row.

    Node 1 is the root, and node ``n`` has children ``2n`` and ``2n + 1``. A flight goes to the right child if
    its value for the node's ``feature`` exceeds the ``threshold``. An unsplit node routes every flight to its
    left child, which inherits the node's delay rate (``share``).
    """

    inputs: list[str]
    feature: np.ndarray
    threshold: np.ndarray
    gain: np.ndarray
    share: np.ndarray

    @property
    def setting(self) -> ForestParams:
        """The forest's number of trees and maximum depth."""
        return ForestParams(len(self.feature), self.feature.shape[1].bit_length() - 1)

    def cut_to(self, params: ForestParams) -> Forest:
        """Truncate the forest to smaller ``params``. Equivalent to retraining with the same cells and seed."""
        num_trees = params.num_trees
        num_leaves = 1 << params.max_depth
        splits = (
            arr[:num_trees, :num_leaves]
            for arr in (self.feature, self.threshold, self.gain)
        )
        return Forest(self.inputs, *splits, self.share[:num_trees, : 2 * num_leaves])

    def chances(self, values: np.ndarray) -> np.ndarray:
        """Predict the delay probability for each row of feature values by averaging leaf delay rates across trees."""
        leaves = _traverse_trees(
            self.feature, self.threshold, values, self.setting.max_depth
        )
        return sum(np.take_along_axis(self.share, leaves, axis=1)) / len(leaves)

    def probability(self, spark: SparkSession) -> Column:
        """Return a column that applies :meth:`chances` to the ``inputs`` columns through an Arrow UDF."""

        def predict_batch(*columns: pa.Array) -> pa.Array:
            return pa.array(self.chances(np.column_stack(columns)))

        _add_package_to_worker_path(spark)
        return F.arrow_udf(predict_batch, "double")(*self.inputs)

    def importances(self) -> list[float]:
        """Return normalized impurity-based feature importances, weighting all trees that have a split equally."""
        tree_gains = [
            np.bincount(feature, gain, len(self.inputs))
            for feature, gain in zip(self.feature, self.gain)
        ]
        normalized_gains = [gains / gains.sum() for gains in tree_gains if gains.any()]
        return np.mean(normalized_gains or tree_gains, axis=0).tolist()

    def to_lists(self) -> dict[str, list]:
        """Serialize the forest to a JSON-compatible dict of lists."""
        return {name: np.asarray(value).tolist() for name, value in vars(self).items()}

    @classmethod
    def from_lists(cls, inputs: list[str], **parts: list) -> Forest:
        """Deserialize a forest from the output of :meth:`to_lists`."""
        return cls(inputs, **{name: np.array(value) for name, value in parts.items()})


@dataclass(frozen=True)
class ForestLearner:
    """Random forest estimator using Gini impurity, sqrt(n) random features per node and 32 bins per feature."""

    inputs: tuple[str, ...]
    setting: ForestParams
    seed: int = SEED

    def fit(self, cells_df: DataFrame) -> Forest:
        """Train on cells containing the ``inputs`` columns. Only per-node, per-bin totals reach the driver."""
        edges = self._bin_edges(cells_df)
        binned_df = checkpoint(
            cells_df.groupBy(self._packed_bins(edges).alias("bins")).agg(
                *sum_columns(WEIGHT, DELAYED)
            )
        )
        _add_package_to_worker_path(cells_df.sparkSession)

        num_trees = self.setting.num_trees
        num_leaves = 1 << self.setting.max_depth
        feature = np.zeros((num_trees, num_leaves), np.int32)
        last_left_bin = np.full((num_trees, num_leaves), _BINS - 1, np.int8)
        gain = np.zeros((num_trees, num_leaves))
        rates = np.zeros((num_trees, 2 * num_leaves))
        for depth in range(self.setting.max_depth):
            nodes = slice(1 << depth, 2 << depth)
            candidates = self._offered_features(depth)
            build_histograms = partial(
                _build_split_histograms, feature, last_left_bin, candidates, self.seed
            )
            flights, delayed = _merge_histograms(
                binned_df.mapInArrow(
                    build_histograms, "slot long, flights long, delayed long"
                ),
                candidates,
            )
            if depth == 0:
                root_flights = flights.sum(axis=(1, 2, 3))
                root_delayed = delayed.sum(axis=(1, 2, 3))
                rates[:, 1] = _delay_rates(
                    root_delayed,
                    root_flights,
                    root_delayed.sum() / max(root_flights.sum(), 1),
                )
            best_idx, last_left_bin[:, nodes], gain[:, nodes], child_rates = (
                _find_best_splits(flights, delayed, rates[:, nodes])
            )
            feature[:, nodes] = np.take_along_axis(
                candidates, best_idx[..., None], axis=2
            )[..., 0]
            rates[:, 2 << depth : 4 << depth] = child_rates
        return Forest(
            list(self.inputs), feature, edges[feature, last_left_bin], gain, rates
        )

    def _bin_edges(self, cells_df: DataFrame) -> np.ndarray:
        """Compute inclusive upper bin edges: one bin per distinct value if they fit, else flight-weighted quantiles."""
        values_df = cells_df.select(
            F.posexplode(F.array(*self.inputs)).alias("input", "value"), WEIGHT
        )
        ranked_df = (
            in_order(
                values_df.groupBy("input", "value").agg(*sum_columns(WEIGHT)),
                ["input"],
                ["value"],
            )
            .with_preceding(place=row_count(), before=sum_of(WEIGHT))
            .with_totals(values=row_count(), total=sum_of(WEIGHT))
            .frame
        )
        quantile_bin = F.expr(f"(2 * before + {WEIGHT}) * {_BINS} div (2 * total)")
        bin_idx = F.when(F.col("values") <= _BINS, F.col("place")).otherwise(
            quantile_bin
        )
        edge_rows = (
            ranked_df.groupBy("input", bin_idx)
            .agg(F.max("value").alias("edge"))
            .collect()
        )
        edges = np.full((len(self.inputs), _BINS), np.finfo(float).max)
        for feature_idx, feature_edges in enumerate(edges):
            inner_edges = sorted(
                row.edge for row in edge_rows if row.input == feature_idx
            )[:-1]
            feature_edges[: len(inner_edges)] = inner_edges
        return edges

    def _packed_bins(self, edges: np.ndarray) -> Column:
        """Bit-pack a cell's bin indices into one long, the grouping key for cells that no tree can distinguish."""

        def build_search_sql(
            name: str, feature_edges: np.ndarray, first_bin: int, num_bins: int
        ) -> str:
            if num_bins == 1:
                return f"{first_bin}L"
            lower, upper = (
                build_search_sql(name, feature_edges, start, num_bins // 2)
                for start in (first_bin, first_bin + num_bins // 2)
            )
            return f"IF({name} <= {float(feature_edges[first_bin + num_bins // 2 - 1])!r}D, {lower}, {upper})"

        bin_exprs = (
            build_search_sql(name, feature_edges, 0, _BINS)
            for name, feature_edges in zip(self.inputs, edges)
        )
        return F.expr(
            " | ".join(
                f"shiftleft({bin_expr}, {_BIN_BITS * feature_idx})"
                for feature_idx, bin_expr in enumerate(bin_exprs)
            )
        )

    def _offered_features(self, depth: int) -> np.ndarray:
        """Sample the candidate split features for each tree and node at the given depth."""
        sort_keys = np.random.default_rng([self.seed, depth]).random(
            (self.setting.num_trees, 1 << depth, len(self.inputs))
        )
        return sort_keys.argsort(axis=2)[
            ..., : math.ceil(math.sqrt(len(self.inputs)))
        ].astype(np.int32)


def sample_poisson(means: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Convert each column of 64-bit hashes to Poisson samples with that column's mean, using the inverse CDF."""
    uniform = (hashes >> np.uint64(11)) * 2.0**-53
    samples = np.zeros(hashes.shape)
    for mean in np.unique(means[means > 0]):
        half_width = int(9 * math.sqrt(mean)) + 12
        columns = np.flatnonzero(means == mean)
        support = np.arange(max(mean - half_width, 0), mean + half_width)
        log_probs = np.append(0, np.cumsum(np.log(mean / support[1:])))
        cumulative = np.cumsum(np.exp(log_probs - log_probs.max()))
        samples[:, columns] = support[0] + np.searchsorted(
            cumulative / cumulative[-1], uniform[:, columns]
        )
    return samples


def _build_split_histograms(
    feature: np.ndarray,
    last_left_bin: np.ndarray,
    offered: np.ndarray,
    seed: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's bootstrapped total and delayed flight counts per ``slot`` (tree, node, candidate feature, bin)."""
    num_trees, level_size, num_candidates = offered.shape
    histograms = np.zeros((2, num_trees, level_size * num_candidates * _BINS))
    tree_seeds = mix64(
        generate_odd_multipliers(2 * num_trees) + np.uint64(seed)
    ).reshape(num_trees, 2, 1)
    for batch in batches:
        packed_bins, flights, delayed = (
            batch[name].to_numpy() for name in ("bins", WEIGHT, DELAYED)
        )
        bins = (
            (packed_bins[:, None] >> _BIN_BITS * np.arange(64 // _BIN_BITS)) % _BINS
        ).astype(np.int8)
        hashes = mix64(mix64(packed_bins.view(np.uint64)) ^ tree_seeds)
        sampled_delayed = sample_poisson(delayed, hashes[:, 0])
        sampled_flights = sampled_delayed + sample_poisson(
            flights - delayed, hashes[:, 1]
        )
        for tree, nodes in enumerate(
            _traverse_trees(feature, last_left_bin, bins, level_size.bit_length() - 1)
            - level_size
        ):
            candidate_bins = np.take_along_axis(
                bins, offered[tree].take(nodes, axis=0), axis=1
            )
            slots = (
                (nodes[:, None] * num_candidates + np.arange(num_candidates)) * _BINS
                + candidate_bins
            ).ravel()
            for histogram, weights in zip(
                histograms[:, tree], (sampled_flights[tree], sampled_delayed[tree])
            ):
                histogram += np.bincount(
                    slots, weights.repeat(num_candidates), len(histogram)
                )
    nonzero_slots = np.flatnonzero(histograms[0])
    yield pa.record_batch(
        [nonzero_slots, *histograms.reshape(2, -1)[:, nonzero_slots].astype(np.int64)],
        ["slot", "flights", "delayed"],
    )


def _merge_histograms(histograms_df: DataFrame, offered: np.ndarray) -> np.ndarray:
    merged = (
        histograms_df.groupBy("slot").agg(*sum_columns("flights", "delayed")).toArrow()
    )
    histograms = np.zeros((2, offered.size * _BINS))
    histograms[:, merged["slot"].to_numpy()] = (
        merged["flights"].to_numpy(),
        merged["delayed"].to_numpy(),
    )
    return histograms.reshape(2, *offered.shape, _BINS)


def _find_best_splits(
    flights: np.ndarray, delayed: np.ndarray, parent_rate: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the best split per tree and node: candidate feature index, last left bin, gain and child delay rates."""
    left_count = flights.cumsum(axis=3)
    left_delayed = delayed.cumsum(axis=3)
    default_rate = parent_rate[..., None, None]
    right_count = left_count[..., -1:] - left_count
    right_delayed = left_delayed[..., -1:] - left_delayed
    left_rate, right_rate = _delay_rates(
        left_delayed, left_count, default_rate
    ), _delay_rates(right_delayed, right_count, default_rate)
    gains = (
        left_count
        * right_count
        / np.maximum(left_count + right_count, 1)
        * (left_rate - right_rate) ** 2
    )

    gains, left_rate, right_rate = (
        arr.reshape(*parent_rate.shape, -1) for arr in (gains, left_rate, right_rate)
    )
    best_idx = np.where(
        gains.max(axis=2) > _MIN_INFO_GAIN, gains.argmax(axis=2), _BINS - 1
    )
    gain, *child_rates = (
        np.take_along_axis(arr, best_idx[..., None], axis=2)
        for arr in (gains, left_rate, right_rate)
    )
    return (
        best_idx // _BINS,
        best_idx % _BINS,
        gain[..., 0],
        np.dstack(child_rates).reshape(len(flights), -1),
    )


def _traverse_trees(
    feature: np.ndarray, threshold: np.ndarray, values: np.ndarray, depth: int
) -> np.ndarray:
    """Return the index of the node that each row of ``values`` reaches at ``depth`` in each tree."""
    nodes = np.ones((len(feature), len(values)), np.intp)
    row_offsets = np.arange(len(values)) * values.shape[1]
    for tree_nodes, features, thresholds in zip(nodes, feature, threshold):
        for _ in range(depth):
            tree_nodes += tree_nodes + (
                values.take(row_offsets + features.take(tree_nodes))
                > thresholds.take(tree_nodes)
            )
    return nodes


def _delay_rates(
    delayed: np.ndarray, flights: np.ndarray, default_rate: np.ndarray | float
) -> np.ndarray:
    return np.where(flights > 0, delayed / np.maximum(flights, 1), default_rate)
