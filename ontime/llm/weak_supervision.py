"""Weak supervision: train without ground truth from labelers that vote 1, -1 or 0 (abstain).

Spark counts each combination of votes and traits (categorical features) over the full dataset. Both models
are fitted on this count table, whose size depends only on the labelers and traits.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Prior on each labeler's accuracy, and the strength of that prior as a pseudo-count of votes.
_PRIOR_RELIABILITY = 0.85
_PRIOR_VOTES = 20
_RELIABILITY_RANGE = (0.5, 0.99)
_MAX_EM_ITERATIONS = 500
_EM_TOLERANCE = 1e-9

_RIDGE = 1.0
_CLASSIFIER_EPOCHS = 100


@dataclass(frozen=True)
class LabelModel:
    """Estimated labeler accuracies and a logistic classifier with one weight per value of each vote and trait."""

    reliabilities: list[float]
    vote_weights: list[list[float]]
    trait_weights: list[list[float]]

    def probability(self, votes: Column, traits: Column) -> Column:
        """Return the predicted probability of the positive class."""
        terms = [
            F.lit(weights)[votes[index] + 1]
            for index, weights in enumerate(self.vote_weights)
        ]
        terms += [
            F.lit(weights)[traits[index]]
            for index, weights in enumerate(self.trait_weights)
        ]
        return 1 / (1 + F.exp(-sum(terms)))


def fit_label_model(
    df: DataFrame, num_labelers: int, trait_cardinalities: Sequence[int]
) -> LabelModel:
    """Fit a label model on the columns ``votes``, ``traits`` and ``is_certain``, which flags known positives.

    Expectation-maximisation estimates the reliabilities. The classifier is then trained on the resulting
    soft labels of the rows with at least one vote. Its weights are initialised from the reliabilities and
    regularised towards them, so it deviates from the weighted vote only where the data supports it.
    """
    count_table = (
        df.groupBy("votes", "traits", "is_certain")
        .count()
        .orderBy("votes", "traits", "is_certain")
        .toArrow()
    )
    votes = pc.list_flatten(count_table["votes"]).to_numpy().reshape(-1, num_labelers)
    traits = (
        pc.list_flatten(count_table["traits"])
        .to_numpy()
        .reshape(-1, len(trait_cardinalities))
    )
    is_certain = count_table["is_certain"].to_numpy()
    counts = count_table["count"].to_numpy() * (is_certain | votes.any(axis=1))

    reliabilities, soft_labels = estimate_reliabilities(votes, counts, is_certain)
    prior_weights = [
        np.array([-weight, 0, weight]) for weight in _log_odds(reliabilities)
    ]
    prior_weights += [np.zeros(cardinality) for cardinality in trait_cardinalities]
    weights = [
        coefs.tolist()
        for coefs in _fit_classifier(
            np.hstack([votes + 1, traits]), soft_labels, counts, prior_weights
        )
    ]
    return LabelModel(
        reliabilities.tolist(), weights[:num_labelers], weights[num_labelers:]
    )


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, is_certain: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labeler reliabilities and each row's positive-class posterior, assuming independent labeler errors."""
    reliabilities = np.full(votes.shape[1], _PRIOR_RELIABILITY)
    total_votes = counts @ (votes != 0) + _PRIOR_VOTES
    for _ in range(_MAX_EM_ITERATIONS):
        posterior = np.where(
            is_certain, 1.0, _sigmoid(votes @ _log_odds(reliabilities))
        )
        expected_correct = (counts * posterior) @ (votes > 0) + (
            counts * (1 - posterior)
        ) @ (votes < 0)
        prev_reliabilities = reliabilities
        reliabilities = (
            (expected_correct + _PRIOR_RELIABILITY * _PRIOR_VOTES) / total_votes
        ).clip(*_RELIABILITY_RANGE)
        if np.abs(reliabilities - prev_reliabilities).max() < _EM_TOLERANCE:
            break
    return reliabilities, posterior


def _fit_classifier(
    features: np.ndarray,
    targets: np.ndarray,
    counts: np.ndarray,
    prior_weights: list[np.ndarray],
) -> list[np.ndarray]:
    """Fit ridge logistic regression by block coordinate descent. Step sizes use the 1/4 curvature bound."""
    weights = [coefs.copy() for coefs in prior_weights]
    log_odds = sum(coefs[levels] for coefs, levels in zip(weights, features.T))
    for _ in range(_CLASSIFIER_EPOCHS):
        for coefs, prior, levels in zip(weights, prior_weights, features.T):
            gradient = np.bincount(
                levels, counts * (targets - _sigmoid(log_odds)), len(coefs)
            ) - _RIDGE * (coefs - prior)
            step = gradient / (np.bincount(levels, counts, len(coefs)) / 4 + _RIDGE)
            coefs += step
            log_odds += step[levels]
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _log_odds(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))
