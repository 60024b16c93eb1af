"""Evaluation metrics for model predictions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.ml.examples import DELAYED, WEIGHT
from ontime.ml.learners import DECISION_THRESHOLD
from ontime.operators.roc import area_under_curve, confusion_by_group, roc_steps


@dataclass(frozen=True)
class Metrics:
    """Flight-level confusion counts, accuracy and exact AUC. Accuracy and AUC are ``None`` when undefined."""

    true_positives: int = 0
    false_positives: int = 0
    false_negatives: int = 0
    true_negatives: int = 0
    accuracy: float | None = None
    auc: float | None = None

    @property
    def correct_rows(self) -> int:
        """Number of correctly classified flights."""
        return self.true_positives + self.true_negatives

    @property
    def rows(self) -> int:
        """Total number of flights evaluated."""
        return self.correct_rows + self.false_positives + self.false_negatives

    def __str__(self) -> str:
        return f"AUC {self.auc}, accuracy {self.accuracy} on {self.rows} flights"


def to_score_counts(
    agg_examples: DataFrame, score_col: str = "probability", group: Sequence[str] = ()
) -> DataFrame:
    """Convert scored aggregated examples to the input schema of :mod:`ontime.operators.roc`."""
    positives = F.col(DELAYED)
    negatives = F.col(WEIGHT) - F.col(DELAYED)
    return agg_examples.select(
        *group,
        F.col(score_col).alias("score"),
        positives.alias("positives"),
        negatives.alias("negatives"),
    )


def metrics_by_group(predictions: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute the :class:`Metrics` columns for each group of aggregated predictions."""
    return confusion_by_group(
        roc_steps(to_score_counts(predictions, group=group), group),
        group,
        DECISION_THRESHOLD,
    )


def probability_metrics_by_group(
    predictions: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Compute threshold-independent metrics of the delay probabilities for each group of aggregated predictions.

    Returns ``test_rows``, ``mean_probability``, ``delayed_share``, ``auc`` and ``brier_score``, the mean
    squared difference between predicted probability and outcome.
    """
    probability = F.col("score")
    positives = F.col("positives")
    negatives = F.col("negatives")
    total_rows = F.sum(positives + negatives)
    steps = roc_steps(to_score_counts(predictions, group=group), group)
    return steps.groupBy(*group).agg(
        total_rows.alias("test_rows"),
        (F.sum(probability * (positives + negatives)) / total_rows).alias(
            "mean_probability"
        ),
        (F.sum(positives) / total_rows).alias("delayed_share"),
        area_under_curve().alias("auc"),
        (
            F.sum(positives * (1 - probability) ** 2 + negatives * probability**2)
            / total_rows
        ).alias("brier_score"),
    )


def evaluate(
    predictions: DataFrame,
    score_col: str = "probability",
    threshold: float = DECISION_THRESHOLD,
) -> Metrics:
    """Compute metrics for aggregated predictions, classifying scores above ``threshold`` as delayed."""
    return Metrics(
        **confusion_by_group(
            roc_steps(to_score_counts(predictions, score_col)), [], threshold
        )
        .first()
        .asDict()
    )
