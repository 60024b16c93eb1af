"""ROC curves and AUC, per group and for any number of distinct scores.

The input is a table of score counts: each row has a ``score`` and its numbers of ``positives`` and
``negatives``. Rows with equal scores are aggregated before sorting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.functions.measures import sum_columns
from ontime.operators.ordering import in_order, row_count, sum_of


def roc_steps(score_counts: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and distinct score, with cumulative counts over higher scores and group totals.

    Adds ``scores_above``, ``positives_above``, ``negatives_above``, ``all_positives`` and ``all_negatives``.
    """
    by_score = score_counts.groupBy(*group, "score").agg(
        *sum_columns("positives", "negatives")
    )
    positives = sum_of("positives")
    negatives = sum_of("negatives")
    return (
        in_order(by_score, group, [F.desc("score")])
        .with_preceding(
            scores_above=row_count(),
            positives_above=positives,
            negatives_above=negatives,
        )
        .with_totals(all_positives=positives, all_negatives=negatives)
        .frame
    )


def downsample_roc_steps(
    steps: DataFrame, group: Sequence[str], max_thresholds: int
) -> DataFrame:
    """Merge adjacent :func:`roc_steps` into at most ``max_thresholds`` steps per group.

    The retained thresholds are evenly spaced along the curve rather than by score, so the downsampled
    AUC is within ``2 / max_thresholds`` of the exact value regardless of class balance.
    """
    tpr = F.zeroifnull(F.try_divide("positives_above", "all_positives"))
    fpr = F.zeroifnull(F.try_divide("negatives_above", "all_negatives"))
    segment = F.floor((tpr + fpr) / 2 * max_thresholds).alias("stretch")
    return steps.groupBy(*group, segment).agg(
        F.min("score").alias("score"),
        F.min("positives_above").alias("positives_above"),
        *sum_columns("positives", "negatives"),
    )


def area_under_curve() -> Column:
    """Aggregate :func:`roc_steps` to the AUC: the fraction of (positive, negative) pairs ranked correctly.

    Ties count as half, and the result is null if either class is missing. Pairs are counted as doubles
    because the count overflows a 64-bit integer at a few billion rows.
    """
    concordant_pairs = F.col("negatives") * (
        F.col("positives_above") + F.col("positives") / 2
    )
    return F.try_divide(
        F.sum(concordant_pairs), F.sum("positives").cast("double") * F.sum("negatives")
    )


def auc_by_group(steps: DataFrame, group: Sequence[str]) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc`` from each group's ROC steps."""
    return steps.groupBy(*group).agg(
        *sum_columns("positives", "negatives"), area_under_curve().alias("auc")
    )


def confusion_by_group(
    steps: DataFrame, group: Sequence[str], threshold: float
) -> DataFrame:
    """Compute each group's confusion matrix, accuracy and AUC. Scores above ``threshold`` are predicted positive."""

    def count_outcomes(column: str, prediction: bool) -> Column:
        return F.zeroifnull(
            F.sum(F.when((F.col("score") > threshold) == prediction, F.col(column)))
        )

    num_correct = count_outcomes("positives", True) + count_outcomes("negatives", False)
    return steps.groupBy(*group).agg(
        count_outcomes("positives", True).alias("true_positives"),
        count_outcomes("negatives", True).alias("false_positives"),
        count_outcomes("positives", False).alias("false_negatives"),
        count_outcomes("negatives", False).alias("true_negatives"),
        F.try_divide(num_correct, F.sum("positives") + F.sum("negatives")).alias(
            "accuracy"
        ),
        area_under_curve().alias("auc"),
    )


def roc_curve(steps: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Return one ROC curve point per step. Scores at or above the step's ``threshold`` are predicted positive."""
    true_positives = F.col("positives_above") + F.col("positives")
    false_positives = F.col("negatives_above") + F.col("negatives")
    num_correct = true_positives + F.col("all_negatives") - false_positives
    return steps.select(
        *group,
        (F.col("scores_above") + 1).alias("position"),
        F.col("score").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        F.try_divide(true_positives, "all_positives").alias("tpr"),
        F.try_divide(false_positives, "all_negatives").alias("fpr"),
        (num_correct / (F.col("all_positives") + F.col("all_negatives"))).alias(
            "accuracy"
        ),
    )
