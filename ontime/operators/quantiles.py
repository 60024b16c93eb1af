"""Exact quantiles and equal-frequency bins, computed from value counts rather than from sorted rows."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.operators.joins import broadcast_if_small
from ontime.operators.materialize import checkpoint, measure
from ontime.operators.ordering import in_order, sum_of

MEDIAN = Fraction(1, 2)


def with_cumulative_counts(
    counts: DataFrame, group: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add ``rows_before`` and ``group_rows``, given one row per group and value with its frequency in ``count_col``."""
    ordered = in_order(counts, group, [value_col])
    return (
        ordered.with_preceding(rows_before=sum_of(count_col))
        .with_totals(group_rows=sum_of(count_col))
        .frame
    )


def quantile(value_col: str, fraction: Fraction) -> Column:
    """Aggregate the output of :func:`with_cumulative_counts` to the value at 1-based rank ``ceil(fraction * n)``.

    There is no interpolation, so the median of an even number of rows is the lower middle value.
    """
    is_within_quantile = (
        F.col("rows_before") * fraction.denominator
        < F.col("group_rows") * fraction.numerator
    )
    return F.max(F.when(is_within_quantile, F.col(value_col)))


def split_into_quantile_bins(
    counts: DataFrame,
    df: DataFrame,
    score_col: str,
    tiebreak_col: str,
    label_col: str,
    num_bins: int,
) -> DataFrame:
    """Split ``df``, ordered by ``score_col`` then ``tiebreak_col``, into equal-frequency bins without a full sort.

    ``counts`` has one row per score with its number of ``rows`` and ``positives`` (the sum of the 0/1 ``label_col``),
    which is enough to assign most scores to a bin. Individual rows are needed only for scores that span a bin
    boundary, of which there are fewer than ``num_bins``. Rows with equal ``tiebreak_col`` must be exact duplicates.

    Returns one row per run of consecutive rows, with the columns ``band``, ``score_col``, ``rows`` and ``positives``.
    """
    cumulative = checkpoint(with_cumulative_counts(counts, [], score_col, "rows"))
    first_bin = F.expr(f"rows_before * {num_bins} div group_rows")
    last_bin = F.expr(f"(rows_before + rows - 1) * {num_bins} div group_rows")

    boundary_scores = cumulative.where(first_bin < last_bin).select(
        score_col, F.col("rows_before").alias("start"), "group_rows"
    )
    ties = (
        df.join(broadcast_if_small(measure(boundary_scores)), score_col)
        .groupBy(score_col, "start", "group_rows", tiebreak_col)
        .agg(F.count("*").alias("rows"), F.sum(label_col).alias("positives"))
    )
    ties = (
        in_order(ties, [score_col], [tiebreak_col])
        .with_preceding(ahead=sum_of("rows"))
        .frame
    )
    ties = ties.withColumn("rows_before", F.col("start") + F.col("ahead")).select(
        cumulative.columns
    )

    bin_start = F.expr(f"(band * group_rows + {num_bins - 1}) div {num_bins}")
    bin_end = F.expr(f"((band + 1) * group_rows + {num_bins - 1}) div {num_bins}")
    overlap = F.least(bin_end, F.col("rows_before") + F.col("rows")) - F.greatest(
        bin_start, "rows_before"
    )
    runs = cumulative.where(first_bin == last_bin).unionByName(ties)
    return (
        runs.withColumn("band", F.explode(F.sequence(first_bin, last_bin)))
        .where(overlap > 0)
        .withColumns({"rows": overlap, "positives": F.least("positives", overlap)})
        .select(F.col("band").cast("int"), score_col, "rows", "positives")
    )
