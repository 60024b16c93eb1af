"""Top-N selection and deduplication without a full sort."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontime.operators.materialize import materialize
from ontime.operators.ordering import in_order, row_count

_SAFETY_MARGIN = 1.15
_CUTOFF_GROWTH_FACTOR = 4


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in ``position``.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    position = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return df.withColumn("position", position).where(F.col("position") <= limit)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Return one row per ``key``, assuming that rows with the same key are exact duplicates.

    Like ``distinct``, this drops duplicates in every task before the shuffle, but it compares only the key.
    That is faster for wide rows and leaves each partition sorted by key, so the result also stores efficiently.
    """
    return top_per_group(df, [key], [key], 1).drop("position")


def filter_lowest_keys(
    df: DataFrame,
    key: Column,
    num_keys: int,
    estimated_keys: int,
    key_quantile: Callable[[float], int],
) -> DataFrame:
    """Return all rows whose key is among the ``num_keys`` lowest distinct keys.

    A sort with a large limit would send ``num_keys`` rows from every task to a single one. Instead,
    ``key_quantile(fraction)`` estimates an upper bound covering slightly more than ``num_keys`` keys. Only
    those keys are ranked, and the rows are then filtered by the exact cutoff. A poor estimate
    may cause a retry but never affects correctness.
    """
    fraction = _SAFETY_MARGIN * max(num_keys, 1) / max(estimated_keys, 1)
    while True:
        candidates = df if fraction >= 1 else df.where(key <= key_quantile(fraction))
        candidate_keys = materialize(candidates.select(key.alias("key")).distinct())
        if candidate_keys.rows > num_keys:
            break
        if fraction >= 1:
            return df
        fraction *= _CUTOFF_GROWTH_FACTOR
    ranked = (
        in_order(candidate_keys.frame, [], ["key"])
        .with_preceding(place=row_count())
        .frame
    )
    return df.where(key < ranked.where(F.col("place") == num_keys).first()["key"])
