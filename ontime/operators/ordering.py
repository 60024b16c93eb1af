"""Running aggregates over ordered groups of any size.

A window function sorts each group in a single task. Groups too large for one task are therefore
range-partitioned by sort key into slices. The window is evaluated per slice and merged with the
partial aggregates of the preceding slices, which gives the same result as a window over the whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ontime.operators.joins import SAMPLE_ROWS, join_lookup
from ontime.operators.materialize import checkpoint, materialize
from ontime.settings import max_group_rows, shuffle_partitions

_SLICE = "_slice"
_UNSLICED = -1
_IS_LARGE = "_is_large"
_IS_FIRST_COPY = "_is_first_copy"


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate whose partial results can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_of(value: Column | str) -> MergeableAggregate:
    """Build a sum aggregate that yields 0 for empty input."""
    return MergeableAggregate(
        _to_column(value),
        F.sum,
        lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
    )


def row_count() -> MergeableAggregate:
    """Build a row count aggregate."""
    return sum_of(F.lit(1))


def max_of(value: Column | str) -> MergeableAggregate:
    """Build a max aggregate. For a struct that starts with the sort key, it selects the latest value."""
    return MergeableAggregate(_to_column(value), F.max, F.greatest)


def min_of(value: Column | str) -> MergeableAggregate:
    """Build a min aggregate. For a struct that starts with the sort key, it selects the earliest value."""
    return MergeableAggregate(_to_column(value), F.min, F.least)


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped rows with a total order within each group. Created by :func:`in_order` or :func:`distinct_in_order`."""

    _rows: DataFrame
    _group: Sequence[str]
    _order: Sequence[Column | str]
    is_sliced: bool = False

    @property
    def frame(self) -> DataFrame:
        """The DataFrame with all columns added so far."""
        return self._rows.drop(_SLICE)

    def with_columns(self, **columns: Column) -> OrderedGroups:
        """Add columns that depend only on the current row."""
        return replace(self, _rows=self._rows.withColumns(columns))

    def with_preceding(self, **aggs: MergeableAggregate) -> OrderedGroups:
        """Add running aggregates over all preceding rows in the group, excluding the current row."""
        bounds = (Window.unboundedPreceding, -1)
        preceding_rows = (
            Window.partitionBy(*self._group, _SLICE)
            .orderBy(*self._order)
            .rowsBetween(*bounds)
        )
        preceding_slices = (
            Window.partitionBy(*self._group).orderBy(_SLICE).rowsBetween(*bounds)
        )
        df, slice_aggs = self._carry(aggs, preceding_slices)
        merged = {
            name: agg.merge(
                slice_aggs[name], agg.aggregate(agg.value).over(preceding_rows)
            )
            for name, agg in aggs.items()
        }
        return replace(self, _rows=df.withColumns(merged))

    def with_totals(self, **aggs: MergeableAggregate) -> OrderedGroups:
        """Add group-level aggregates to each row."""
        current_slice = Window.partitionBy(*self._group, _SLICE)
        df, slice_aggs = self._carry(aggs, Window.partitionBy(*self._group))
        totals = {
            name: F.coalesce(
                slice_aggs[name], agg.aggregate(agg.value).over(current_slice)
            )
            for name, agg in aggs.items()
        }
        return replace(self, _rows=df.withColumns(totals))

    def _carry(
        self, aggs: dict[str, MergeableAggregate], window: WindowSpec
    ) -> tuple[DataFrame, dict[str, Column]]:
        """Return the rows and columns of per-slice aggregates merged over ``window`` (null for unsliced groups)."""
        if not self.is_sliced:
            return self._rows, dict.fromkeys(aggs, F.lit(None))
        keys = [*self._group, _SLICE]
        slice_aggs = (
            self._rows.where(F.col(_SLICE) != _UNSLICED)
            .groupBy(*keys)
            .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
            .withColumns(
                {
                    name: agg.aggregate(F.col(name)).over(window)
                    for name, agg in aggs.items()
                }
            )
        )
        return join_lookup(self._rows, materialize(slice_aggs), keys), {
            name: F.col(name) for name in aggs
        }


def in_order(
    frame: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> OrderedGroups:
    """Group and order an aggregation result, materializing it so that it is computed only once.

    ``order`` must be unique within each group. If ``group`` is empty, all rows form one group.
    """
    materialized = materialize(frame.withColumn(_SLICE, F.lit(_UNSLICED)))
    if materialized.rows > max_group_rows(frame.sparkSession):
        small, large = _split_by_group_size(materialized.frame, group)
        if large is not None:
            return OrderedGroups(
                small.unionByName(_assign_range_slices(large, group, order)),
                group,
                order,
                is_sliced=True,
            )
    return OrderedGroups(materialized.frame, group, order)


def in_task_order(
    frame: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> OrderedGroups:
    """Like :func:`in_order`, for groups known to fit in one task. Rows partitioned by group are not reshuffled."""
    return OrderedGroups(frame.withColumn(_SLICE, F.lit(_UNSLICED)), group, order)


def distinct_in_order(
    frame: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> OrderedGroups:
    """Deduplicate and order a stored table. ``order`` must be unique among the distinct rows of each group.

    Small groups are deduplicated and ordered with a single shuffle and sort. Large groups
    are deduplicated map-side before they are sliced.
    """
    small, large = _split_by_group_size(frame, group)
    group_window = Window.partitionBy(*group, _SLICE).orderBy(*order)
    deduped = (
        small.withColumn(_SLICE, F.lit(_UNSLICED))
        .withColumn(
            _IS_FIRST_COPY,
            F.rank().over(group_window) == F.row_number().over(group_window),
        )
        .where(_IS_FIRST_COPY)
        .drop(_IS_FIRST_COPY)
    )
    if large is None:
        return OrderedGroups(deduped, group, order)
    return OrderedGroups(
        deduped.unionByName(_assign_range_slices(large.distinct(), group, order)),
        group,
        order,
        is_sliced=True,
    )


def _split_by_group_size(
    frame: DataFrame, group: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of small groups and the rows of large groups (``None`` if there are no large groups).

    Sizes are estimated from a sample. The estimate only affects routing; every row is in exactly one output.
    """
    if not group:
        return frame.where(F.lit(False)), frame
    max_rows = max_group_rows(frame.sparkSession)
    fraction = min(1.0, SAMPLE_ROWS / max_rows)
    sizes = frame.sample(fraction, seed=0).groupBy(*group).count()
    large_groups = materialize(
        sizes.where(F.col("count") > max_rows * fraction).select(
            *group, F.lit(True).alias(_IS_LARGE)
        )
    )
    if large_groups.rows == 0:
        return frame, None
    flagged = join_lookup(frame, large_groups, group)
    return flagged.where(F.isnull(_IS_LARGE)).drop(_IS_LARGE), flagged.where(
        _IS_LARGE
    ).drop(_IS_LARGE)


def _assign_range_slices(
    frame: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Assign slice IDs by range partitioning. The checkpoint pins the bounds, which Spark resamples on each run."""
    partitioned = frame.repartitionByRange(
        shuffle_partitions(frame.sparkSession), *group, *order
    )
    return checkpoint(partitioned.withColumn(_SLICE, F.spark_partition_id()))


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
