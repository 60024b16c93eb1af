"""Count the points in many two-dimensional ranges without a range join.

Each group is split along ``x`` into tiles a few ranges wide. In every tile that a range overlaps, its count is the
prefix count at its end minus the prefix count at its start. Ranked by ``x``, the points before an endpoint decompose
into one aligned (dyadic) block per set bit of its rank, and a running count along ``y`` within those blocks gives
the result. The row count therefore grows with the logarithm of the tile size, not with the number of pairs.

Each tile is shuffled to a single task before its rows are exploded. If a tile is too large for one task, its blocks
are distributed across all tasks.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.functions.measures import sum_columns
from ontime.operators.joins import has_skewed_key
from ontime.operators.materialize import materialize_parquet
from ontime.operators.ordering import OrderedGroups, in_order, in_task_order, sum_of
from ontime.settings import max_group_rows, shuffle_partitions

# On ties, a range's start sorts before the points and its end sorts after them.
# An endpoint's kind is also the sign applied to its prefix count.
_START, _POINT, _END = -1, 0, 1

# Wider tiles split fewer ranges; narrower tiles need fewer block levels.
_RANGES_PER_TILE = 4

# Each task runs two sorts and an aggregation, so it gets a third of the input of a task with one such step.
_TASKS_PER_PARTITION = 3


def count_in_ranges(
    points: DataFrame, ranges: DataFrame, group: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return the ``id`` and the ``points`` and ``below`` counts of each range that contains a point from its group.

    Points have an ``id``, ``x`` and ``y``. Ranges have an ``id``, inclusive bounds ``x_from`` and ``x_to``,
    and the ``y`` threshold for ``below``; their ``keep`` columns are passed through. IDs must be unique in each input.
    Both inputs are read several times.
    """
    tile_keys = [*group, "tile"]
    tiled = _assign_tiles(points, ranges, group, keep)
    # In a tile near the size limit, each row explodes into about log2(limit) rows.
    fanout = max_group_rows(tiled.sparkSession).bit_length()
    is_skewed = has_skewed_key(
        tiled.select(*tile_keys, F.explode(F.lit(list(range(fanout))))), tile_keys
    )
    # Without an explicit count, Spark would coalesce these partitions based on their size before the explode.
    num_partitions = _TASKS_PER_PARTITION * shuffle_partitions(tiled.sparkSession)
    unskewed = _count_in_blocks(
        tiled.where(~is_skewed).repartition(num_partitions, *tile_keys),
        tile_keys,
        in_task_order,
    )
    # A checkpoint would inherit this filter as a constraint, which Spark fails to rewrite when groups are sliced.
    skewed = _count_in_blocks(
        materialize_parquet(tiled.where(is_skewed), "crowded_tiles"),
        tile_keys,
        in_order,
    )
    return (
        unskewed.unionByName(skewed)
        .groupBy("id", *keep)
        .agg(*sum_columns("points", "below"))
        .where(F.col("points") > 0)
    )


def _assign_tiles(
    points: DataFrame, ranges: DataFrame, group: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Assign each point to its ``tile``, and each range to the one or two tiles that it overlaps."""
    width = F.abs(_to_sortable_double("x_to") - _to_sortable_double("x_from"))
    max_width = ranges.select(F.max(F.nanvl(width, F.lit(0.0)))).first()[0] or 1.0

    def get_tile_index(column: str) -> Column:
        """Return the tile index. It is non-decreasing in ``column`` because ``floor`` clamps to the long range."""
        return F.floor(_to_sortable_double(column) / (_RANGES_PER_TILE * max_width))

    range_tiles = F.explode(
        F.sequence(get_tile_index("x_from"), get_tile_index("x_to"))
    )
    tiled_ranges = ranges.select(
        *dict.fromkeys([*group, *keep]),
        range_tiles.alias("tile"),
        "id",
        "x_from",
        "x_to",
        "y"
    )
    tiled_points = points.select(
        *group, get_tile_index("x").alias("tile"), "id", F.col("x").alias("x_from"), "y"
    )
    return tiled_ranges.withColumn("is_range", F.lit(True)).unionByName(
        tiled_points, allowMissingColumns=True
    )


def _to_sortable_double(column: str) -> Column:
    """Convert ``column`` to a double, mapping null to -inf and NaN to +inf to match their sort order."""
    return F.nanvl(F.coalesce(column, F.lit(-math.inf)), F.lit(math.inf))


def _count_in_blocks(
    tiled: DataFrame,
    tile_keys: Sequence[str],
    order_groups: Callable[..., OrderedGroups],
) -> DataFrame:
    """Compute each block's signed contribution to a range's ``points`` and ``below``. Tiles are independent."""
    kind = F.col("kind")
    is_point = kind == _POINT
    point_count = sum_of(is_point.cast("long"))
    events = (
        tiled.withColumn(
            "kind",
            F.explode(
                F.when(F.col("is_range"), F.lit([_START, _END])).otherwise(
                    F.lit([_POINT])
                )
            ),
        )
        .withColumn("x", F.when(kind == _END, F.col("x_to")).otherwise(F.col("x_from")))
        .drop("is_range", "x_from", "x_to")
    )
    ranked = order_groups(events, tile_keys, ["x", "kind", "id"]).with_preceding(
        rank=point_count
    )
    ranked = ranked.with_totals(tile_points=point_count).frame.where(
        F.col("tile_points") > 0
    )

    # A point precedes an endpoint if, at the highest bit where their ranks differ, it has a 0 and the endpoint a 1.
    block_events = (
        ranked.withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.length(F.bin("tile_points")) - 1))
        )
        .where(is_point == (F.getbit("rank", "level") == 0))
        .withColumn("block", F.expr("shiftright(rank, level + 1)"))
        .drop("x", "rank", "tile_points")
    )
    ordered_by_y = order_groups(
        block_events, [*tile_keys, "level", "block"], ["y", is_point, "id", "kind"]
    )
    counts = ordered_by_y.with_preceding(below=point_count).frame.where(~is_point)
    return counts.withColumns(
        {
            "points": kind * F.expr("shiftleft(1L, level)"),
            "below": kind * F.col("below"),
        }
    )
