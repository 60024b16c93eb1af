"""Find similarity edges in large candidate buckets without materializing all pairs.

A bucket (``home``) has build-side rows, and probe-side rows (``is_guest``) that must be compared with all of
them. It is partitioned into a grid of tiles, each with a bounded number of build-side shingles and probe rows.
A shingle set is shuffled once per tile rather than once per pair, and a tile emits only edges that merge two
connected components (``tree``).
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.llm.batches import Ragged, map_batches, ragged_ranges
from ontime.llm.minhash import Similarity
from ontime.operators.joins import join_by_id
from ontime.operators.materialize import materialize
from ontime.settings import shuffle_partitions

_HOST_SHINGLES_PER_TILE = 500_000
_GUESTS_PER_TILE = 2_000
_EDGE_SCHEMA = pa.schema({"node": pa.int64(), "other": pa.int64()})


class _TileEntry(NamedTuple):
    tile: int
    is_guest: bool
    tree: int
    signature: np.ndarray
    shingles: np.ndarray


class _ShingleIndex:
    """A tile's build-side rows, with dictionary-encoded shingles for vectorized comparison against a probe row."""

    def __init__(self, entries: list[_TileEntry], similarity: Similarity):
        self._similarity = similarity
        self._trees = np.array([entry.tree for entry in entries])
        self._signatures = np.stack([entry.signature for entry in entries])
        self._shingles, shingle_ids = np.unique(
            np.concatenate([entry.shingles for entry in entries]), return_inverse=True
        )
        self._sets = Ragged.of_lengths(
            shingle_ids, np.array([len(entry.shingles) for entry in entries])
        )

    def linked_trees(self, probe: _TileEntry) -> list[int]:
        """Return the other components that match ``probe``, and merge them into its component in this index."""
        other_rows = np.flatnonzero(self._trees != probe.tree)
        candidates = other_rows[
            self._similarity.screen(self._signatures[other_rows], probe.signature)[0]
        ]
        if len(candidates) == 0:
            return []
        positions = np.searchsorted(self._shingles, probe.shingles).clip(
            max=len(self._shingles) - 1
        )
        is_probe_shingle = np.zeros(len(self._shingles), bool)
        is_probe_shingle[positions[self._shingles[positions] == probe.shingles]] = True
        set_ranges = ragged_ranges(
            self._sets.offsets[candidates], self._sets.lengths[candidates]
        )
        intersection_sizes = np.add.reduceat(
            is_probe_shingle[self._sets.values[set_ranges.values]],
            set_ranges.offsets[:-1],
        )
        is_match = self._similarity.is_reached(
            intersection_sizes, set_ranges.lengths, len(probe.shingles)
        )
        components = np.unique(self._trees[candidates[is_match]])
        self._trees[np.isin(self._trees, components)] = probe.tree
        return components.tolist()


def find_edges_in_buckets(
    bucket_members: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return enough component edges (``node``, ``other``) to connect each probe row to every similar build row.

    ``bucket_members`` is a materialized table of ``home``, ``is_guest``, ``node``, ``tree`` and ``n_shingles``.
    ``shingle_sets`` holds each node's ``signature`` and ``shingles``.
    """
    is_probe = F.col("is_guest")
    grid_sizes = bucket_members.groupBy("home").agg(
        F.ceil(F.count_if(is_probe) / _GUESTS_PER_TILE).alias("grid_rows"),
        F.ceil(
            F.sum(F.when(~is_probe, F.col("n_shingles"))) / _HOST_SHINGLES_PER_TILE
        ).alias("grid_columns"),
    )

    def explode_grid_axis(size_column: str, is_hashed: Column) -> Column:
        hashed_index = F.array(F.pmod(F.xxhash64("node"), size_column))
        all_indices = F.sequence(F.lit(0), F.col(size_column) - 1)
        return F.explode(F.when(is_hashed, hashed_index).otherwise(all_indices))

    tile_entries = (
        join_by_id(bucket_members, materialize(grid_sizes), "home")
        .join(
            shingle_sets.select("node", "signature", "shingles").hint("merge"), "node"
        )
        .withColumn("row", explode_grid_axis("grid_rows", is_probe))
        .withColumn("column", explode_grid_axis("grid_columns", ~is_probe))
        .withColumn("tile", F.xxhash64("home", "row", "column"))
        .select(*_TileEntry._fields)
        .repartition(shuffle_partitions(bucket_members.sparkSession), "tile")
        .sortWithinPartitions("tile", "is_guest", "tree")
    )
    return map_batches(
        tile_entries, partial(_search_tiles, similarity), "node long, other long"
    )


def _search_tiles(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    columns_by_batch = (
        (column.to_numpy(zero_copy_only=False) for column in batch.columns)
        for batch in batches
    )
    entries = (
        _TileEntry(*row) for columns in columns_by_batch for row in zip(*columns)
    )
    for _, tile_entries in groupby(entries, lambda entry: entry.tile):
        if edges := list(_find_tile_edges(tile_entries, similarity)):
            yield pa.record_batch(list(zip(*edges)), schema=_EDGE_SCHEMA)


def _find_tile_edges(
    tile_entries: Iterable[_TileEntry], similarity: Similarity
) -> Iterator[tuple[int, int]]:
    """Yield a tile's edges by streaming probe rows against an in-memory index. Build rows must come first."""
    index = None
    for is_probe, entries in groupby(tile_entries, lambda entry: entry.is_guest):
        if not is_probe:
            index = _ShingleIndex(list(entries), similarity)
        elif index:
            yield from (
                (probe.tree, component)
                for probe in entries
                for component in index.linked_trees(probe)
            )
