"""Prune members of large LSH buckets that cannot match a node in another tree, without pairwise comparisons."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.llm.batches import map_batches
from ontime.llm.bloom import BloomFilter
from ontime.llm.minhash import Similarity
from ontime.operators.joins import join_by_id
from ontime.operators.materialize import Sized, materialize


def find_prunable_nodes(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the nodes that miss the threshold even if every shingle they share with other trees matches.

    ``members`` has ``node``, ``tree``, ``shingles`` and an ``is_asked`` flag marking the nodes to check. Shared
    shingles are looked up in a Bloom filter, whose false positives can only retain a prunable node. If they would
    saturate the filter so that nothing is pruned, a join is used instead.
    """
    ranges = map_batches(
        members.select("tree", "shingles"),
        _aggregate_shingle_tree_ranges,
        "shingle long, tree_min long, tree_max long",
    )
    is_shared = (F.min("tree_min") < F.max("tree_max")).alias("is_shared")
    shared = materialize(ranges.groupBy("shingle").agg(is_shared).where("is_shared"))
    find_prunable = (
        _find_prunable_by_filter
        if BloomFilter.has_room_for(shared)
        else _find_prunable_by_join
    )
    prunable = find_prunable(
        members.where("is_asked").select("node", "shingles"), shared, similarity
    )
    return prunable.withColumn("is_hopeless", F.lit(True))


def _find_prunable_by_filter(
    asked: DataFrame, shared: Sized, similarity: Similarity
) -> DataFrame:
    bloom = asked.sparkSession.sparkContext.broadcast(
        BloomFilter.compact(shared, "shingle")
    )

    def select_prunable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = batch["shingles"].flatten()
            row_idx = pc.list_parent_indices(batch["shingles"]).to_numpy()
            sizes = np.bincount(row_idx, minlength=len(batch))
            shared_counts = np.bincount(
                row_idx[bloom.value.passing(shingles.to_numpy())], minlength=len(batch)
            )
            yield batch.select(["node"]).filter(
                ~similarity.is_reached(shared_counts, sizes, shared_counts)
            )

    return map_batches(asked, select_prunable, "node long")


def _find_prunable_by_join(
    asked: DataFrame, shared: Sized, similarity: Similarity
) -> DataFrame:
    occurrences = join_by_id(
        asked.select("node", F.explode("shingles").alias("shingle")), shared, "shingle"
    )
    counts = occurrences.groupBy("node").agg(
        F.count("*").alias("size"), F.count("is_shared").alias("common")
    )
    return counts.where(
        ~similarity.is_reached(F.col("common"), F.col("size"), F.col("common"))
    ).select("node")


def _aggregate_shingle_tree_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each shingle's min and max tree id per batch, so common shingles don't emit a row per node."""
    for batch in batches:
        trees = batch["tree"].take(pc.list_parent_indices(batch["shingles"]))
        occurrences = pa.table({"shingle": batch["shingles"].flatten(), "tree": trees})
        ranges = occurrences.group_by("shingle", use_threads=False).aggregate(
            [("tree", "min"), ("tree", "max")]
        )
        yield from ranges.select(["shingle", "tree_min", "tree_max"]).to_batches()
