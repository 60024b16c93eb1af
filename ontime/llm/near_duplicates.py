"""Near-duplicate detection using MinHash LSH, Bayesian candidate pruning and exact Jaccard verification.

Exact duplicates are first collapsed into one node. Nodes that share an LSH bucket are candidates, but a
bucket's pairs are never enumerated:

1. Each node is compared only with the head (best-connected node) of each of its buckets, and is attached to
   the closest head if the match is verified. This groups near duplicates into one tree at linear cost.
2. Only nodes outside their bucket head's tree (``is_stranger``) can add an edge that merges components. In
   large buckets, these nodes are pruned if too few of their shingles occur in other trees. This exact bound
   clears buckets caused by shared boilerplate (see ``crowds``). The remaining out-of-tree nodes are compared
   with the members of their buckets in tiles of bounded size (see ``tiles``).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontime.llm.batches import map_batches, map_texts
from ontime.llm.bloom import BloomFilter
from ontime.llm.components import merge_trees, find_tree_roots, with_root
from ontime.llm.corpus import (
    DOCUMENT_KEY,
    content_hash,
    document_key,
    nest_rows,
    exclude_documents,
)
from ontime.llm.crowds import find_prunable_nodes
from ontime.llm.minhash import SKETCH_COLUMNS, Similarity
from ontime.llm.tiles import find_edges_in_buckets
from ontime.operators.joins import (
    fits_step_broadcast,
    join_by_id,
    join_lookup,
    join_salted,
)
from ontime.operators.materialize import Sized, materialize, materialize_parquet
from ontime.operators.selection import top_per_group, deduplicate_by_key
from ontime.session import trigger_context_cleanup

_PAIR_KEY = ("node", "head")
_LARGE_BUCKET_PAIRS = 1_000


def find_near_duplicate_groups(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. ``component_id`` is the smallest id in the
    connected component, and the document with that id is marked ``kept``.

    Null, empty and blank texts have no shingles and never match. Duplicate rows each get the same result.
    Null ids sort last, so they are kept only in groups where every id is null.
    Long texts are not truncated, other columns are not read, and empty input returns no rows.
    """
    return _assign_duplicate_groups(documents, similarity).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, even if the kept id is duplicated."""
    grouped = _assign_duplicate_groups(documents, similarity)
    key_stats = grouped.groupBy(*DOCUMENT_KEY).agg(
        F.bool_or("is_first").alias("stays"), F.count("*").alias("rows")
    )
    duplicate_keys = materialize(key_stats.where(~F.col("stays") | (F.col("rows") > 1)))
    unique = exclude_documents(documents, duplicate_keys.frame)
    repeated_keys = duplicate_keys.where(F.col("stays"))
    if repeated_keys.frame.isEmpty():
        return unique
    duplicates = join_lookup(
        nest_rows(documents, *document_key()), repeated_keys, DOCUMENT_KEY, "left_semi"
    )
    return unique.union(
        top_per_group(
            duplicates, DOCUMENT_KEY, [F.col("row").cast("string")], 1
        ).select("row.*")
    )


def _assign_duplicate_groups(documents: DataFrame, similarity: Similarity) -> DataFrame:
    texts = documents.select(*document_key(), content_hash().alias("content"), "text")
    sketches = materialize_parquet(
        map_texts(texts, similarity.sketch, SKETCH_COLUMNS, batch_bytes=1 << 19),
        "sketches",
    )
    rank = F.struct(F.isnull("doc_id").alias("lacks_id"), *DOCUMENT_KEY)
    sketch_aggs = (
        F.first(name).alias(name) for name in ("n_shingles", "buckets", "signature")
    )
    by_content = sketches.where(F.col("n_shingles") > 0).groupBy("content")
    deduplicated = by_content.agg(
        F.min(rank).alias("rank"), F.count("*").alias("copies"), *sketch_aggs
    )
    nodes = materialize_parquet(
        deduplicated.withColumn("node", F.monotonically_increasing_id()), "nodes"
    )

    groups = _select_group_representatives(
        nodes,
        _find_connected_components(
            nodes, texts, sketches.select(*DOCUMENT_KEY), similarity
        ),
    )
    trigger_context_cleanup(documents.sparkSession)
    representative = F.coalesce("first", rank)
    return join_salted(
        sketches.select(*DOCUMENT_KEY, "content", "n_shingles"),
        groups,
        ["content"],
        "left",
    ).select(
        *DOCUMENT_KEY,
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        F.equal_null(representative["doc_id"], "doc_id").alias("kept"),
        F.equal_null(representative, rank).alias("is_first"),
    )


def _select_group_representatives(nodes: DataFrame, roots: Sized) -> DataFrame:
    """Map each ``content`` hash with an exact or near duplicate to the minimum rank in its group (``first``)."""
    linked = materialize(
        roots.frame.select(
            F.explode(F.array("node", "root")).alias("node"), "root"
        ).distinct()
    )
    duplicates = join_by_id(nodes, linked, "node").where(
        F.isnotnull("root") | (F.col("copies") > 1)
    )
    members = materialize(
        duplicates.select("content", "rank", F.coalesce("root", "node").alias("root"))
    ).frame
    representatives = materialize(
        members.groupBy("root").agg(F.min("rank").alias("first"))
    )
    return join_by_id(members, representatives, "root").select("content", "first")


def _find_connected_components(
    nodes: DataFrame, texts: DataFrame, keys: DataFrame, similarity: Similarity
) -> Sized:
    members = _bucket_members(nodes)
    bucketed_nodes = nodes.join(members.select("node").distinct(), "node")
    candidates = materialize(
        bucketed_nodes.select("rank.doc_id", "rank.text_hash", "node", "signature")
    )
    shingle_sets = _build_shingle_sets(
        _join_candidate_texts(candidates, texts.drop("content"), keys).drop(
            *DOCUMENT_KEY
        ),
        similarity,
    )
    trigger_context_cleanup(nodes.sparkSession)

    verified_pairs = _verify_pairs(
        _select_closest_heads(members, candidates, similarity), shingle_sets, similarity
    )
    trees = find_tree_roots(verified_pairs.withColumnRenamed("head", "parent"))

    member_trees = with_root(
        with_root(members, trees, "node", "tree"), trees, "head", "head_tree"
    )
    unresolved = _find_unresolved_members(
        member_trees.withColumn("is_stranger", F.col("tree") != F.col("head_tree"))
    )
    if unresolved.rows == 0:
        return trees
    assignments = _assign_comparison_groups(
        _prune_large_buckets(unresolved.frame, shingle_sets, similarity)
    )
    trigger_context_cleanup(nodes.sparkSession)
    return merge_trees(
        trees,
        materialize(find_edges_in_buckets(assignments, shingle_sets, similarity)).frame,
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of each multi-node ``bucket`` with its ``head``, the member with the most LSH collisions."""
    exploded = nodes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    buckets = materialize(exploded.groupBy("bucket").count().where(F.col("count") > 1))
    collisions = F.sum("count").over(Window.partitionBy("node")).alias("mates")
    members = materialize(
        join_by_id(exploded, buckets, "bucket", "inner").select(
            *exploded.columns, collisions
        )
    ).frame
    heads = materialize(
        members.groupBy("bucket").agg(
            F.max(F.struct("mates", "node"))["node"].alias("head")
        )
    )
    return materialize(join_by_id(members.drop("mates"), heads, "bucket")).frame


def _join_candidate_texts(
    candidates: Sized, texts: DataFrame, keys: DataFrame
) -> DataFrame:
    """Join the candidates to ``texts``. ``keys`` holds the materialized join keys of ``texts``.

    If the candidates are too large to broadcast, a Bloom filter drops nearly all other texts before the shuffle.
    """
    if fits_step_broadcast(candidates):
        return join_lookup(texts, candidates, DOCUMENT_KEY, "inner")
    key_hash = F.xxhash64(*DOCUMENT_KEY).alias("key_hash")
    bloom = texts.sparkSession.sparkContext.broadcast(
        BloomFilter.compact(candidates.select(key_hash), "key_hash")
    )

    def apply_bloom_filter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("key_hash").take(
                bloom.value.passing(batch["key_hash"].to_numpy())
            )

    prefiltered = map_batches(
        texts.select("*", key_hash), apply_bloom_filter, texts.schema
    )
    return join_salted(prefiltered, candidates.frame, DOCUMENT_KEY, probe=keys)


def _build_shingle_sets(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Recompute full shingle sets for the candidates only, to avoid storing them for the whole corpus."""
    shingle_sets = map_texts(
        deduplicate_by_key(texts, "node"),
        lambda batch: [similarity.shingle_sets(batch).to_arrow()],
        "shingles array<long>",
    )
    return materialize_parquet(shingle_sets, "shingle-sets")


def _select_closest_heads(
    members: DataFrame, candidates: Sized, similarity: Similarity
) -> DataFrame:
    """Select each node's closest unpruned ``head``, if any. Heads outrank their members, so the pairs form a forest."""

    @F.arrow_udf("long")
    def count_mismatches_or_null(left: pa.Array, right: pa.Array) -> pa.Array:
        signatures = (
            side.flatten().to_numpy().reshape(-1, similarity.batches)
            for side in (left, right)
        )
        mismatches = np.full(len(left), -1)
        np.put(mismatches, *similarity.screen(*signatures))
        return pa.array(mismatches, mask=mismatches < 0)

    pairs = members.where(F.col("node") != F.col("head")).select(*_PAIR_KEY).distinct()
    for endpoint in _PAIR_KEY:
        pairs = join_by_id(
            pairs,
            candidates.select(*_alias_endpoint_columns(endpoint, "signature")),
            endpoint,
        )
    compared = pairs.withColumn(
        "mismatches", count_mismatches_or_null("node_signature", "head_signature")
    )
    return materialize(
        compared.groupBy("node")
        .agg(F.min_by("head", "mismatches").alias("head"))
        .dropna()
    ).frame


def _verify_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    node_sets, head_sets = (
        shingle_sets.select(*_alias_endpoint_columns(endpoint, "shingles"))
        for endpoint in _PAIR_KEY
    )
    joined = join_salted(
        pairs.join(node_sets.hint("merge"), "node"), head_sets, ["head"], probe=pairs
    )
    intersection = F.array_intersect("node_shingles", "head_shingles")
    sizes = (
        F.size(shingles).cast("long")
        for shingles in (intersection, "node_shingles", "head_shingles")
    )
    # Use a generator (stack) so the optimizer doesn't recompute the intersection wherever its size is used.
    compared = joined.select(
        *_PAIR_KEY, F.stack(F.lit(1), *sizes).alias("common", "size", "head_size")
    )
    return compared.where(
        similarity.is_reached(F.col("common"), F.col("size"), F.col("head_size"))
    ).select(*_PAIR_KEY)


def _find_unresolved_members(members: DataFrame) -> Sized:
    """Return members of multi-node buckets with an out-of-tree node, adding ``members`` and ``strangers`` counts."""
    sizes = members.groupBy("bucket").agg(
        F.count("*").alias("members"), F.count_if("is_stranger").alias("strangers")
    )
    buckets = materialize(
        sizes.where((F.col("strangers") > 0) & (F.col("members") > 1))
    )
    return materialize(
        join_by_id(members.drop("members", "strangers"), buckets, "bucket", "inner")
    )


def _prune_large_buckets(
    members: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop out-of-tree nodes from large buckets if they share too few shingles with all other trees combined."""
    is_large = F.col("members") > _LARGE_BUCKET_PAIRS / F.col("strangers")
    needs_check = F.bool_or("is_stranger").alias("is_asked")
    large_bucket_nodes = materialize(
        members.where(is_large).groupBy("node", "tree").agg(needs_check)
    )
    if large_bucket_nodes.rows == 0:
        return members
    prunable = materialize(
        find_prunable_nodes(
            join_by_id(shingle_sets, large_bucket_nodes, "node", "inner"), similarity
        )
    )
    return _find_unresolved_members(
        join_by_id(members, prunable, "node").where(F.isnull("is_hopeless") | ~is_large)
    ).frame


def _assign_comparison_groups(members: DataFrame) -> DataFrame:
    """Assign each node to a comparison group (``home``), keyed by the head tree of its largest bucket.

    Out-of-tree nodes are also replicated, with ``is_guest`` set, to the group of every node in their buckets.
    """
    group_id = F.max(F.struct("members", "head_tree")).over(Window.partitionBy("node"))[
        "head_tree"
    ]
    assigned = materialize(members.withColumn("home", group_id)).frame
    cols = ["home", "node", "tree", "n_shingles"]
    groups_by_bucket = assigned.select("bucket", "home").distinct()
    replicas = join_salted(
        assigned.where("is_stranger").drop("home"), groups_by_bucket, ["bucket"]
    )
    assignments = assigned.select(*cols, F.lit(False).alias("is_guest")).union(
        replicas.select(*cols, F.lit(True))
    )
    return materialize(assignments.distinct()).frame


def _alias_endpoint_columns(endpoint: str, column: str) -> list[Column]:
    return [F.col("node").alias(endpoint), F.col(column).alias(f"{endpoint}_{column}")]
