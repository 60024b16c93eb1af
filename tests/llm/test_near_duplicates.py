import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ontime.llm import queries, tiles
from ontime.llm.bloom import BloomFilter
from ontime.llm.components import merge_trees, find_tree_roots, with_root
from ontime.llm.crowds import find_prunable_nodes
from ontime.llm.minhash import Similarity
from ontime.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from ontime.operators.materialize import measure
from tests.llm.brute_force import near_duplicate_rows
from tests.llm.corpora import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    read_sample_documents,
    replace_words,
)
from tests.support import make_df, physical_plan, collect_sorted_rows


def numbered_words(prefix: object, start: int, stop: int) -> str:
    return " ".join(f"{prefix}w{i}" for i in range(start, stop))


def edge_case_texts() -> list[str]:
    rng = random.Random(3)
    base = generate_text(150, 1)
    boilerplate = generate_text(100, 2)
    near_threshold_variants = [
        replace_words(base, rng.sample(range(150), rng.randint(1, 5)), rng.randrange(3))
        for _ in range(120)
    ]
    mostly_boilerplate = [
        f"{boilerplate} {generate_text(rng.randint(8, 40), 100 + i)}"
        for i in range(120)
    ]
    transitive_chain = [
        numbered_words("chain", 10 * step, 10 * step + 104) for step in range(25)
    ]
    threshold_boundary_cases = [
        numbered_words(overlap, 0, end)
        for overlap in (80, 79)
        for end in (104, overlap + 4)
    ]
    normalization_cases = [
        "a b",
        "A\tB ",
        "a b c",
        "b a",
        "É x",
        "é x",
        base.upper(),
        *[base] * 30,
    ]
    texts = (
        near_threshold_variants
        + mostly_boilerplate
        + transitive_chain
        + threshold_boundary_cases
    )
    return rng.sample(texts + normalization_cases, len(texts + normalization_cases))


@pytest.mark.parametrize("as_if_large", [False, True])
def test_groups_match_brute_force(spark, as_if_large, request, monkeypatch):
    if as_if_large:
        request.getfixturevalue("tight_limits")
        monkeypatch.setattr(tiles, "_GUESTS_PER_TILE", 7)
        monkeypatch.setattr(tiles, "_HOST_SHINGLES_PER_TILE", 1_000)
    documents = [
        *enumerate(edge_case_texts()),
        *edge_case_documents(),
        (None, generate_text(150, 1)),
    ]
    result = find_near_duplicate_groups(make_documents_df(spark, documents))
    assert Counter(collect_sorted_rows(result)) == Counter(
        near_duplicate_rows(documents, 5)
    )


def test_sample_matches_brute_force(spark, small_dir):
    assert collect_sorted_rows(
        queries.near_duplicates(spark, small_dir)
    ) == near_duplicate_rows(read_sample_documents(small_dir), 4)


def test_deduplication_keeps_one_row_per_group_and_preserves_schema(spark):
    text = generate_text(200, 1)
    group = [
        (5, text),
        (3, replace_words(text, [9])),
        (3, replace_words(text, [99])),
        (None, text),
    ]
    documents_df = make_documents_df(
        spark,
        [
            *group,
            *[(7, generate_text(50, 2))] * 3,
            (8, None),
            (9, None),
            (None, "alone"),
        ],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (None,),
        (3,),
        (7,),
        (8,),
        (9,),
    ]


@pytest.mark.parametrize(("shared_words", "survivors"), [(80, 1000), (45, 0)])
def test_bayesian_filter_keeps_similar_pairs_and_prunes_dissimilar_pairs(
    shared_words, survivors
):
    similarity = Similarity(shingle_words=1)

    def compute_signatures(num_words: int) -> np.ndarray:
        texts = pa.array(
            [numbered_words(pair_id, 0, num_words) for pair_id in range(1000)]
        )
        return np.array(similarity.sketch(texts)[2].to_pylist())

    assert (
        len(
            similarity.screen(
                compute_signatures(100), compute_signatures(shared_words)
            )[0]
        )
        == survivors
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.95])
def test_lsh_banding_bounds_false_negative_rate(threshold):
    num_bands, rows_per_band = Similarity(
        threshold=threshold, miss_probability=1e-6
    ).banding()
    assert (1 - threshold**rows_per_band) ** num_bands <= 1e-6


@pytest.mark.parametrize("fills_the_filter", [False, True])
def test_node_is_prunable_unless_it_shares_enough_shingles_with_other_trees(
    spark, fills_the_filter, request
):
    if fills_the_filter:
        request.getfixturevalue("tight_limits")
    boilerplate = list(range(80))
    tree_shingles = list(range(300, 330))
    node_specs = {
        1: (1, []),
        2: (2, range(100, 120)),
        3: (3, range(200, 221)),
        4: (4, tree_shingles),
        5: (4, tree_shingles),
    }
    rows = (
        {
            "node": node,
            "tree": tree,
            "shingles": [*boilerplate, *shingles],
            "is_asked": node < 5,
        }
        for node, (tree, shingles) in node_specs.items()
    )
    nodes_df = make_df(
        spark, rows, "node long, tree long, shingles array<long>, is_asked boolean"
    )
    prunable_df = find_prunable_nodes(nodes_df, Similarity())
    assert ("SortMergeJoin" in physical_plan(prunable_df)) == fills_the_filter
    assert collect_sorted_rows(prunable_df, "node") == [(3,), (4,)]


def test_long_shuffled_path_forms_one_connected_component(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        {"node": node, "other": other}
        for node, other in [*zip(path, path[1:]), (71, 70), (70, 71)]
    ]
    forest = find_tree_roots(
        make_df(spark, [{"node": 70, "parent": 72}], "node long, parent long")
    )
    roots = merge_trees(forest, make_df(spark, edges, "node long, other long"))
    assert collect_sorted_rows(roots.frame) == [
        *((node, 0) for node in range(1, 60)),
        (70, 71),
        (72, 71),
    ]


def test_empty_table_has_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize(("nodes", "is_broadcast"), [(1_000, True), (500_000, False)])
def test_narrow_rows_are_not_broadcast_if_their_hash_table_is_large(
    spark, nodes, is_broadcast
):
    roots = measure(spark.range(1, nodes).selectExpr("id AS node", "0L AS root"))
    joined_df = with_root(spark.range(nodes - 1, nodes + 1).toDF("node"), roots)
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) == is_broadcast
    assert collect_sorted_rows(joined_df) == [(nodes - 1, 0), (nodes, nodes)]


def test_compact_bloom_filter_stays_small_with_no_false_negatives(spark):
    keys = measure(spark.range(300_000).selectExpr("xxhash64(id) AS key"))
    bloom_filter = BloomFilter.compact(keys, "key")
    assert bloom_filter.words.nbytes == 8 * 1024 * 1024
    assert (
        len(bloom_filter.passing(keys.frame.toArrow()["key"].to_numpy())) == keys.rows
    )
