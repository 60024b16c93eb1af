"""Tests for benchmark decontamination. The benchmark items and their perturbed copies are synthetic."""

import random

import pytest

from ontime.llm.decontamination import find_benchmark_overlaps, drop_contaminated
from ontime.llm.spaced_seeds import NgramOverlapConfig
from tests.llm.brute_force import overlapping_alignments
from tests.llm.corpora import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    replace_words,
)
from tests.support import make_df, collect_sorted_rows

QUESTION = generate_text(30, 1)


def make_benchmark_df(spark, items):
    return make_df(
        spark,
        ({"item_id": item_id, "text": text} for item_id, text in items),
        "item_id long, text string",
    )


@pytest.mark.parametrize(
    "rule",
    [NgramOverlapConfig(), NgramOverlapConfig(13, 0, 8), NgramOverlapConfig(8, 2, 5)],
)
def test_seed_masks_cover_all_allowed_substitution_patterns(rule):
    for match_positions in rule.arrangements():
        assert any(
            {start + offset for offset in mask} <= set(match_positions)
            for mask in rule.masks()
            for start in match_positions
        )


@pytest.mark.parametrize("limits", [None, "tight_limits"])
def test_overlaps_match_brute_force(spark, limits, request):
    if limits:
        request.getfixturevalue(limits)
    rng = random.Random(5)
    items = [
        (1, QUESTION),
        (2, generate_text(14, 2)),
        (3, generate_text(7, 3)),
        (None, generate_text(20, 4)),
    ]
    documents = [
        (500, " ".join(QUESTION.split()[:12])),
        (501, " ".join(QUESTION.split()[12:])),
        (None, QUESTION),
    ]
    for i in range(150):
        item_text = rng.choice(items)[1]
        num_words = len(item_text.split())
        perturbed_text = replace_words(
            item_text, rng.sample(range(num_words), rng.randint(0, num_words // 2))
        )
        documents.append(
            (
                i,
                f"{generate_text(rng.randrange(20), 100 + i)} {perturbed_text} {generate_text(9, 300 + i)}",
            )
        )

    result = find_benchmark_overlaps(
        make_documents_df(spark, documents * 2), make_benchmark_df(spark, items * 2)
    ).collect()
    expected = {
        (doc_id, item_id, offset)
        for doc_id, text in documents
        for item_id, item_text in items
        for offset in overlapping_alignments(text, item_text, 11, 3)
    }
    assert {
        (row.doc_id, row.item_id, row.doc_word - row.item_word) for row in result
    } == expected
    assert 40 < len(result) == len(expected) < 140


def test_locates_overlap_ignoring_case_and_punctuation(spark):
    item_text = "Été " + QUESTION
    reformatted_text = (
        "two words: “"
        + replace_words(item_text, [5, 10, 15]).upper().replace(" ", "\n— ")
        + "”"
    )
    result = find_benchmark_overlaps(
        make_documents_df(spark, [(7, reformatted_text)]),
        make_benchmark_df(spark, [(1, item_text)]),
    )
    assert collect_sorted_rows(result) == [(7, 1, 2, 0, 31, 28)]


def test_document_containing_entire_benchmark_overlaps_every_item(spark):
    items = [
        (item_id, " ".join(f"i{item_id}w{pos}" for pos in range(20)))
        for item_id in range(2_000)
    ]
    benchmark_text = " ".join(text for _, text in items)
    result = find_benchmark_overlaps(
        make_documents_df(spark, [(1, benchmark_text)]), make_benchmark_df(spark, items)
    )
    assert collect_sorted_rows(result) == [
        (1, item_id, 20 * item_id, 0, 20, 20) for item_id, _ in items
    ]


def test_long_periodic_text_overlaps_at_every_period(spark):
    result = find_benchmark_overlaps(
        make_documents_df(spark, [(1, "ka lo " * 50_000)]),
        make_benchmark_df(spark, [(2, "ka lo " * 6)]),
    )
    assert collect_sorted_rows(result) == [
        (1, 2, start, 0, 12, 12) for start in range(0, 100_000 - 11, 2)
    ]


def test_drops_only_contaminated_rows(spark):
    documents_df = make_documents_df(
        spark, [*edge_case_documents(), (1007, QUESTION), (None, QUESTION)]
    )
    too_short_item = " ".join(generate_text(90, 1007).split()[:5])
    clean_df = drop_contaminated(
        documents_df,
        make_benchmark_df(
            spark, [(1, QUESTION), (2, None), (3, ""), (4, too_short_item)]
        ),
    )
    assert collect_sorted_rows(clean_df) == collect_sorted_rows(
        make_documents_df(spark, edge_case_documents())
    )


@pytest.mark.parametrize(
    ("documents", "items"), [([], [(1, QUESTION)]), ([(1, QUESTION)], [])]
)
def test_empty_corpus_or_benchmark_has_no_overlaps(spark, documents, items):
    assert (
        find_benchmark_overlaps(
            make_documents_df(spark, documents), make_benchmark_df(spark, items)
        ).count()
        == 0
    )
