from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ontime.llm.token_counts import (
    truncation_by_context_limit,
    length_histogram,
    length_quantiles,
)
from ontime.llm.tokenizer import DEFAULT_VOCABULARY, Encoder
from tests.llm.brute_force import token_ids, tokenizer
from tests.llm.corpora import make_documents_df, edge_case_documents
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    *"aZé漢🙂7 .,!'\n\t\r\x1c\x85\xa0 ×",
    "the",
    " the",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
]


@cache
def encoder(vocabulary: str) -> Encoder:
    return Encoder(tokenizer(vocabulary).to_str())


@pytest.mark.parametrize("vocabulary", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=150, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(vocabulary, texts):
    ids = encoder(vocabulary).encode(pa.array(texts))
    assert [row.tolist() for row in np.split(ids.values, ids.offsets[1:-1])] == [
        token_ids(text, vocabulary) for text in texts
    ]


def test_truncation_stats_and_quantiles_match_brute_force(spark):
    documents = edge_case_documents()
    lengths = np.array([len(token_ids(text)) for _, text in documents])
    histogram_df = length_histogram(make_documents_df(spark, documents))
    assert dict(collect_sorted_rows(histogram_df, "length", "n_docs")) == Counter(
        lengths.tolist()
    )

    stats = (
        truncation_by_context_limit(histogram_df)
        .toArrow()
        .sort_by("context_limit")
        .to_pandas()
    )
    limits = np.arange(lengths.max() + 1)[:, None]
    assert stats.context_limit.tolist() == limits.ravel().tolist()
    assert (
        stats.kept_tokens.tolist() == np.minimum(lengths, limits).sum(axis=1).tolist()
    )
    assert stats.truncated_docs.tolist() == (lengths > limits).sum(axis=1).tolist()
    assert stats.n_docs.tolist() == (lengths == limits).sum(axis=1).tolist()
    assert set(zip(stats.total_docs, stats.total_tokens)) == {
        (len(lengths), lengths.sum())
    }

    probabilities = [0.0, 0.25, 0.3, 0.5, 0.99, 1.0]
    expected = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert collect_sorted_rows(length_quantiles(histogram_df, probabilities)) == list(
        zip(probabilities, expected)
    )


def test_limits_below_minimum_length_truncate_all_documents(spark):
    stats_df = truncation_by_context_limit(
        length_histogram(make_documents_df(spark, [(1, "a b"), (2, "a b c")]))
    )
    assert collect_sorted_rows(
        stats_df, "context_limit", "share_fitting", "kept_tokens"
    ) == [
        (0, 0.0, 0),
        (1, 0.0, 2),
        (2, 0.5, 4),
        (3, 1.0, 5),
    ]


def test_empty_table_has_no_lengths(spark):
    assert (
        truncation_by_context_limit(
            length_histogram(make_documents_df(spark, []))
        ).count()
        == 0
    )
