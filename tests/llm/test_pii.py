"""All names, numbers and addresses in these tests are synthetic."""

import hashlib
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ontime.llm import queries
from ontime.llm.batches import find_matching_texts
from ontime.llm.pii import find_personal_data, redact_personal_data
from ontime.llm.pii_labelers import BASE_KINDS, PREFILTER_PATTERN, find_candidates
from ontime.llm.weak_supervision import estimate_reliabilities
from tests.llm.brute_force import find_base_pii
from tests.llm.corpora import (
    make_documents_df,
    edge_case_documents,
    read_sample_documents,
)
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    *"a_@.-+( )é0",
    "255",
    "256",
    "007",
    "1.2.",
    "x@y.z",
    "4111111111111111",
    "4111 1111",
    "+44 20",
    "946 0958",
]

REDACTIONS = {
    "🙂 kim@example.org, 10.0.0.256 or 10.0.0.25": "🙂 [EMAIL], 10.0.0.256 or [IP]",
    "4111 1111 1111 1111 and +1 (202) 555-0143": "[CARD] and [PHONE]",
    "cards 4111111111111111 5500005555555559": "cards [CARD] [CARD]",
    "write to kim [at] example [dot] org today": "write to [EMAIL] today",
    "call (202) 555-0143, SSN 219-09-9999": "call [PHONE], SSN [SSN]",
    "Dear Dr. Maria Exampleton, 12 Sample Hill Road": "Dear [NAME], [ADDRESS]",
    "account DE89 3704 0044 0532 0130 00.": "account [IBAN].",
}
NON_PII_TEXTS = [
    "order 1234567890123456",
    "build 202-555-0143/7",
    "at 1700000000 ms",
    "the Louis Museum",
    "000-00-0000",
]


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_patterns(text):
    candidates = [
        span
        for _, matched_text in find_matching_texts(pa.array([text]), PREFILTER_PATTERN)
        for span in find_candidates(matched_text)
    ]
    assert [
        (span.kind, span.start, span.end) for span in candidates if span.is_base
    ] == find_base_pii(text)


@pytest.mark.parametrize("unit", ["a", "1", "1.", "1 ", "+1", "a@", "a.", "Dr "])
def test_long_repetitive_input_takes_linear_time(unit):
    start = time.process_time()
    find_candidates(unit * 100_000 + " @")
    assert time.process_time() - start < 10


def test_expectation_maximization_recovers_reliabilities():
    rng = np.random.default_rng(1)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = (
        true_labels
        * np.where(rng.random((20_000, 4)) < reliabilities, 1, -1)
        * (rng.random((20_000, 4)) < 0.7)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated, _ = estimate_reliabilities(patterns, counts, np.zeros(len(counts), bool))
    assert estimated == pytest.approx(reliabilities, abs=0.02)


def test_redacts_pii_and_preserves_similar_non_pii_text(spark):
    documents_df = make_documents_df(
        spark, [*enumerate([*REDACTIONS, *NON_PII_TEXTS]), *edge_case_documents()]
    )
    result = redact_personal_data(documents_df)
    expected = [
        *enumerate([*REDACTIONS.values(), *NON_PII_TEXTS]),
        *edge_case_documents(),
    ]
    assert result.dtypes == documents_df.dtypes
    assert Counter(collect_sorted_rows(result, "doc_id", "text", "n_chars")) == Counter(
        (doc_id, text, len(text or "")) for doc_id, text in expected
    )


def test_edge_case_documents_have_no_spans(spark):
    result = find_personal_data(
        make_documents_df(spark, edge_case_documents())
    ).collect()
    assert Counter((row.doc_id, len(row.spans)) for row in result) == Counter(
        (id_, 0) for id_, _ in edge_case_documents()
    )


def test_sample_output_includes_all_base_spans(spark, small_dir):
    for (doc_id, text), row in zip(
        read_sample_documents(small_dir),
        collect_sorted_rows(queries.personal_data(spark, small_dir)),
    ):
        base_spans = [":".join(map(str, span)) for span in find_base_pii(text)]
        counts = [
            sum(span.startswith(kind) for span in base_spans) for kind in BASE_KINDS
        ]
        assert row[:-1] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(base_spans).encode()).hexdigest(),
        )
        assert [span for span in row[-1].split(",") if span in base_spans] == base_spans


def test_empty_table_has_no_rows(spark):
    assert find_personal_data(make_documents_df(spark, [])).count() == 0
