"""Detect personally identifiable information (PII) using weak supervision.

A single pass over the texts materializes candidate spans with votes from the pattern, gazetteer and context
labelers. The models are fitted on vote counts and applied to the materialized candidates, so no text
is shuffled or read twice.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.llm.batches import map_texts, find_matching_texts
from ontime.llm.corpus import DOCUMENT_KEY, document_key, nest_rows, unnest_with_text
from ontime.llm.pii_labelers import (
    LABELERS,
    TRAIT_LEVELS,
    PREFILTER_PATTERN,
    find_candidates,
    traits,
)
from ontime.llm.spans import redact_spans
from ontime.llm.weak_supervision import fit_label_model
from ontime.operators.joins import join_lookup
from ontime.operators.materialize import materialize, materialize_parquet

ACCEPT_THRESHOLD = 0.75

_CANDIDATE_SCHEMA = "struct<kind string, start long, end long, is_base boolean, votes array<int>, traits array<int>>"


def find_personal_data(
    documents: DataFrame, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Return one row per document with ``doc_id`` and its PII ``spans``, sorted by kind and start offset.

    Each span has a ``kind``, ``start`` and ``end`` offsets in code points, and the classifier's ``probability``.
    Spans with ``is_base`` match the base patterns for emails, IPv4 addresses, valid card numbers and international
    phone numbers and are always included. Other candidates need a probability of at least ``threshold``.

    Null or empty text has no spans. Duplicate rows and rows with null ids are preserved.
    Long texts are not truncated, other columns are not read, and empty input returns no rows.
    """
    return _detect_pii_spans(documents, threshold).select("doc_id", "spans")


def redact_personal_data(
    documents: DataFrame, threshold: float = ACCEPT_THRESHOLD
) -> DataFrame:
    """Return all rows, replacing each span from :func:`find_personal_data` with a placeholder such as ``[EMAIL]``."""
    detections = materialize(
        _detect_pii_spans(documents, threshold).where(F.size("spans") > 0).distinct()
    )
    joined = join_lookup(
        nest_rows(documents, *document_key()), detections, DOCUMENT_KEY
    )
    return unnest_with_text(joined, redact_spans(F.col("row.text"), F.col("spans")))


def _detect_pii_spans(documents: DataFrame, threshold: float) -> DataFrame:
    texts = documents.select(*document_key(), "text")
    labeled = materialize_parquet(
        map_texts(texts, _label_candidates, f"candidates array<{_CANDIDATE_SCHEMA}>"),
        "pii-candidates",
    )
    candidates = labeled.select(F.inline("candidates")).withColumnRenamed(
        "is_base", "is_certain"
    )
    model = fit_label_model(candidates, len(LABELERS), TRAIT_LEVELS)

    def score_candidate(candidate: Column) -> Column:
        span_fields = (
            candidate[name].alias(name) for name in ("kind", "start", "end", "is_base")
        )
        return F.struct(
            *span_fields,
            model.probability(candidate.votes, candidate.traits).alias("probability"),
        )

    spans = F.filter(
        F.transform("candidates", score_candidate),
        lambda span: span.is_base | (span.probability >= threshold),
    )
    return labeled.select(*DOCUMENT_KEY, spans.alias("spans"))


def _label_candidates(texts: pa.Array) -> list:
    candidates = [[] for _ in range(len(texts))]
    for index, text in find_matching_texts(texts, PREFILTER_PATTERN):
        candidates[index] = [
            (
                span.kind,
                span.start,
                span.end,
                span.is_base,
                [labeler(span) for labeler in LABELERS],
                traits(span),
            )
            for span in find_candidates(text)
        ]
    return [candidates]
