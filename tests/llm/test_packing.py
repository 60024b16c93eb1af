import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ontime.llm import queries
from ontime.llm.pack_plan import plan_packs
from ontime.llm.packing import assemble_sequences, pack_documents
from tests.llm.brute_force import token_ids
from tests.llm.corpora import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    read_sample_documents,
)
from tests.support import collect_sorted_rows

CAPACITY = 20
HISTOGRAMS = st.dictionaries(st.integers(1, CAPACITY), st.integers(1, 30))


def expand_packing_plan(histogram, max_padding) -> list[int]:
    """Expand the packing plan into sorted sequence lengths, asserting that no chunk or sequence has gaps."""
    parts_by_chunk = defaultdict(list)
    parts_by_sequence = defaultdict(list)
    for run in plan_packs(histogram, CAPACITY, max_padding):
        for i in range(run.count):
            parts_by_chunk[run.chunk_length, run.first_rank + i].append(
                (run.skip, run.length)
            )
            parts_by_sequence[run.first_sequence + i].append((run.offset, run.length))
    expected_lengths = {
        (length, rank): length
        for length, count in histogram.items()
        for rank in range(count)
    }
    assert {
        chunk: gapless_length(parts) for chunk, parts in parts_by_chunk.items()
    } == expected_lengths
    assert sorted(parts_by_sequence) == list(range(len(parts_by_sequence)))
    return sorted(map(gapless_length, parts_by_sequence.values()))


def gapless_length(parts) -> int:
    end = 0
    for start, length in sorted(parts):
        assert start == end and length > 0
        end += length
    return end


@settings(deadline=None, database=None)
@given(HISTOGRAMS)
def test_plan_matches_worst_fit_decreasing(histogram):
    packs = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        fits = packs and packs[0] + length <= CAPACITY
        packs = sorted([packs[0] + length, *packs[1:]] if fits else [length, *packs])
    assert expand_packing_plan(histogram, None) == packs


@settings(deadline=None, database=None)
@given(HISTOGRAMS)
def test_splitting_chunks_minimizes_sequence_count(histogram):
    sequence_lengths = expand_packing_plan(histogram, 0.0)
    assert (
        len(sequence_lengths) == -(-sum(sequence_lengths) // CAPACITY)
        and max(sequence_lengths, default=0) <= CAPACITY
    )


def test_plan_stays_small_for_a_trillion_chunks():
    histogram = {length: 10**12 // (length + 300) // 2 for length in range(1, 2049)}
    assert len(plan_packs(histogram | {700: 10**12}, 2048, 0.002)) < 200_000


def test_documents_round_trip_through_packed_sequences(spark):
    documents = edge_case_documents() + [
        (doc_id, generate_text(20, 1)) for doc_id in range(60)
    ]
    pieces_df = pack_documents(make_documents_df(spark, documents), 64, end_id=50256)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(pieces_df, 64).collect()
    }
    assert {len(ids) for ids in sequences.values()} == {64}

    packed_tokens = Counter(
        (
            piece.doc_id,
            piece.doc_tokens,
            piece.start + i,
            sequences[piece.sequence_id][piece.offset + i],
        )
        for piece in pieces_df.collect()
        for i in range(piece.length)
    )
    encoded = [(doc_id, [*token_ids(text), 50256]) for doc_id, text in documents]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    assert packed_tokens.total() >= 0.997 * 64 * len(sequences)

    reordered_df = make_documents_df(spark, documents[::-1]).repartition(5)
    assert collect_sorted_rows(
        pack_documents(reordered_df, 64, end_id=50256)
    ) == collect_sorted_rows(pieces_df)


def test_sample_is_fully_packed_with_minimal_padding(spark, small_dir):
    pieces = queries.packed_pieces(spark, small_dir).toArrow().to_pandas()
    encoded = {
        doc_id: np.array([*token_ids(text), 1], "<u4")
        for doc_id, text in read_sample_documents(small_dir)
    }
    for doc_id, ids in encoded.items():
        doc_pieces = pieces[pieces.doc_id == doc_id]
        assert (
            {gapless_length(zip(doc_pieces.start, doc_pieces.length))}
            == set(doc_pieces.doc_tokens)
            == {len(ids)}
        )
        assert doc_pieces.ids_crc32.tolist() == [
            zlib.crc32(ids[start:][:size])
            for start, size in zip(doc_pieces.start, doc_pieces.length)
        ]
    sequence_lengths = [
        gapless_length(zip(group.offset, group.length))
        for _, group in pieces.groupby("sequence_id")
    ]
    assert max(sequence_lengths) <= 2048 and len(sequence_lengths) == -(
        -sum(sequence_lengths) // 2048
    )


def test_empty_table_has_no_pieces(spark):
    assert assemble_sequences(pack_documents(make_documents_df(spark, []))).count() == 0


def test_rejects_zero_sequence_length(spark):
    with pytest.raises(ValueError, match="sequence_length"):
        pack_documents(make_documents_df(spark, []), 0)
