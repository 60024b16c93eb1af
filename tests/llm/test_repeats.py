import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ontime.llm import queries
from ontime.llm.repeats import remove_repeats
from ontime.llm.segments import ByteWindows
from ontime.llm.suffix_array import build_suffix_array
from tests.llm.brute_force import repeated_passages, remove_repeated_spans
from tests.llm.corpora import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    read_sample_documents,
    replace_words,
)
from tests.support import collect_sorted_rows


def assert_matches_brute_force(spark, documents, min_bytes, **options):
    result = remove_repeats(
        make_documents_df(spark, documents), min_bytes, **options
    ).collect()
    rows = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    ]
    assert Counter(rows) == Counter(remove_repeated_spans(documents, min_bytes))


def assert_passages_match_brute_force(spark, documents, min_words, **options):
    result = remove_repeats(
        make_documents_df(spark, documents), passage_words=min_words, **options
    ).collect()
    rows = [(row.doc_id, tuple(map(tuple, row.passages))) for row in result]
    assert Counter(rows) == Counter(repeated_passages(documents, min_words))


@settings(deadline=None, database=None, max_examples=300)
@given(
    unit=st.lists(st.integers(0, 3), max_size=40),
    copies=st.integers(1, 4),
    tail=st.lists(st.integers(0, 300)),
)
def test_suffixes_are_sorted(unit, copies, tail):
    text = unit * copies + tail
    assert build_suffix_array(np.array(text, int)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


@settings(deadline=None, database=None)
@given(
    texts=st.lists(st.text("abé", max_size=60), min_size=1, max_size=5),
    length=st.integers(1, 20),
)
def test_each_window_is_in_one_segment_and_equal_windows_share_an_anchor(texts, length):
    anchors = {}
    for text, segments in zip(
        texts, ByteWindows(length).segments(pa.array(texts)).to_pylist()
    ):
        data = text.encode()
        windows = [
            (segment["start"] + offset, segment["anchor"])
            for segment in segments
            for offset in range(segment["length"] - length + 1)
        ]
        assert [start for start, _ in windows] == list(range(len(data) - length + 1))
        assert all(
            anchors.setdefault(data[start : start + length], anchor) == anchor
            for start, anchor in windows
        )


@pytest.mark.parametrize("unit", ["a", "word ", generate_text(20, 1)])
def test_long_periodic_text_is_covered_by_few_segments(unit):
    text = unit * (200_000 // len(unit))
    segments = ByteWindows(400).segments(pa.array([text]), thin=True).flatten()
    starts, lengths = (segments.field(name).to_numpy() for name in ("start", "length"))
    assert len(starts) < 1_000 and (starts[0], starts[-1] + lengths[-1]) == (
        0,
        len(text),
    )
    assert (np.diff(starts) <= lengths[:-1]).all()


def test_injected_repeats_match_brute_force(spark):
    passage = generate_text(120, 1)
    base = generate_text(600, 2)
    texts = [
        *(
            f"{generate_text(30, 10 + i)} {passage} {generate_text(30, 90 + i)}"
            for i in range(40)
        ),
        *(replace_words(base, [70 * i]) for i in range(5)),
        *[generate_text(100, 3)] * 4,
        *(
            f"{delimiter}{generate_text(100, size)[:size]}{delimiter}"
            for size in (399, 400, 401)
            for delimiter in "<>"
        ),
        *(
            f"{multibyte_char}{generate_text(100, 4)}{multibyte_char}"
            for multibyte_char in "éèĩ"
        ),
        generate_text(100, 5) + " between " + generate_text(100, 5),
        "y" * 400,
        "z" * 401,
        "abc" * 135,
        generate_text(100, 6)[:300],
        generate_text(100, 6)[300:],
        generate_text(100, 6),
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *edge_case_documents()], 400)


@pytest.mark.usefixtures("tight_limits")
def test_partitioned_anchor_sort_finds_all_repeats(spark):
    rng = random.Random(7)
    texts = ["".join(rng.choices("ab", k=rng.randrange(200))) for _ in range(80)]
    texts += [
        f"{text[:9]}{text[9:][: i % 9] * 30}c{text[20:40]}"
        for i, text in enumerate(texts[:27])
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 16, variants_per_part=3)


def test_reports_shared_passages_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    passages = {
        num_words: generate_text(num_words, num_words, "a e i o u")
        for num_words in (50, 51, 59)
    }
    texts = [
        f"{delimiter}{num_words} {passage} {delimiter}{num_words}"
        for num_words, passage in passages.items()
        for delimiter in "<>"
    ]
    assert max(map(len, texts)) < 400
    make_documents_df(spark, enumerate([*texts, generate_text(200, 1)])).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = queries.repeated_substrings(spark, str(tmp_path))
    assert collect_sorted_rows(result, "doc_id", "n_removed", "n_passage_words") == [
        (doc_id, 0, num_words)
        for doc_id, num_words in enumerate([0, 0, 51, 51, 59, 59, 0])
    ]


def test_passages_match_brute_force_regardless_of_whitespace_and_case(spark):
    passage = generate_text(55, 1)
    base = generate_text(400, 2)
    texts = [
        *(
            f"{generate_text(30, 10 + i)} {passage} {generate_text(30, 90 + i)}"
            for i in range(10)
        ),
        " \n" + passage.upper().replace(" ", "\t\v "),
        passage.replace(" ", "\N{NO-BREAK SPACE}", 10),
        *(replace_words(base, range(i, 400, 50 + i)) for i in range(5)),
        *(f"{generate_text(30, 3)} {letter} {generate_text(30, 4)}" for letter in "éÉ"),
        generate_text(51, 5) + " between " + generate_text(51, 5),
        "y " * 51,
        "z " * 52,
        "a b c " * 500,
    ]
    assert_passages_match_brute_force(
        spark, [*enumerate(texts), *edge_case_documents()], 51
    )


@pytest.mark.usefixtures("tight_limits")
def test_partitioned_anchor_sort_finds_all_passages(spark):
    rng = random.Random(8)
    texts = [
        " ".join(rng.choices(["ja", "größer"], k=rng.randrange(200))) for _ in range(80)
    ]
    assert_passages_match_brute_force(
        spark, list(enumerate(texts)), 16, variants_per_part=3
    )


def test_sample_matches_brute_force(spark, small_dir):
    passages = repeated_passages(read_sample_documents(small_dir), 51)
    passage_words = {
        doc_id: sum(end - start for start, end in spans) for doc_id, spans in passages
    }
    assert collect_sorted_rows(queries.repeated_substrings(spark, small_dir)) == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
            passage_words[doc_id],
        )
        for doc_id, size, spans, retained_bytes in remove_repeated_spans(
            read_sample_documents(small_dir), 400
        )
    ]


def test_empty_table_has_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).count() == 0


@pytest.mark.parametrize("documents", [[], [(1, None), (2, " ")]])
def test_table_without_words_has_no_passages(spark, documents):
    assert_passages_match_brute_force(spark, documents, 51)
