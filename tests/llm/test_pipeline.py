"""The low-quality documents, benchmark item and credential in these tests are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ontime.llm.tokenizer import DEFAULT_VOCABULARY
from ontime.operators.materialize import materialize_parquet
from tests.llm.brute_force import tokenizer
from tests.llm.corpora import (
    make_documents_df,
    edge_case_documents,
    generate_text,
    replace_words,
)

QUESTION = generate_text(25, 900)
CLEAN_DOCS = {seed: generate_text(40 + 5 * seed, seed) for seed in range(40)}
LOW_QUALITY_DOCS = {
    100 + seed: generate_text(40 + 5 * seed, 100 + seed).replace(" ", "$$$ ")
    for seed in range(40)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[30], 201: replace_words(CLEAN_DOCS[31], [50])}
CONTAMINATED_DOCS = {
    300: f"{generate_text(60, 300)} {replace_words(QUESTION, [8, 16])}"
}
DOCS_WITH_SECRETS = {
    400: f"{generate_text(90, 400)} password = madeupword {generate_text(9, 401)}"
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    high_quality_docs = (
        CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | DOCS_WITH_SECRETS
    )
    make_documents_df(
        spark, [*(high_quality_docs | LOW_QUALITY_DOCS).items(), *edge_case_documents()]
    ).write.parquet(f"{data_dir}/documents.parquet")
    labels = dict.fromkeys(high_quality_docs, 1) | dict.fromkeys(LOW_QUALITY_DOCS, 0)
    pq.write_table(
        pa.table({"doc_id": list(labels), "quality": list(labels.values())}),
        data_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), data_dir / "benchmark.parquet"
    )
    return str(data_dir)


def test_sequences_contain_only_documents_that_pass_all_stages(spark, corpus_dir):
    pieces = (
        corpus_pipeline.run(spark, corpus_dir)
        .toArrow()
        .to_pandas()
        .sort_values("start")
    )
    decoded = {
        doc_id: tokenizer(DEFAULT_VOCABULARY).decode(
            np.frombuffer(b"".join(doc_pieces.ids), "<u4")[:-1].tolist()
        )
        for doc_id, doc_pieces in pieces[
            (pieces.doc_id < 1000) | (pieces.doc_id == 1006)
        ].groupby("doc_id")
    }
    redacted = {
        400: DOCS_WITH_SECRETS[400].replace("password = madeupword", "[ASSIGN]")
    }
    assert decoded == CLEAN_DOCS | redacted | {1006: dict(edge_case_documents())[1006]}


def test_published_sequences_are_padded_and_contain_all_pieces(
    spark, corpus_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    pieces, sequences = map(
        pq.read_table,
        corpus_pipeline.run_corpus_pipeline(spark, corpus_dir, str(tmp_path)).values(),
    )
    assert {len(ids) for ids in sequences["ids"].to_pylist()} == {4 * 2048}
    lengths = [
        length
        for piece_lengths in sequences["lengths"].to_pylist()
        for length in piece_lengths
    ]
    assert sorted(lengths) == sorted(pieces["length"].to_pylist())


def test_all_stages_handle_empty_input(spark, corpus_dir):
    empty_df = make_documents_df(spark, [])
    *filtered_dfs, packed_df = (
        materialize_parquet(stage(spark, empty_df, corpus_dir), name)
        for name, stage in corpus_pipeline.STAGES
    )
    assert (
        all(df.dtypes == empty_df.dtypes and df.isEmpty() for df in filtered_dfs)
        and packed_df.isEmpty()
    )
