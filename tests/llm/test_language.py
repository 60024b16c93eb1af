import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ontime.llm import queries
from ontime.llm.language import fit_language_model, identify_languages
from tests.llm.corpora import make_documents_df, edge_case_documents, generate_text
from tests.support import make_df, collect_sorted_rows

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": "ka lo mi ren tu sa ne vor",
    "zh": "zhy brz szcz ów ję ka",
    "ру": "да ко ли ны пре ст",
}
EXAMPLES = [
    (lang, generate_text(12, seed, syllables))
    for lang, syllables in SYLLABLES.items()
    for seed in range(8)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [(None, generate_text(30, 1)), ("xx", None), ("xx", "12 + 34")]
    rows = (
        {"lang": lang, "text": text} for lang, text in EXAMPLES * 2 + invalid_examples
    )
    return fit_language_model(
        make_df(spark, rows, "lang string, text string"), penalty=0.1
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(model):
    def extract_ngrams(text):
        data = f" {text.lower()}   ".encode()
        return {
            data[start : start + length]
            for start in range(len(data) - 3)
            for length in range(1, 5)
        }

    def compute_kernel(texts):
        example_ngrams = [extract_ngrams(text) for _, text in EXAMPLES]
        return np.array(
            [
                [len(a & b) / (len(a) * len(b)) ** 0.5 for b in example_ngrams]
                for a in map(extract_ngrams, texts)
            ]
        )

    targets = np.array(
        [
            [lang == model_lang for model_lang in model.languages]
            for lang, _ in EXAMPLES
        ],
        float,
    )
    dual_coefs = np.linalg.solve(
        compute_kernel(text for _, text in EXAMPLES) + 0.1 * np.eye(len(EXAMPLES)),
        targets,
    )
    unseen_texts = [generate_text(8, 50, syllables) for syllables in SYLLABLES.values()]
    languages, scores = model.predict(pa.array(unseen_texts))
    assert languages.tolist() == list(SYLLABLES)
    assert scores == pytest.approx(
        (compute_kernel(unseen_texts) @ dual_coefs).max(axis=1), abs=0.02
    )


def test_edge_case_documents_get_a_language_or_undetermined(spark, model):
    text_with_numeric_prefix = "1 " * 50_000 + generate_text(40, 60, SYLLABLES["ру"])
    documents = [
        *edge_case_documents(),
        (1, "12 + 34 🙂"),
        (2, text_with_numeric_prefix),
    ]
    rows = collect_sorted_rows(
        identify_languages(make_documents_df(spark, documents), model)
    )
    assert len(rows) == len(documents) and all(0 <= score <= 1 for *_, score in rows)
    assert [row for row in rows if row[1] == "und"] == [
        (id_, "und", 0) for id_ in (None, 1, 1000, 1001, 1002)
    ]
    assert {(2, "ру"), (1004, "ka")} <= {row[:2] for row in rows}


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    result = queries.languages(spark, sample_dir).toArrow().to_pandas()
    result = result.merge(
        pd.read_parquet(f"{sample_dir}/documents.parquet"),
        how="outer",
        validate="one_to_one",
    )
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[result.held_out].mean() >= 0.99


def test_empty_training_set_predicts_undetermined(spark):
    untrained_model = fit_language_model(make_documents_df(spark, []))
    assert collect_sorted_rows(
        identify_languages(make_documents_df(spark, [(1, "text")]), untrained_model)
    ) == [(1, "und", 0)]
    assert (
        identify_languages(make_documents_df(spark, []), untrained_model).count() == 0
    )
