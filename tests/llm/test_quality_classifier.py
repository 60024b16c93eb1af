"""The spam texts in these tests are synthetic."""

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ontime.llm import queries
from ontime.llm.batches import as_ragged_bytes
from ontime.llm.byte_cnn import Network
from ontime.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_network,
    score_quality,
)
from tests.brute_force import auc
from tests.llm.corpora import make_documents_df, edge_case_documents, generate_text
from tests.support import make_df, collect_sorted_rows

SPAM_TEXT = " $$$ CLICK### NOW!!! "
LABELLED_DOCS = [
    (
        seed,
        generate_text(20 + seed, seed)
        + SPAM_TEXT * (seed % 2 == 0)
        + generate_text(30, -seed),
    )
    for seed in range(80)
]


def make_labels_df(spark, labels):
    return make_df(
        spark,
        ({"doc_id": id_, "quality": label} for id_, label in labels),
        "doc_id long, quality int",
    )


def fit(spark, documents_df, **options):
    labels_df = make_labels_df(
        spark,
        [(seed, seed % 2) for seed, _ in LABELLED_DOCS]
        + [(None, 1), (1000, None), (5555, 0)],
    )
    return fit_quality_network(documents_df, labels_df, steps=100, **options)


@pytest.fixture(scope="module")
def network(spark):
    return fit(
        spark,
        make_documents_df(spark, LABELLED_DOCS + edge_case_documents()),
        max_examples_per_label=30,
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(rng.normal(0, 0.2, param.shape) for param in Network.untrained(rng))
    )
    texts = as_ragged_bytes(
        pa.array(["", generate_text(5, 1), generate_text(150, 2), "ab" * 400])
    )
    labels = np.array([0, 1, 1, 0])

    def compute_loss(perturbed: Network) -> float:
        return -np.log(np.abs(1 - labels - perturbed.probabilities(texts))).mean()

    for name, gradient in network.gradient(texts, labels)._asdict().items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        network_plus, network_minus = (
            network._replace(**{name: getattr(network, name) + sign * step})
            for sign in (1, -1)
        )
        assert (
            compute_loss(network_plus) - compute_loss(network_minus)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_spam_lowers_score_at_any_position(network):
    clean_text = generate_text(3_000, 7)
    positions = [0, *range(236, 260, 4), len(clean_text) // 2, len(clean_text)]
    scores = network.probabilities(
        as_ragged_bytes(
            pa.array(
                [
                    clean_text,
                    *(
                        clean_text[:pos] + SPAM_TEXT + clean_text[pos:]
                        for pos in positions
                    ),
                ]
            )
        )
    )
    assert scores[0] > 0.7 > scores[1:].max()


def test_fit_is_independent_of_row_order_and_duplicates(spark, network):
    retrained = fit(
        spark,
        make_documents_df(spark, LABELLED_DOCS[::-1] * 2).repartition(5),
        max_examples_per_label=30,
    )
    assert all(np.array_equal(*params) for params in zip(network, retrained))


def test_scores_edge_cases_and_drops_low_quality_documents(spark, network):
    documents_df = make_documents_df(
        spark, [*edge_case_documents(), (1007, generate_text(50, 1) + SPAM_TEXT)]
    )
    scores = collect_sorted_rows(score_quality(documents_df, network))
    assert len(scores) == documents_df.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1000] == pytest.approx(dict(scores)[1001])
    filtered_df = drop_low_quality(documents_df, network)
    assert filtered_df.dtypes == documents_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id") == [
        (doc_id,) for doc_id, score in scores if score >= 0.7
    ]
    assert filtered_df.where("doc_id = 1007").count() == 2


def test_classifies_held_out_documents(spark, sample_dir):
    result = queries.quality_scores(spark, sample_dir).toArrow().to_pandas()
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in result.doc_id
    ]
    test_set = result[result.held_out].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    assert (
        auc(test_set.score, test_set.quality) >= 0.95
        and (test_set.predicted == test_set.quality).mean() >= 0.95
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(0, 1), (1, 1), (2, 0), (2, 1)], 0.75)]
)
def test_falls_back_to_class_prior_when_a_class_is_missing(spark, labels, score):
    constant_network = fit_quality_network(
        make_documents_df(spark, LABELLED_DOCS), make_labels_df(spark, labels)
    )
    assert constant_network.probabilities(
        as_ragged_bytes(pa.array(["", SPAM_TEXT]))
    ) == pytest.approx([score, score])


def test_empty_table_has_no_scores(spark, network):
    assert score_quality(make_documents_df(spark, []), network).count() == 0
