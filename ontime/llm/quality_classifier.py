"""Score document quality with a byte-level convolutional network trained on labeled examples."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.functions.draws import SEED
from ontime.llm.batches import as_ragged_bytes, map_texts, map_text_to_score
from ontime.llm.byte_cnn import Network, train_network
from ontime.llm.corpus import DOCUMENT_KEY, document_key, text_or_empty
from ontime.operators.joins import join_lookup
from ontime.operators.materialize import checkpoint, materialize
from ontime.operators.selection import deduplicate_by_key

KEEP_THRESHOLD = 0.7


def fit_quality_network(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples_per_label: int = 1_500,
    max_example_bytes: int = 65_536,
    steps: int = 250,
    seed: int = SEED,
) -> Network:
    """Train a network to predict ``labels.quality`` (0 or 1, joined on ``doc_id``) from text alone.

    Training runs on the driver with a stratified sample selected by a seeded hash: up to
    ``max_examples_per_label`` untruncated texts per label, each at most ``max_example_bytes`` long.
    The output bias is then adjusted to the class priors.

    Null labels, null ids and ids with conflicting labels are excluded, and duplicate rows count once.
    If either class is missing, every text scores the smoothed positive rate, which is 0.5 with no examples.
    """
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1) & F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .where(F.col("quality") == F.col("highest"))
    )
    texts = documents.select(
        *document_key(), text_or_empty().cast("binary").alias("text")
    )
    eligible = (
        texts.where(F.octet_length("text") <= max_example_bytes)
        .select(*DOCUMENT_KEY)
        .distinct()
    )
    sample_hash = F.xxhash64(F.lit(seed), *DOCUMENT_KEY).alias("draw")
    labeled = checkpoint(
        eligible.join(valid_labels, "doc_id").select(
            *DOCUMENT_KEY, "quality", sample_hash
        )
    )
    num_negative, num_positive = labeled.select(
        *(F.count_if(F.col("quality") == label) for label in (0, 1))
    ).first()

    network = Network.untrained(np.random.default_rng(seed))
    if num_negative and num_positive:
        by_label = (
            labeled.where(F.col("quality") == label).orderBy("draw") for label in (0, 1)
        )
        negative_sample, positive_sample = (
            df.limit(max_examples_per_label) for df in by_label
        )
        sampled = join_lookup(
            texts,
            materialize(negative_sample.union(positive_sample)),
            DOCUMENT_KEY,
            "inner",
        )
        examples = (
            deduplicate_by_key(sampled.select("draw", "quality", "text"), "draw")
            .toArrow()
            .sort_by("draw")
        )
        network = train_network(
            examples["text"].to_pylist(), examples["quality"].to_numpy(), steps, seed
        )
    return network._replace(
        output_bias=network.output_bias
        + math.log((num_positive + 1) / (num_negative + 1))
    )


def score_quality(documents: DataFrame, network: Network) -> DataFrame:
    """Return one row per document with ``doc_id`` and a quality ``score`` between 0 and 1.

    Null text is scored as an empty string. Duplicate rows and rows with null ids are preserved.
    Long texts are not truncated, other columns are not read, and empty input returns no rows.
    """
    texts = documents.select("doc_id", "text")
    return map_texts(
        texts,
        lambda batch: [network.probabilities(as_ragged_bytes(batch))],
        "score double",
    )


def drop_low_quality(
    documents: DataFrame, network: Network, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Keep rows with a quality score of at least ``threshold``, without a shuffle."""
    score = map_text_to_score(
        documents.sparkSession,
        lambda batch: network.probabilities(as_ragged_bytes(batch)),
    )
    return documents.where(score >= threshold)
