"""Language identification using string kernels and one-versus-rest kernel ridge regression.

The kernel counts the byte n-grams of length up to ``_MAX_NGRAM_LENGTH`` that two texts share, normalised
to 1 for identical texts. The regression is restricted to a few landmark texts (the Nystrom method), so
each task accumulates a small matrix and the full corpus kernel matrix is never built.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.functions.draws import SEED, seeded_uniform
from ontime.llm.batches import Ragged, as_ragged_bytes, map_batches, map_texts
from ontime.llm.corpus import text_or_empty
from ontime.operators.materialize import checkpoint
from ontime.operators.selection import top_per_group, deduplicate_by_key
from ontime.settings import active_shuffle_cores

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_BITS = 16
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_TEXTS_PER_MATMUL = 64
_MAX_LANGUAGES = 500
_MAX_FIT_TASKS = 32


@dataclass(frozen=True)
class LanguageModel:
    """Per-language regression weights for each n-gram found in the landmarks.

    The kernel is an inner product, so the product of the landmarks and their coefficients is precomputed.
    """

    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> list:
        """Return the predicted language and score for each text."""
        if not self.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        blocks = (
            texts[start : start + _TEXTS_PER_MATMUL]
            for start in range(0, len(texts), _TEXTS_PER_MATMUL)
        )
        scores = np.concatenate(
            [
                _normalised_inner_products(
                    _ngram_presence(block), self.grams, self.weights
                )
                for block in blocks
            ]
        )
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        predictions = np.where(
            has_letter,
            np.array(self.languages, object)[scores.argmax(axis=1)],
            UNDETERMINED,
        )
        return [predictions, np.where(has_letter, scores.max(axis=1).clip(0, 1), 0.0)]


def fit_language_model(
    examples: DataFrame,
    *,
    examples_per_language: int = 4_000,
    landmarks: int = 256,
    penalty: float = 0.01,
    seed: int = SEED,
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text``.

    Training uses about ``examples_per_language`` distinct, untruncated texts per language, sampled by a
    seeded hash. The ``landmarks`` are split evenly across languages. Rows with a null ``lang`` or no
    letters are excluded; if no rows remain, the model has no languages.
    """
    texts = examples.select("lang", text_or_empty().alias("text")).withColumn(
        "example", F.xxhash64("lang", "text")
    )
    valid = texts.where(F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN))
    counts = dict(
        valid.groupBy("lang").agg(F.count_distinct("example")).take(_MAX_LANGUAGES + 1)
    )
    if len(counts) > _MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {_MAX_LANGUAGES} values, so it does not hold languages."
        )
    if not counts:
        return LanguageModel([], np.empty(0, int), np.empty((0, 0)))

    languages = sorted(counts)
    fractions = F.create_map(
        *(
            F.lit(x)
            for lang in languages
            for x in (lang, examples_per_language / counts[lang])
        )
    )
    sampled = valid.where(
        seeded_uniform("example", "language", seed) < fractions[F.col("lang")]
    )
    num_partitions = min(active_shuffle_cores(examples.sparkSession), _MAX_FIT_TASKS)
    deduplicated = deduplicate_by_key(sampled, "example").repartition(num_partitions)
    training_set = checkpoint(
        map_texts(deduplicated, _pack_ngram_presence, "grams binary")
    )

    landmark_rows = top_per_group(
        training_set, ["lang"], ["example"], max(landmarks // len(languages), 1)
    )
    presence = _unpack_ngram_presence(
        landmark_rows.toArrow().sort_by("example")["grams"].combine_chunks()
    )
    ngrams = np.flatnonzero(presence.any(axis=0))
    basis = (
        presence[:, ngrams] / np.sqrt(presence.sum(axis=1, keepdims=True))
    ).T.astype(np.float32)

    moments = _kernel_moments(training_set, languages, ngrams, basis)
    kernel_squares, kernel_targets = np.hsplit(moments, [len(presence)])
    system_matrix = kernel_squares + penalty * _normalised_inner_products(
        presence, ngrams, basis
    )
    coefficients = np.linalg.lstsq(system_matrix, kernel_targets, rcond=1e-10)[0]
    return LanguageModel(languages, ngrams, (basis @ coefficients).astype(np.float32))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and the highest regression ``score`` (0 to 1) for each document.

    Predictions depend only on the text. The result is ``und`` with score 0 if the text is null or has no
    letters, or if the model has no languages. Ties go to the language that sorts first. Duplicate rows and
    null ids are preserved.
    Long texts are not truncated, other columns are not read, and empty input returns no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    texts = documents.select("doc_id", "text")
    return map_texts(
        texts,
        lambda batch: broadcast_model.value.predict(batch),
        "lang_pred string, score double",
    )


def _kernel_moments(
    sample: DataFrame, languages: list[str], ngrams: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute [K'K | K'Y], where K is the example-by-landmark kernel and Y holds the one-versus-rest targets."""
    broadcast_basis = sample.sparkSession.sparkContext.broadcast(basis)
    shape = (basis.shape[1], basis.shape[1] + len(languages))

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for start in range(0, len(batch), _TEXTS_PER_MATMUL):
                block = batch[start : start + _TEXTS_PER_MATMUL]
                kernel = _normalised_inner_products(
                    _unpack_ngram_presence(block["grams"]),
                    ngrams,
                    broadcast_basis.value,
                )
                targets = np.eye(len(languages))[
                    [languages.index(lang) for lang in block["lang"].to_pylist()]
                ]
                total += kernel.T @ np.hstack([kernel, targets])
        yield pa.record_batch(
            {
                "total": Ragged.of_lengths(
                    total.ravel(), np.array([total.size])
                ).to_arrow()
            }
        )

    partial_sums = map_batches(
        sample, accumulate_moments, "total array<double>"
    ).toArrow()["total"]
    return pc.list_flatten(partial_sums).to_numpy().reshape(-1, *shape).sum(axis=0)


def _ngram_presence(texts: pa.Array) -> np.ndarray:
    """Return a boolean matrix of the hashed n-grams present in each lowercased, space-padded text."""
    prefix, suffix, separator = (
        pa.scalar(" " * width, texts.type) for width in (1, _MAX_NGRAM_LENGTH - 1, 0)
    )
    padded = as_ragged_bytes(
        pc.binary_join_element_wise(prefix, pc.utf8_lower(texts), suffix, separator)
    )
    presence = np.zeros((len(texts), 1 << _NGRAM_HASH_BITS), bool)
    hashes = np.ones(len(padded.values) - _MAX_NGRAM_LENGTH + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (
            hashes + padded.values[offset : offset + len(hashes)]
        ) * _NGRAM_HASH_MULTIPLIER
        ngrams = hashes >> np.uint32(32 - _NGRAM_HASH_BITS)
        for row, start, end in zip(
            presence, padded.offsets, padded.offsets[1:] - _MAX_NGRAM_LENGTH + 1
        ):
            row[ngrams[start:end].astype(np.intp)] = True
    return presence


def _normalised_inner_products(
    presence: np.ndarray, ngrams: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Multiply the L2-normalised presence vectors by ``vectors``, whose rows correspond to ``ngrams``."""
    norms = np.sqrt([np.count_nonzero(row) for row in presence])
    return (presence.take(ngrams, axis=1).astype(np.float32) @ vectors) / norms[:, None]


def _pack_ngram_presence(texts: pa.Array) -> list:
    return [[row.tobytes() for row in np.packbits(_ngram_presence(texts), axis=1)]]


def _unpack_ngram_presence(packed: pa.Array) -> np.ndarray:
    return (
        np.unpackbits(as_ragged_bytes(packed).values)
        .reshape(len(packed), 1 << _NGRAM_HASH_BITS)
        .view(bool)
    )
