"""MinHash sketches of word shingles, with sequential Bayesian pruning (Satuluri and Parthasarathy, 2012)."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from ontime.functions.hashing import mix64, generate_odd_multipliers
from ontime.llm.batches import Ragged, ragged_ranges
from ontime.llm.words import hash_word_patterns, hash_words

Counts = TypeVar("Counts", Column, np.ndarray)

SKETCH_COLUMNS = "n_shingles long, buckets array<long>, signature array<long>"

# A signature keeps two bits of each hash, so a batch of 32 hashes fits in one long and unrelated hashes
# collide a quarter of the time.
_HASHES_PER_BATCH = 32
_RANDOM_COLLISION_PROBABILITY = 0.25
_HASH_LOW_BIT_MASK = 0x5555555555555555
_POSTERIOR_GRID_SIZE = 4000


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate matching criteria and LSH search parameters.

    Two texts match if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at least
    ``threshold``. ``miss_probability`` bounds both the probability that a pair exactly at the threshold shares
    no band, and the posterior probability that a pruned pair was a true match.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-5
    batches: int = 8

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold < 1
            or not 0 < self.miss_probability < 1
        ):
            raise ValueError(
                "shingle_words must be positive; threshold and miss_probability lie between 0 and 1."
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return the band count and hashes per band, using the widest bands that satisfy ``miss_probability``."""
        num_hashes = self.batches * _HASHES_PER_BATCH
        for width in range(_HASHES_PER_BATCH, 0, -1):
            bands = math.ceil(
                math.log(self.miss_probability) / math.log1p(-(self.threshold**width))
            )
            if bands * width <= num_hashes:
                return bands, width
        raise ValueError(
            "More batches of hashes are needed for this threshold and miss probability."
        )

    @cache
    def most_mismatches(self) -> list[int]:
        """Return the maximum cumulative mismatches a pair may have after each batch without being pruned.

        Assumes a uniform prior on the similarity and splits ``miss_probability`` evenly across batches.
        """
        similarity_grid = (np.arange(_POSTERIOR_GRID_SIZE) + 0.5) / _POSTERIOR_GRID_SIZE
        mismatch_prob = (1 - similarity_grid) * (1 - _RANDOM_COLLISION_PROBABILITY)
        limits = []
        for num_compared in _HASHES_PER_BATCH * np.arange(1, self.batches + 1):
            mismatches = np.arange(num_compared + 1)[:, None]
            log_likelihood = mismatches * np.log(mismatch_prob) + (
                num_compared - mismatches
            ) * np.log1p(-mismatch_prob)
            density = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
            posterior = density[:, int(self.threshold * _POSTERIOR_GRID_SIZE) :].sum(
                axis=1
            ) / density.sum(axis=1)
            limits.append(
                int(
                    np.flatnonzero(
                        posterior >= self.miss_probability / self.batches
                    ).max(initial=0)
                )
            )
        return limits

    def screen(
        self, signatures: np.ndarray, other_signatures: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signature pairs batch by batch, pruning each as soon as it exceeds the mismatch limit.

        Returns the indices and mismatch counts of the pairs that pass all batches.
        """
        other_signatures = np.broadcast_to(other_signatures, signatures.shape)
        candidate_idx = np.arange(len(signatures))
        mismatches = np.zeros(len(signatures), int)
        for batch, limit in enumerate(self.most_mismatches()):
            diff_bits = (
                signatures[candidate_idx, batch]
                ^ other_signatures[candidate_idx, batch]
            )
            mismatches += np.bitwise_count(
                (diff_bits | diff_bits >> 1) & _HASH_LOW_BIT_MASK
            )
            candidate_idx = candidate_idx[mismatches <= limit]
            mismatches = mismatches[mismatches <= limit]
            if len(candidate_idx) == 0:
                break
        return candidate_idx, mismatches

    def is_reached(
        self, intersection_size: Counts, size: Counts, other_size: Counts | int
    ) -> Counts:
        """Check whether the Jaccard similarity for these set sizes meets the threshold, using exact arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return (
            intersection_size * ratio.denominator
            >= (size + other_size - intersection_size) * ratio.numerator
        )

    def shingle_sets(self, texts: pa.Array) -> Ragged:
        """Return each text's distinct shingles as 64-bit hashes.

        A non-blank text with fewer than ``shingle_words`` words yields a single shingle.
        """
        words = hash_words(texts)
        pad_width = self.shingle_words - 1
        padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_width), 0)
        counts = np.maximum(words.lengths - pad_width, np.minimum(words.lengths, 1))
        positions = ragged_ranges(
            words.offsets[:-1] + pad_width * np.arange(len(counts)), counts
        )
        shingles = hash_word_patterns(padded, range(self.shingle_words))[
            positions.values
        ].view(np.int64)
        for text_shingles in np.split(shingles, positions.offsets[1:-1]):
            text_shingles.sort()
        is_first = np.diff(shingles, prepend=0) != 0
        is_first[positions.offsets[:-1][counts > 0]] = True
        distinct_idx = np.flatnonzero(is_first)
        return Ragged(
            shingles[distinct_idx], np.searchsorted(distinct_idx, positions.offsets)
        )

    def sketch(self, texts: pa.Array) -> list:
        """Compute :data:`SKETCH_COLUMNS` for each text. The sketch of an empty shingle set is not meaningful."""
        sets = self.shingle_sets(texts)
        minhashes = _compute_minhashes(sets, self.batches * _HASHES_PER_BATCH)
        bands, width = self.banding()
        banded = (
            minhashes[:, : bands * width] * generate_odd_multipliers(bands * width)
        ).reshape(len(texts), bands, width)
        low_bits = (mix64(minhashes) & np.uint64(3)).reshape(
            len(texts), self.batches, _HASHES_PER_BATCH
        )
        signature = (low_bits << np.arange(0, 64, 2, dtype=np.uint64)).sum(axis=2)
        return [
            sets.lengths,
            _to_long_arrays(mix64(banded).sum(axis=2)),
            _to_long_arrays(signature),
        ]


def _compute_minhashes(sets: Ragged, num_hashes: int) -> np.ndarray:
    """Return each set's minimum value under ``num_hashes`` permutations of the 32-bit integers."""
    values = sets.values.astype(np.uint32) | np.uint32(1)
    is_non_empty = sets.lengths > 0
    starts = sets.offsets[:-1][is_non_empty]
    permuted = np.empty_like(values)
    minhashes = np.zeros((len(is_non_empty), num_hashes), np.uint64)
    multipliers = generate_odd_multipliers(num_hashes).astype(np.uint32)
    minhashes[is_non_empty] = np.transpose(
        [
            np.minimum.reduceat(np.multiply(values, multiplier, out=permuted), starts)
            for multiplier in multipliers
        ]
    )
    return minhashes


def _to_long_arrays(rows: np.ndarray) -> pa.Array:
    return Ragged.of_lengths(
        rows.ravel().view(np.int64), np.full(len(rows), rows.shape[1])
    ).to_arrow()
