"""Vectorised word splitting and hashing of words, n-grams and skip-grams over batches of texts."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash

from ontime.functions.hashing import GOLDEN_RATIO, mix64, generate_odd_multipliers
from ontime.llm.batches import Ragged, as_ragged_bytes

WHITESPACE = b" \t\n\v\f\r"

_SPACE = ord(" ")
_VECTORISED_WORD_BYTES = 32


def hash_words(texts: pa.Array, separators: bytes = WHITESPACE) -> Ragged:
    """Return a 64-bit hash of each word in each text, after lowercasing A-Z. A space is always a separator."""
    raw = as_ragged_bytes(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators)).lower()
    data = (
        np.insert(raw.values, raw.offsets[:-1], _SPACE)
        .tobytes()
        .translate(translation_table)
        + b" " * 8
    )
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    text_starts = raw.offsets + np.arange(len(raw.offsets))
    return Ragged(
        _hash_slices(data, starts, ends - starts), np.searchsorted(starts, text_starts)
    )


def hash_word_patterns(word_hashes: np.ndarray, offsets: Sequence[int]) -> np.ndarray:
    """Hash the words at the given ``offsets`` from each position, zero-padding past the end of the array."""
    multipliers = generate_odd_multipliers(max(offsets) + 1)
    combined = np.zeros(len(word_hashes), np.uint64)
    for offset in offsets:
        shifted = word_hashes[offset:]
        combined[: len(shifted)] += shifted * multipliers[offset]
    return mix64(combined)


def _hash_slices(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash all slices in vectorised 8-byte chunks, falling back to xxHash for the few long slices."""
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = lengths.astype(np.uint64) * GOLDEN_RATIO
    pending = slice(None)
    for offset in range(0, _VECTORISED_WORD_BYTES, 8):
        excess_bits = (8 * np.maximum(offset + 8 - lengths[pending], 0)).astype(
            np.uint64
        )
        hashes[pending] = mix64(
            hashes[pending] ^ (chunks[starts[pending] + offset] << excess_bits)
        )
        pending = np.flatnonzero(lengths > offset + 8)
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes
