"""Encode texts with a ``tokenizers`` vocabulary file, calling the tokenizer once per distinct word."""

import json
import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ontime.errors import MissingSettingError
from ontime.llm.batches import Ragged, as_ragged_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")

# Larger batches contain more repeated words, so deduplication saves more work.
BATCH_BYTES = 4 << 20

_MAX_CACHE_BYTES = 48 << 20

# Latin letters with an optional leading space. The byte-level pre-tokenizer never splits such a word.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")

# A byte-level vocabulary maps printable bytes to themselves and the rest to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = {
    byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}


def make_text_encoder(
    spark: SparkSession, vocabulary_path: str | None = None
) -> Callable[[pa.Array], Ragged]:
    """Return an executor-side function that encodes texts as token ids without adding special tokens.

    ``vocabulary_path`` points to a tokenizer JSON file on the driver, which is broadcast to the executors.
    It defaults to the byte-level BPE vocabulary in ``TOKENIZER_DIR``.
    """
    if vocabulary_path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise MissingSettingError(
                f"Name a vocabulary file, or set TOKENIZER_DIR to the folder of {DEFAULT_VOCABULARY}."
            )
        vocabulary_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    definition = spark.sparkContext.broadcast(
        Path(vocabulary_path).read_text(encoding="utf-8")
    )
    return lambda texts: _get_encoder(definition.value).encode(texts)


class Encoder:
    """Caching encoder that produces the same ids as the underlying tokenizer.

    A byte-level tokenizer never merges a visible character with the whitespace after it, or a letter
    with a period or comma. Texts are split at those boundaries, and the token ids are cached per word.
    For other tokenizers, texts are encoded without splitting.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._encodes_words_alone = _encodes_words_alone(json.loads(definition))
        self._known = pa.schema(
            {"word": pa.large_string(), "ids": pa.large_binary()}
        ).empty_table()

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        raw = as_ragged_bytes(texts)
        boundaries = (
            _find_word_boundaries(raw)
            if self._encodes_words_alone
            else np.unique(raw.offsets)
        )
        words = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(raw.values)
        )
        distinct = words.dictionary_encode()
        ids = as_ragged_bytes(
            self._packed_ids(distinct.dictionary).take(distinct.indices)
        )
        return Ragged(
            ids.values.view(ID_TYPE),
            ids.offsets[np.searchsorted(boundaries, raw.offsets)] // ID_TYPE.itemsize,
        )

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """Return packed ids for distinct words. The cache is an Arrow table, a quarter the size of a dict."""
        cache_hits = self._known.filter(pc.is_in(self._known["word"], words))
        cache_misses = words.filter(
            pc.invert(pc.is_in(words, cache_hits["word"].combine_chunks()))
        )
        encoded = map(self._ask_tokenizer, cache_misses.to_numpy(zero_copy_only=False))
        new_entries = pa.table(
            [cache_misses, [struct.pack(f"<{len(ids)}I", *ids) for ids in encoded]],
            schema=self._known.schema,
        )
        if (
            len(cache_misses)
            and self._known.nbytes + new_entries.nbytes <= _MAX_CACHE_BYTES
        ):
            self._known = pa.concat_tables([self._known, new_entries])
        lookup = pa.concat_tables([cache_hits, new_entries])
        return (
            lookup["ids"]
            .combine_chunks()
            .take(pc.index_in(words, lookup["word"].combine_chunks()))
        )

    def _ask_tokenizer(self, word: str) -> list[int]:
        if self._encodes_words_alone and _PLAIN_WORD.fullmatch(word):
            byte_level_word = (
                word.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
            )
            return [token.id for token in self._model.tokenize(byte_level_word)]
        return self._tokenizer.encode(word, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _encodes_words_alone(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in definition["added_tokens"]
        )
    )


def _find_word_boundaries(raw: Ragged) -> np.ndarray:
    """Return the byte offsets at which texts can be split safely.

    These are text boundaries, spaces and newlines after visible ASCII or U+00C0 to U+07FF, and periods
    and commas after ASCII letters.
    """
    data = raw.values
    whitespace_offsets = (
        np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    )
    prev_byte = data[whitespace_offsets - 1]
    lead_byte = data[whitespace_offsets - 2]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[
        whitespace_offsets[
            ((prev_byte > 0x20) & (prev_byte < 0x7F))
            | ((lead_byte >= 0xC3) & (lead_byte <= 0xDF))
        ]
    ] = True
    punctuation_offsets = (
        np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    )
    prev_lowercase = data[punctuation_offsets - 1] | 0x20
    is_boundary[
        punctuation_offsets[(prev_lowercase >= ord("a")) & (prev_lowercase <= ord("z"))]
    ] = True
    is_boundary[raw.offsets] = True
    return np.flatnonzero(is_boundary)
