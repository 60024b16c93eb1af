"""Brute-force reference implementations of the operators in plain Python."""

import os
import re
from collections import Counter
from functools import cache
from itertools import combinations, groupby

from tokenizers import Tokenizer

from ontime.llm.tokenizer import DEFAULT_VOCABULARY
from tests.llm.corpora import Document


@cache
def tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], vocabulary))


def token_ids(text: str | None, vocabulary: str = DEFAULT_VOCABULARY) -> list[int]:
    return tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def near_duplicate_rows(documents: list[Document], shingle_size: int) -> list[tuple]:
    shingle_sets = [make_shingles(text, shingle_size) for _, text in documents]
    cluster_labels = list(range(len(documents)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        intersection_size = len(left & right)
        if intersection_size and 100 * intersection_size >= 80 * (
            len(left) + len(right) - intersection_size
        ):
            cluster_labels = [
                cluster_labels[i] if label == cluster_labels[j] else label
                for label in cluster_labels
            ]
    rows = []
    for (doc_id, _), shingles, label in zip(documents, shingle_sets, cluster_labels):
        member_ids = [
            other_id
            for (other_id, _), other_label in zip(documents, cluster_labels)
            if other_label == label and other_id is not None
        ]
        rows.append(
            (
                doc_id,
                len(shingles),
                min(member_ids, default=None),
                doc_id == min(member_ids, default=None),
            )
        )
    return rows


def remove_repeated_spans(documents: list[Document], min_bytes: int) -> list[tuple]:
    """Return each document's ID, size in bytes, removed spans and remaining bytes."""
    texts = [(text or "").encode() for _, text in documents]
    window_counts = Counter(
        text[start : start + min_bytes]
        for text in texts
        for start in range(len(text) - min_bytes + 1)
    )
    rows = []
    for (doc_id, _), text in zip(documents, texts):
        is_removed = bytearray(len(text))
        for start in range(len(text) - min_bytes + 1):
            if window_counts[text[start : start + min_bytes]] > 1:
                is_removed[start : start + min_bytes] = b"\1" * min_bytes
        removed_runs = [
            list(run)
            for removed, run in groupby(range(len(text)), is_removed.__getitem__)
            if removed
        ]
        remaining_bytes = bytes(
            byte for byte, removed in zip(text, is_removed) if not removed
        )
        rows.append(
            (
                doc_id,
                len(text),
                tuple((run[0], run[-1] + 1) for run in removed_runs),
                remaining_bytes,
            )
        )
    return rows


def repeated_passages(documents: list[Document], n: int) -> list[tuple]:
    """Return each document's ID and the maximal word spans covered by repeated n-grams."""
    texts = [
        tuple(word.encode().lower() for word in split_words(text))
        for _, text in documents
    ]
    ngrams_per_doc = [
        [text[start : start + n] for start in range(len(text) - n + 1)]
        for text in texts
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    rows = []
    for (doc_id, _), ngrams in zip(documents, ngrams_per_doc):
        covered = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(n)
        }
        starts = sorted(pos for pos in covered if pos - 1 not in covered)
        ends = sorted(pos + 1 for pos in covered if pos + 1 not in covered)
        rows.append((doc_id, tuple(zip(starts, ends))))
    return rows


def compute_base_metrics(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines, and words covered by repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def find_base_pii(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def luhn_sum(value: str) -> int:
        weighted = (
            digit * (1 + pos % 2)
            for pos, digit in enumerate(reversed(extract_digits(value)))
        )
        return sum(number - 9 * (number > 9) for number in weighted)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and luhn_sum(value) % 10 == 0,
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    rules = (
        (
            "assign",
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    )
    spans = [
        (secret_type, *match.span())
        for secret_type, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def overlapping_alignments(
    text: str | None, item_text: str | None, min_matches: int, max_substitutions: int
) -> set[int]:
    """Return the alignment offsets at which the two texts match on enough words within the substitution limit."""
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (raw_text or "").lower())
        for raw_text in (text, item_text)
    )
    required_matches = min(min_matches, len(item_words))
    positions_by_offset = {}
    for item_pos, item_word in enumerate(item_words):
        for doc_pos, doc_word in enumerate(doc_words):
            if doc_word == item_word:
                positions_by_offset.setdefault(doc_pos - item_pos, []).append(item_pos)
    return {
        offset
        for offset, positions in positions_by_offset.items()
        if any(
            last - first < required_matches + max_substitutions
            for first, last in zip(positions, positions[required_matches - 1 :])
        )
    }
