"""Candidate PII span extraction and the weak supervision labeling functions that vote on each span."""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "name", "address")

YES, ABSTAIN, NO = 1, 0, -1

# Bucket counts for the two hashed features: the span's kind and shape, and the preceding word.
TRAIT_LEVELS = (64, 32)

# Gazetteers: common given names, honorifics, street types, place and organization name suffixes,
# top-level domains, file extensions, and the prefixes of the major card networks.
_GIVEN_NAMES = """
    Alice Ana Anna Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elizabeth Emma Hans James
    Jane Javier Jean Jennifer John Jose Joseph Juan Julia Klaus Laura Linda Louis Lucia Lukas Maria Marie Mary
    Michael Nathalie Patricia Paul Peter Pierre Richard Robert Sabine Sarah Sophie Stefan Susan Thomas William
""".split()
_TITLES = "Dr Frau Herr Mme Mr Mrs Ms Prof Sr Sra".split()
_STREET_TYPES = "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road Square St Street Way".split()
_PLACE_WORDS = "Airport Bridge Center College Foundation Hospital Institute Island Museum Park University".split()
_TOP_LEVEL_DOMAINS = (
    "at au ca ch co com de edu es eu fr gov info io it net nl org uk us".split()
)
_FILE_EXTENSIONS = "css gif html jpeg jpg js pdf png svg webp".split()
_CARD_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)

# Context keywords for each PII kind, and negative keywords that indicate a non-PII number.
_CONTEXT_CUES = {
    "email": "contact correo courriel email mail write",
    "ip": "client connected host ip login visitor",
    "card": "amex card carte credit debit kreditkarte mastercard tarjeta visa",
    "phone": "call cell fax mobile phone tel telefon telephone teléfono téléphone",
    "ssn": "security social ssn taxpayer",
    "iban": "account bank compte cuenta iban konto",
    "name": "contact dear name nom nombre patient regards signed sincerely",
    "address": "address deliver home lives resides ship",
}
_NEGATIVE_CUES = set(
    "build chapter doi invoice isbn order release section serial sku tracking version".split()
)
_CONTEXT_CHARS = 32

# Base patterns. The lookbehinds do not affect the matches; they keep the search linear on long character runs.
_BASE_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# Permissive patterns for additional candidates. When matches overlap, the earlier pattern takes precedence.
_CAPITALISED_WORD_PATTERN = "[A-ZÀ-Ý][a-zß-ÿ]+"
_AT_PATTERN = r"(?:@| ?[\[(]at[\])] ?)"
_DOT_PATTERN = r"(?:\.| ?[\[(]dot[\])] ?)"
_NAME_PATTERN = rf"\b(?:(?:{'|'.join(_TITLES)})\.?(?: {_CAPITALISED_WORD_PATTERN}){{1,2}}|(?:{'|'.join(_GIVEN_NAMES)}) {_CAPITALISED_WORD_PATTERN})"
_CANDIDATE_PATTERNS = {
    "email": re.compile(
        rf"(?<![\w.%+-])[\w.%+-]{{1,64}}{_AT_PATTERN}[\w-]+(?:{_DOT_PATTERN}[\w-]+)+"
    ),
    "iban": re.compile(
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    "ip": re.compile(
        r"\b(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}\b|\b(?:[0-9a-f]{1,4}:){2,6}(?::[0-9a-f]{1,4}){1,5}\b"
    ),
    "card": re.compile(r"\b[0-9]{4}(?:[ .-][0-9]{4}){3}\b|\b[0-9]{13,19}\b"),
    "ssn": re.compile(r"\b[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}\b"),
    "phone": re.compile(
        r"(?:\(\d{3}\) ?|\b\d{3}[ .-]?)\d{3}[ .-]?\d{4}\b|\b0[1-9](?:[ ./-]?\d){8,9}\b",
        re.ASCII,
    ),
    "address": re.compile(
        rf"\b[0-9]{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{1,3}} (?:{'|'.join(_STREET_TYPES)})\b"
    ),
    "name": re.compile(_NAME_PATTERN),
}

# RE2 prefilter that matches every text containing a candidate.
PREFILTER_PATTERN = rf"[0-9@]|[\[(]at[\])]|[a-f]:[a-f]|{_NAME_PATTERN}"

# Standard formats for each PII kind.
_STANDARD_FORMATS = {
    "email": rf"[\w.+-]*[A-Za-z][\w.+-]*{_AT_PATTERN}.+{_DOT_PATTERN}[A-Za-z]{{2,}}",
    "ip": r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}|[23f][0-9a-f]{3}:.+",
    "card": r"[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{15}",
    "phone": r"\+.+|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}|0[0-9](?: [0-9]{2}){4}",
    "ssn": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "iban": r"[A-Z]{2}[0-9]{2}[A-Z0-9 ]{11,}",
    "name": rf"(?:{'|'.join(_TITLES)})\.? .+",
    "address": r"[1-9].+",
}
_MAX_STANDARD_FORMAT_LENGTH = 254


class Candidate(NamedTuple):
    """A text span that may contain PII. Base spans are always treated as PII."""

    text: str
    kind: str
    start: int
    end: int
    is_base: bool

    @property
    def value(self) -> str:
        """The substring covered by the span."""
        return self.text[self.start : self.end]

    @property
    def words_before(self) -> list[str]:
        """The lowercased words in the context window before the span."""
        return re.findall(
            r"[^\W\d]+",
            self.text[max(self.start - _CONTEXT_CHARS, 0) : self.start].lower(),
        )


def find_candidates(text: str) -> list[Candidate]:
    """Return all base spans plus additional non-overlapping candidates, sorted by kind and start offset."""
    candidates = list(_find_base_spans(text))
    is_covered = bytearray(len(text))
    for span in candidates:
        is_covered[span.start : span.end] = b"\1" * (span.end - span.start)
    for kind, pattern in _CANDIDATE_PATTERNS.items():
        for start, end in (match.span() for match in pattern.finditer(text)):
            if not any(is_covered[start:end]):
                is_covered[start:end] = b"\1" * (end - start)
                candidates.append(Candidate(text, kind, start, end, is_base=False))
    return sorted(candidates, key=lambda span: (KINDS.index(span.kind), span.start))


def form_vote(span: Candidate) -> int:
    """Pattern labeler: vote YES for a standard format and NO for a placeholder made of one repeated digit."""
    if span.kind in ("card", "phone", "ssn") and len(set(_digits(span.value))) == 1:
        return NO
    is_standard = len(span.value) <= _MAX_STANDARD_FORMAT_LENGTH and re.fullmatch(
        _STANDARD_FORMATS[span.kind], span.value
    )
    return YES if is_standard else ABSTAIN


def checksum_vote(span: Candidate) -> int:
    """Pattern labeler: validate card and IBAN checksums, and reject SSNs in ranges that are never issued."""
    if span.kind == "card":
        return YES if _passes_luhn(_digits(span.value)) else NO
    if span.kind == "iban":
        iban = span.value.replace(" ", "")
        return (
            YES
            if int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
            == 1
            else NO
        )
    if span.kind == "ssn" and re.match(
        r"000|666|9|...00|.....0000", _digits(span.value)
    ):
        return NO
    return ABSTAIN


def gazetteer_vote(span: Candidate) -> int:
    """Gazetteer labeler: look up the span's words or card prefix in the gazetteers."""
    words = re.findall(r"\w+", span.value) or [""]
    if span.kind == "email":
        return (words[-1].lower() in _TOP_LEVEL_DOMAINS) - (
            words[-1].lower() in _FILE_EXTENSIONS
        )
    if span.kind == "card":
        return YES if _digits(span.value).startswith(_CARD_PREFIXES) else NO
    if span.kind == "name" and words[-1] in (*_PLACE_WORDS, *_STREET_TYPES):
        return NO
    in_gazetteer = span.kind == "address" or (
        span.kind == "name" and any(word in _GIVEN_NAMES for word in words)
    )
    return YES if in_gazetteer else ABSTAIN


def cue_vote(span: Candidate) -> int:
    """Context labeler: vote based on the nearest context keyword before the span."""
    for word in reversed(span.words_before):
        if word in _CONTEXT_CUES[span.kind].split():
            return YES
        if word in _NEGATIVE_CUES:
            return NO
    return ABSTAIN


def boundary_vote(span: Candidate) -> int:
    """Context labeler: vote NO if the span is part of a longer number, path or identifier."""
    before = span.text[max(span.start - 2, 0) : span.start]
    after = span.text[span.end : span.end + 2]
    return (
        NO
        if re.fullmatch(r"\w[/_-]|[0-9][.,]", before)
        or re.fullmatch(r"[/_-]\w|[.,][0-9]", after)
        else ABSTAIN
    )


LABELERS = (form_vote, checksum_vote, gazetteer_vote, cue_vote, boundary_vote)


def traits(span: Candidate) -> list[int]:
    """Return the features the final classifier uses alongside the votes, hashed into :data:`TRAIT_LEVELS` buckets."""
    shape = re.sub(r"\d", "9", re.sub(r"[^\W\d]+", "a", span.value))
    features = f"{span.kind} {shape}", "".join(span.words_before[-1:])
    return [
        zlib.crc32(feature.encode()) % num_buckets
        for feature, num_buckets in zip(features, TRAIT_LEVELS)
    ]


def _find_base_spans(text: str) -> Iterator[Candidate]:
    for kind, pattern in _BASE_PATTERNS.items():
        for match in pattern.finditer(text):
            if _is_valid(kind, match[0]):
                yield Candidate(text, kind, *match.span(), is_base=True)


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(
            not octet[:-3].strip("0") and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    if kind == "card":
        return 13 <= len(_digits(value)) <= 19 and _passes_luhn(_digits(value))
    return kind == "email" or 9 <= len(_digits(value)) <= 15


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0
