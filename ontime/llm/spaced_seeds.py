"""Spaced seeds: word n-gram hashes with masks that skip positions, so that matching tolerates substituted words."""

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ontime.llm.batches import Ragged
from ontime.llm.words import hash_word_patterns, hash_words

SEED_COLUMNS = "words array<long>, seeds array<struct<seed long, place long>>"

_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class NgramOverlapConfig:
    """Overlap thresholds: ``min_matches`` words must match in order, with at most ``max_substitutions`` between.

    Words are case-insensitive runs of letters and digits. A test item shorter than ``min_matches`` must match
    in full. One shorter than ``seed_words`` is indistinguishable from ordinary text and never matches.
    """

    min_matches: int = 11
    max_substitutions: int = 3
    seed_words: int = 6

    def __post_init__(self) -> None:
        if not 2 <= self.seed_words <= self.min_matches or self.max_substitutions < 0:
            raise ValueError(
                "seed_words must lie between 2 and min_matches, and max_substitutions not below 0."
            )

    @cache
    def masks(self) -> list[tuple[int, ...]]:
        """Return the word offsets of each seed mask. Any allowed set of substitutions is avoided by some mask.

        The first mask is contiguous. The rest are chosen by greedy set cover over :meth:`arrangements`.
        """
        masks = [tuple(range(self.seed_words))]
        uncovered = [
            self._fitting_masks(match_positions)
            for match_positions in self.arrangements()
        ]
        while uncovered := [
            candidates for candidates in uncovered if masks[-1] not in candidates
        ]:
            coverage = Counter(mask for candidates in uncovered for mask in candidates)
            masks.append(min(coverage, key=lambda mask: (-coverage[mask], mask)))
        return masks

    def arrangements(self) -> list[tuple[int, ...]]:
        """Return every combination of matching word positions in a minimal overlap."""
        tail_positions = combinations(
            range(1, self.min_matches + self.max_substitutions), self.min_matches - 1
        )
        return [(0, *positions) for positions in tail_positions]

    def _fitting_masks(self, match_positions: tuple[int, ...]) -> set[tuple[int, ...]]:
        return {
            tuple(pos - subset[0] for pos in subset)
            for subset in combinations(match_positions, self.seed_words)
        }


def extract_spaced_seeds(
    texts: pa.Array,
    masks: list[tuple[int, ...]],
    seed_filter: Callable[[np.ndarray], np.ndarray] | None = None,
) -> list:
    """Compute the :data:`SEED_COLUMNS` for each text. Texts without seeds also get an empty ``words`` array.

    ``seed_filter`` takes the seed hashes and returns the indices of those to keep.
    """
    words = hash_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, " "),
        _ASCII_SEPARATORS,
    )
    seeds_by_mask = []
    for mask in masks:
        hashes = hash_word_patterns(words.values, mask).view(np.int64)
        positions = (
            np.arange(len(hashes)) if seed_filter is None else seed_filter(hashes)
        )
        positions = positions[
            words.row_of(positions) == words.row_of(positions + mask[-1])
        ]
        seeds_by_mask.append(np.stack([hashes[positions], positions]))
    seeds = np.hstack(seeds_by_mask)
    hashes, positions = seeds[:, np.argsort(seeds[1])]
    relative_positions = positions - words.offsets[words.row_of(positions)]
    seeds_by_text = Ragged(
        pa.StructArray.from_arrays([hashes, relative_positions], ["seed", "place"]),
        np.searchsorted(positions, words.offsets),
    )
    has_seeds = seeds_by_text.lengths > 0
    filtered_words = words.values[np.repeat(has_seeds, words.lengths)].view(np.int64)
    return [
        Ragged.of_lengths(filtered_words, words.lengths * has_seeds).to_arrow(),
        seeds_by_text.to_arrow(),
    ]
