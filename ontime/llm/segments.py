"""Split texts into segments so that identical windows always fall in segments with the same anchor.

A window's anchor is its minimizer: the substring of ``anchor_length`` with the lowest hash, which depends only
on the window's content. Consecutive windows usually share an anchor, and each such run forms a segment.
Lengths and offsets are in *units*: bytes for :class:`ByteWindows` and words for :class:`WordWindows`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column
from pyspark.sql import functions as F

from ontime.functions.hashing import generate_odd_multipliers
from ontime.llm.batches import Ragged, as_ragged_bytes, ragged_ranges
from ontime.llm.suffix_array import build_suffix_array
from ontime.llm.words import WHITESPACE, hash_words

SEGMENT_FIELDS = ("anchor", "digest", "start", "length", "anchor_at")

_POSITION_BITS = np.uint64(20)
_WINDOWS_PER_BLOCK = 1 << 15
_WINDOWS_PER_COMPARISON = 1 << 11


@dataclass(frozen=True)
class ByteWindows:
    """Sliding windows of ``length`` bytes over a text."""

    length: int

    def __post_init__(self) -> None:
        if not 1 <= self.length <= (1 << int(_POSITION_BITS)) - _WINDOWS_PER_BLOCK:
            raise ValueError(
                "The length of a repeat must be positive and below a million bytes."
            )

    @property
    def anchor_length(self) -> int:
        """The anchor size in units. Longer anchors produce more segments; shorter ones leave more of each to sort."""
        return -(-5 * self.length // 8)

    def units_of(self, texts: pa.Array) -> Ragged:
        """Encode each text as one integer per unit."""
        return as_ragged_bytes(texts)

    def split(self, text: Column) -> Column:
        """Convert the text to a sequence of units."""
        return text.cast("binary")

    def stretch(self, units: Column, start: Column, length: Column) -> Column:
        """Return a slice of the output of :meth:`split`, as bytes that :meth:`units_of` can read."""
        return F.substring(units, start + 1, length)

    def segments(self, texts: pa.Array, thin: bool = False) -> pa.Array:
        """Return each text's segments: anchor hash, content digest, start, length and anchor offset.

        Periodic text produces the same segment once per period. ``thin`` reduces such a run to its first and
        last segments plus enough others to cover its units, so the whole run is still detected as a repeat.
        """
        units = self.units_of(texts)
        starts, anchor_positions, anchors = self._anchor_changes(units)
        text_idx = units.row_of(starts)
        ends = np.minimum(
            np.append(starts, len(units.values))[1:] + self.length - 1,
            units.offsets[text_idx + 1],
        )
        is_valid = ends - starts >= self.length
        starts, ends, text_idx = starts[is_valid], ends[is_valid], text_idx[is_valid]
        digests = hash_slices(memoryview(units.values), starts, ends)
        fields = [
            anchors[is_valid],
            digests,
            starts - units.offsets[text_idx],
            ends - starts,
            anchor_positions[is_valid] - starts,
        ]
        if thin:
            keep_mask = _covering_segment_mask(
                starts,
                ends - starts,
                (np.diff(digests) == 0) & (np.diff(text_idx) == 0),
            )
            starts, *fields = (field[keep_mask] for field in (starts, *fields))
        segments_by_text = Ragged(
            pa.StructArray.from_arrays(fields, SEGMENT_FIELDS),
            np.searchsorted(starts, units.offsets),
        )
        return segments_by_text.to_arrow()

    def compare(
        self, segments: Ragged, anchor_offsets: Sequence[int]
    ) -> tuple[Ragged, Ragged]:
        """Return two masks over each segment's windows: whether the window is repeated, and whether it is
        the representative of its group of identical windows.

        Identical windows are adjacent in the suffix array of the concatenated segments. Every window contains
        its segment's whole anchor, located by ``anchor_offsets``, so the anchor is encoded as a single symbol.
        This more than halves the input to the sort.
        """
        width = self.length - self.anchor_length + 1
        anchor_symbols = {}
        parts = []
        alphabet, ranks = np.unique(segments.values, return_inverse=True)
        for segment, anchor_start in zip(
            np.split(ranks, segments.offsets[1:-1]), anchor_offsets
        ):
            anchor_end = anchor_start + self.anchor_length
            next_symbol = len(alphabet) + len(anchor_symbols)
            symbol = anchor_symbols.setdefault(
                segment[anchor_start:anchor_end].tobytes(), next_symbol
            )
            parts += [segment[:anchor_start], [symbol], segment[anchor_end:]]
        lengths = segments.lengths - self.anchor_length + 1
        symbols = np.concatenate(parts).astype(
            np.min_scalar_type(len(alphabet) + len(anchor_symbols))
        )
        starts = ragged_ranges(np.cumsum(lengths) - lengths, lengths - width + 1)

        window_idx = np.full(len(symbols), -1)
        window_idx[starts.values] = np.arange(len(starts.values))
        sorted_idx = window_idx[build_suffix_array(symbols)]
        sorted_idx = sorted_idx[sorted_idx >= 0]
        equals_next = _equals_next(
            sliding_window_view(symbols, width), starts.values[sorted_idx]
        )

        is_repeat = np.zeros(len(sorted_idx), bool)
        is_representative = np.ones(len(sorted_idx), bool)
        is_repeat[sorted_idx[:-1][equals_next]] = is_repeat[
            sorted_idx[1:][equals_next]
        ] = True
        is_representative[sorted_idx[1:][equals_next]] = False
        return Ragged(is_repeat, starts.offsets), Ragged(
            is_representative, starts.offsets
        )

    def _anchor_changes(self, units: Ragged) -> np.ndarray:
        """Return the start, anchor position and anchor hash of each window that begins a text or changes anchor."""
        changes = [np.empty((3, 0), np.int64)]
        prev_position = -1
        multipliers = generate_odd_multipliers(self.anchor_length + 1)
        for block_start in range(
            0, len(units.values) - self.length + 1, _WINDOWS_PER_BLOCK
        ):
            block = (
                units.values[
                    block_start : block_start + _WINDOWS_PER_BLOCK + self.length - 1
                ]
                * multipliers[0]
            )
            hashes = _rolling_reduce(
                block,
                self.anchor_length,
                lambda left, right, width: left * multipliers[width] + right,
            )
            keys = hashes >> _POSITION_BITS << _POSITION_BITS | np.arange(
                len(hashes), dtype=np.uint64
            )
            min_keys = _rolling_reduce(
                keys,
                self.length - self.anchor_length + 1,
                lambda left, right, _: np.minimum(left, right),
            )
            positions = min_keys.view(np.int64) & ((1 << int(_POSITION_BITS)) - 1)
            is_boundary = np.diff(positions, prepend=prev_position - block_start) != 0
            is_boundary[
                units.offsets[
                    (units.offsets >= block_start)
                    & (units.offsets < block_start + len(positions))
                ]
                - block_start
            ] = True
            boundaries = np.flatnonzero(is_boundary)
            changes.append(
                np.stack(
                    [
                        block_start + boundaries,
                        block_start + positions[boundaries],
                        hashes[positions[boundaries]].view(np.int64),
                    ]
                )
            )
            prev_position = block_start + positions[-1]
        return np.hstack(changes)


class WordWindows(ByteWindows):
    """Sliding windows of ``length`` words over a text, ignoring differences in whitespace and ASCII case."""

    def units_of(self, texts: pa.Array) -> Ragged:
        """Encode each text as one hash per word."""
        return hash_words(texts)

    def split(self, text: Column) -> Column:
        """Split the text into words on whitespace."""
        return F.regexp_extract_all(text, F.lit(f"[^{WHITESPACE.decode()}]+"), 0)

    def stretch(self, units: Column, start: Column, length: Column) -> Column:
        """Return a slice of the words, joined by spaces, as bytes."""
        return F.concat_ws(" ", F.slice(units, start + 1, length)).cast("binary")


def hash_slices(
    data: bytes | memoryview, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each slice."""
    hashes = [
        xxhash.xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def _covering_segment_mask(
    starts: np.ndarray, lengths: np.ndarray, equals_next: np.ndarray
) -> np.ndarray:
    """Return a mask that subsamples the interior of each run of identical segments at stride ``length // period``."""
    keep_mask = np.ones(len(starts), bool)
    interior = np.flatnonzero(equals_next[:-1] & equals_next[1:]) + 1
    keep_mask[interior] = (
        interior % (lengths[interior] // (starts[interior + 1] - starts[interior])) == 0
    )
    return keep_mask


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling, combining subwindows that may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], current_width)
        current_width += step
    return values


def _equals_next(windows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    block_masks = []
    for block_start in range(0, len(starts), _WINDOWS_PER_COMPARISON):
        block = windows[starts[block_start : block_start + _WINDOWS_PER_COMPARISON + 1]]
        block_masks.append((block[1:] == block[:-1]).all(axis=1))
    return np.concatenate(block_masks)
