"""Shortest-pack-first histogram packing (Krell et al., 2021).

Packs containing the same lengths are grouped into a single pattern with a count, so planning cost and
plan size depend on the sequence length rather than the number of documents.
"""

import heapq
import math
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of ``count`` equal-length chunks, starting at ``first_rank``, one per consecutive sequence.

    For each chunk, the ``length`` token ids after the first ``skip`` are placed at ``offset`` in the sequence.
    """

    chunk_length: int
    first_rank: int
    count: int
    skip: int
    length: int
    first_sequence: int
    offset: int


class _PackPattern(NamedTuple):
    """Consecutive sequences with the same layout so far. The shortest pattern sorts first."""

    filled: int
    first_sequence: int
    count: int


class _PendingChunks(NamedTuple):
    """Consecutively ranked chunks with equal total and remaining lengths. The longest remainder sorts first."""

    minus_length: int
    chunk_length: int
    first_rank: int
    count: int


def plan_packs(
    histogram: Mapping[int, int], capacity: int, max_padding: float | None
) -> list[Placement]:
    """Assign each chunk, longest first, to the shortest pack, opening a new pack if it does not fit.

    ``max_padding`` caps the pack count at the most that padding ratio allows, or the minimum needed to hold
    all tokens if that is higher. At the cap, a chunk that does not fit is split to fill the shortest pack
    and its remainder is requeued.
    """
    total_tokens = sum(length * count for length, count in histogram.items())
    max_packs = math.inf
    if max_padding is not None:
        max_packs = max(
            -(-total_tokens // capacity),
            math.floor(total_tokens / (1 - max_padding) / capacity),
        )

    pending = sorted(
        _PendingChunks(-length, length, 0, count) for length, count in histogram.items()
    )
    patterns: list[_PackPattern] = []
    placements: list[Placement] = []
    num_packs = 0
    while pending:
        chunks = heapq.heappop(pending)
        length = -chunks.minus_length
        if num_packs < max_packs and (
            not patterns or patterns[0].filled + length > capacity
        ):
            packs = _PackPattern(
                0,
                num_packs,
                min(
                    max(chunks.count // (capacity // length), 1), max_packs - num_packs
                ),
            )
            num_packs += packs.count
        else:
            packs = heapq.heappop(patterns)

        count, piece_length = min(chunks.count, packs.count), min(
            length, capacity - packs.filled
        )
        skip = chunks.chunk_length - length
        placements.append(
            Placement(
                chunks.chunk_length,
                chunks.first_rank,
                count,
                skip,
                piece_length,
                packs.first_sequence,
                packs.filled,
            )
        )
        if packs.filled + piece_length < capacity:
            heapq.heappush(
                patterns,
                _PackPattern(packs.filled + piece_length, packs.first_sequence, count),
            )
        if count < packs.count:
            heapq.heappush(
                patterns,
                _PackPattern(
                    packs.filled, packs.first_sequence + count, packs.count - count
                ),
            )
        if count < chunks.count:
            heapq.heappush(
                pending,
                chunks._replace(
                    first_rank=chunks.first_rank + count, count=chunks.count - count
                ),
            )
        if piece_length < length:
            heapq.heappush(
                pending,
                chunks._replace(minus_length=piece_length - length, count=count),
            )
    return placements
