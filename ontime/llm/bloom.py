"""A size-bounded Bloom filter, built in Spark and probed in NumPy to drop non-matching keys before emitting rows."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import functions as F

from ontime.operators.materialize import Sized
from ontime.settings import max_step_broadcast_bytes

_BITS_PER_KEY = 256
_MIN_BITS_PER_KEY = 16
_MAX_ADDRESS_BITS = 28

# Keys are already 64-bit hashes, so each probe takes its address from a different bit range of the key.
_PROBE_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class BloomFilter:
    """A filter of at most 32 MiB with no false negatives. The false positive rate rises beyond a million keys."""

    words: np.ndarray

    @staticmethod
    def has_room_for(keys: Sized) -> bool:
        """Return whether a :meth:`compact` filter can hold the keys within a false positive rate of about 0.5%."""
        return keys.rows * _MIN_BITS_PER_KEY <= 1 << _compact_address_bits(keys)

    @classmethod
    def compact(cls, keys: Sized, column: str) -> "BloomFilter":
        """Build a filter as in :meth:`of`, capped at the per-step broadcast size limit."""
        return cls.of(keys, column, _compact_address_bits(keys))

    @classmethod
    def of(
        cls, keys: Sized, column: str, address_bits: int = _MAX_ADDRESS_BITS
    ) -> "BloomFilter":
        """Build a filter from a column of 64-bit hashes."""
        num_bits = 1 << min(
            (max(keys.rows, 1) * _BITS_PER_KEY - 1).bit_length(), address_bits
        )
        probes = F.array(
            *(
                F.shiftright(column, shift).bitwiseAND(num_bits - 1)
                for shift in _PROBE_SHIFTS
            )
        )
        nonzero_words = (
            keys.frame.select(F.explode(probes).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("place"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63))) AS word"))
            .toArrow()
        )
        words = np.zeros(num_bits // 64, np.int64)
        words[nonzero_words["place"].to_numpy()] = nonzero_words["word"].to_numpy()
        return cls(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that the filter might contain."""
        indices = np.flatnonzero(self._is_set(hashes))
        for shift in _PROBE_SHIFTS[1:]:
            indices = indices[self._is_set(hashes[indices] >> shift)]
        return indices

    def _is_set(self, addresses: np.ndarray) -> np.ndarray:
        return (
            self.words.take((addresses >> 6) & (len(self.words) - 1))
            >> (addresses & 63)
        ) & 1 == 1


def _compact_address_bits(keys: Sized) -> int:
    max_bits = max(8 * max_step_broadcast_bytes(keys.frame.sparkSession), 64)
    return min(max_bits.bit_length() - 1, _MAX_ADDRESS_BITS)
