"""Deterministic pseudorandom values hashed from a row's key, unaffected by retries, row order or cluster size."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 42

_DOUBLE_BITS = 53


def seeded_hash(key: str, salt: str, seed: int = SEED) -> Column:
    """Hash ``key`` to a uniformly distributed 64-bit integer. Distinct 64-bit keys never collide.

    Different salts produce independent hashes.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), key)


def lottery_quantile(share: float) -> int:
    """Return the :func:`seeded_hash` threshold below which the fraction ``share`` of keys is expected to fall."""
    return int(share * 2**64) - 2**63


def seeded_uniform(key: str, salt: str, seed: int = SEED) -> Column:
    """Hash ``key`` to a uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(
        seeded_hash(key, salt, seed), 64 - _DOUBLE_BITS
    ) / float(2**_DOUBLE_BITS)
