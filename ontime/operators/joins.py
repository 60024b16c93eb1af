"""Join operators that broadcast a DataFrame only after its size has been measured."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.operators.materialize import Sized, checkpoint
from ontime.settings import (
    max_broadcast_bytes,
    max_group_rows,
    max_step_broadcast_bytes,
    shuffle_partitions,
)

# Expected number of rows sampled from a group at the size limit during skew detection.
SAMPLE_ROWS = 200

_SALT = "_salt"
_STREAM_SALTS = 16

# Per-row overhead of a broadcast hash table, excluding the row's values.
_HASH_ENTRY_BYTES = 64

# Each key sets three bits in one 64-bit Bloom filter word. Their positions are read from the hash at these offsets.
_BIT_SHIFTS = (46, 52, 58)
_KEYS_PER_WORD = 4


def fits_broadcast(build_side: Sized) -> bool:
    """Return whether the build side is within the broadcast size limit."""
    return build_side.bytes <= max_broadcast_bytes(build_side.frame.sparkSession)


def fits_step_broadcast(build_side: Sized) -> bool:
    """Return whether the build side's hash table is within the per-step limit for jobs with many broadcasts."""
    return _estimate_hash_table_bytes(build_side) <= max_step_broadcast_bytes(
        build_side.frame.sparkSession
    )


def broadcast_if_small(build_side: Sized) -> DataFrame:
    """Apply a broadcast hint if the measured size allows it, or a sort-merge hint otherwise."""
    return build_side.frame.hint("broadcast" if fits_broadcast(build_side) else "merge")


def join_lookup(
    facts: DataFrame, lookup: Sized, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` table that has few rows per key.

    The join is null-safe and defaults to a left join. A small lookup is broadcast to avoid
    shuffling the facts. A large one falls back to :func:`join_salted`.
    """
    if fits_broadcast(lookup):
        return _null_safe_join(facts, lookup.frame.hint("broadcast"), keys, how)
    return join_salted(facts, lookup.frame, keys, how)


def join_by_id(
    facts: DataFrame, lookup: Sized, key: str, how: str = "left"
) -> DataFrame:
    """Join like :func:`join_lookup` on a single non-null integer key, for jobs that run many such joins."""
    if fits_step_broadcast(lookup):
        return facts.join(lookup.frame.hint("broadcast"), key, how)
    return join_salted(facts, lookup.frame, [key], how)


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Run a null-safe shuffle join, salting skewed keys to spread their rows, even duplicates, across all tasks.

    Skewed keys are detected by sampling ``facts`` or, if given, ``probe``: a DataFrame with the same keys
    that is cheaper to read. Sampling affects only partitioning, not the result. A stream cannot be
    sampled, so all of its keys are salted across a small, fixed number of tasks.
    """
    if facts.isStreaming:
        num_salts = F.lit(_STREAM_SALTS)
    else:
        skewed_hashes = _find_skewed_key_hashes(facts if probe is None else probe, keys)
        if not skewed_hashes:
            return _null_safe_join(facts, lookup.hint("merge"), keys, how)
        is_skewed = _key_hash(facts, keys).isin(skewed_hashes)
        num_salts = F.when(is_skewed, shuffle_partitions(facts.sparkSession)).otherwise(
            1
        )
    salted_facts = facts.withColumn(_SALT, F.pmod(F.spark_partition_id(), num_salts))
    replicated_lookup = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _null_safe_join(
        salted_facts, replicated_lookup.hint("merge"), [*keys, _SALT], how
    ).drop(_SALT)


def join_distinct(facts: DataFrame, lookup: Sized, key: str) -> DataFrame:
    """Inner join ``facts`` to ``lookup`` and return the distinct rows.

    ``lookup`` must have at most one row per key, and facts that share a key must be exact duplicates. Filtering
    to the lookup's key range lets the scan skip the rest of the table. A small lookup is broadcast to filter
    the facts before the shuffle. With a large one, the facts are deduplicated first to prevent join skew.
    """
    facts_in_range = facts.where(
        F.col(key).between(*lookup.frame.select(F.min(key), F.max(key)).first())
    )
    if fits_broadcast(lookup):
        return facts_in_range.join(lookup.frame.hint("broadcast"), key).distinct()
    return facts_in_range.dropDuplicates([key]).join(lookup.frame.hint("merge"), key)


def anti_join_keys(facts: DataFrame, keys: Sized) -> DataFrame:
    """Anti join ``facts``, a stored table with few rows per key, to ``keys`` on all columns of ``keys``.

    The join is null-safe. The keys are broadcast only if their hash table is small. Otherwise a size-bounded Bloom
    filter rules out a match for most facts without a shuffle, and only the rest are shuffled for an exact comparison.
    """
    key_cols = keys.frame.columns
    if _estimate_hash_table_bytes(keys) <= max_broadcast_bytes(facts.sparkSession):
        return _null_safe_join(
            facts, keys.frame.hint("broadcast"), key_cols, "left_anti"
        )
    candidates, unmatched = _split_by_bloom_filter(facts, keys)
    return unmatched.union(
        _null_safe_join(
            candidates, keys.frame.distinct().hint("merge"), key_cols, "left_anti"
        )
    )


def semi_join_keys(facts: DataFrame, keys: Sized) -> DataFrame:
    """Semi join ``facts`` to ``keys``, using the same strategy as its complement, :func:`anti_join_keys`."""
    key_cols = keys.frame.columns
    if _estimate_hash_table_bytes(keys) <= max_broadcast_bytes(facts.sparkSession):
        return _null_safe_join(
            facts, keys.frame.hint("broadcast"), key_cols, "left_semi"
        )
    candidates, _ = _split_by_bloom_filter(facts, keys)
    return _null_safe_join(
        candidates, keys.frame.distinct().hint("merge"), key_cols, "left_semi"
    )


def has_skewed_key(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for rows whose key is too frequent for one task, as estimated from a sample."""
    return _key_hash(facts, keys).isin(_find_skewed_key_hashes(facts, keys))


def _estimate_hash_table_bytes(build_side: Sized) -> int:
    return build_side.bytes + build_side.rows * _HASH_ENTRY_BYTES


def _split_by_bloom_filter(
    facts: DataFrame, keys: Sized
) -> tuple[DataFrame, DataFrame]:
    """Split facts into possible matches and definite non-matches. A saturated filter only adds false positives."""
    num_words = min(
        keys.rows // _KEYS_PER_WORD,
        max_broadcast_bytes(facts.sparkSession) // _HASH_ENTRY_BYTES,
    )
    key_hash = _key_hash(facts, keys.frame.columns)
    word_index = F.pmod(key_hash, F.lit(max(num_words, 1)))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_SHIFTS
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom = checkpoint(
        keys.frame.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    ).hint("broadcast")
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return facts.join(bloom, might_contain, "left_semi"), facts.join(
        bloom, might_contain, "left_anti"
    )


def _null_safe_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = reduce(
        and_, (F.equal_null(key, alias) for key, alias in key_aliases.items())
    )
    return facts.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def _find_skewed_key_hashes(facts: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return at most one skewed key hash per shuffle partition; further keys have fewer rows than an average task."""
    max_rows = max_group_rows(facts.sparkSession)
    fraction = min(1.0, SAMPLE_ROWS / max_rows)
    sample_counts = (
        facts.sample(fraction, seed=0)
        .groupBy(_key_hash(facts, keys).alias("key"))
        .count()
    )
    skewed_keys = sample_counts.where(F.col("count") > max_rows * fraction).orderBy(
        F.desc("count")
    )
    return [row.key for row in skewed_keys.take(shuffle_partitions(facts.sparkSession))]


def _key_hash(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the keys after casting to their types in ``facts``, so that type width does not affect the hash."""
    return F.xxhash64(
        *(F.col(key).try_cast(facts.schema[key].dataType) for key in keys)
    )
