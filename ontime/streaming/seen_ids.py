"""Deduplicate a stream by ID, no matter how late the duplicates arrive.

A watermark cannot bound this state, and a streaming ``dropDuplicates`` would keep one state entry per ID
on the executors indefinitely. Instead, IDs are kept in a table on shared storage, with each row holding a
bitmask of 64 consecutive IDs. Each batch reads only the files of that table that cover its own IDs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.operators.joins import broadcast_if_small
from ontime.operators.materialize import checkpoint, materialize
from ontime.operators.selection import deduplicate_by_key
from ontime.streaming.output import StreamOutput

_BLOCK_COLUMN = "id_block"
_BLOCK_BITS = 6


class SeenIds:
    """Track the values of the ``bigint`` column ``key`` seen by a streaming job. Rows sharing a key are duplicates."""

    def __init__(self, output: StreamOutput, key: str):
        self._key = key
        self._masks = output.keyed_table(f"seen_{key}s", [_BLOCK_COLUMN])

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Record the batch's IDs and return one row for each ID not seen in an earlier batch.

        Idempotent: a batch that is retried after a restart returns the same result.
        """
        block_id = F.shiftright(self._key, _BLOCK_BITS)
        id_bit = F.expr(f"shiftleft(1L, int({self._key} & {2**_BLOCK_BITS - 1}))")
        batch_masks_df = checkpoint(
            batch_df.groupBy(block_id.alias(_BLOCK_COLUMN)).agg(
                F.bit_or(id_bit).alias("mask")
            )
        )
        if batch_id == 0:
            self._masks.create(batch_masks_df)
            return deduplicate_by_key(batch_df, self._key)

        previous_masks_df = self._masks.read(
            batch_id - 1, touching=batch_masks_df
        ).toDF(_BLOCK_COLUMN, "earlier")
        joined_masks = materialize(
            batch_masks_df.join(previous_masks_df, _BLOCK_COLUMN, "left").fillna(0)
        )
        self._masks.upsert(
            joined_masks.frame.select(
                _BLOCK_COLUMN, F.expr("mask | earlier").alias("mask")
            ),
            batch_id,
        )

        overlapping_masks_df = broadcast_if_small(
            joined_masks.where(F.expr("mask & earlier") != 0)
        )
        is_duplicate = (block_id == F.col(_BLOCK_COLUMN)) & (
            id_bit.bitwiseAND(F.col("earlier")) != 0
        )
        return deduplicate_by_key(batch_df, self._key).join(
            overlapping_masks_df, is_duplicate, "left_anti"
        )
