"""A Parquet directory range-partitioned by key, so that a batch reads only the files that may contain its keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ontime.operators.joins import broadcast_if_small, has_skewed_key
from ontime.operators.materialize import materialize
from ontime.operators.ordering import in_order, max_of
from ontime.operators.selection import top_per_group
from ontime.settings import active_shuffle_cores, max_broadcast_bytes, max_group_rows
from ontime.sources.folders import Folder, literal_path
from ontime.sources.replacing import replacing_writer

_INDEX = "_blocks"
_RANGES = "ranges"
_MIN_ROWS_PER_BLOCK = 500
_BLOCKS_PER_TASK = 2


class KeyBlocks:
    """Key-sorted Parquet files (blocks) with a min/max key index for file pruning.

    A directory that is small or was written by another writer has no index and is treated as a single block.
    """

    def __init__(
        self, folder: Folder, keys: Sequence[str], schema: StructType | None = None
    ):
        self._folder = folder
        self._keys = keys
        self._key = F.struct(*keys)
        self._schema = schema

    def write(self, rows: DataFrame) -> None:
        """Write the rows sorted by key and index each file's min and max key."""
        self._store(rows.repartitionByRange(*self._keys))

    def write_distinct(self, rows: DataFrame) -> None:
        """Like :meth:`write`, but deduplicate by key. Expects a stored table whose rows are identical per key.

        Deduplication reuses the sort that orders the blocks, and each task gets a few blocks regardless of table
        size. Only skewed keys are deduplicated before the shuffle, to avoid sorting entire input splits.
        """

        def deduplicate(df: DataFrame) -> DataFrame:
            return top_per_group(df, self._keys, self._keys, 1).drop("position")

        is_skewed = has_skewed_key(rows, self._keys)
        partially_deduplicated = rows.where(~is_skewed).union(
            deduplicate(rows.where(is_skewed))
        )
        num_blocks = rows.count() // self._block_rows() + 1
        num_partitions = max(
            num_blocks // _BLOCKS_PER_TASK,
            min(num_blocks, active_shuffle_cores(self._folder.spark)),
        )
        self._store(
            deduplicate(
                partially_deduplicated.repartitionByRange(num_partitions, *self._keys)
            )
        )

    def divide(self, keys_df: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        """Return the rows of blocks whose range contains a given key, and the rest. ``None`` matches all blocks."""
        if (
            keys_df is None
            or _RANGES not in (self._folder / _INDEX).complete_subfolders()
        ):
            all_rows = self._read([self._folder.location])
            return all_rows, all_rows.where(F.lit(False))
        ranges = keys_df.sparkSession.read.parquet(
            (self._folder / _INDEX / _RANGES).location
        )
        combined = ranges.unionByName(
            keys_df.select(self._key.alias("key")).distinct(), allowMissingColumns=True
        )
        is_lookup_key = F.isnull("file")
        preceding_block = max_of(
            F.when(~is_lookup_key, F.struct("key", "highest", "file"))
        )
        with_block = (
            in_order(combined, [], ["key", is_lookup_key])
            .with_preceding(block=preceding_block)
            .frame
        )
        is_in_range = is_lookup_key & (F.col("key") <= F.col("block.highest"))
        ranges_and_hits = with_block.where(~is_lookup_key | is_in_range).withColumn(
            "is_touched", is_lookup_key
        )
        files = (
            ranges_and_hits.groupBy(F.coalesce("file", "block.file"))
            .agg(F.bool_or("is_touched"))
            .collect()
        )
        matched, unmatched = (
            [literal_path(file) for file, hit in files if hit is flag]
            for flag in (True, False)
        )
        return self._read(matched), self._read(unmatched)

    def _store(self, partitioned_df: DataFrame) -> None:
        spark, self._schema = self._folder.spark, partitioned_df.schema
        sorted_df = partitioned_df.sortWithinPartitions(*self._keys)
        rows_per_block = self._block_rows()
        replacing_writer(sorted_df, self._folder.location).format("parquet").save(
            maxRecordsPerFile=rows_per_block
        )
        self._folder.mark_complete()
        if self._folder.size() > max_broadcast_bytes(spark):
            ranges_folder = self._folder / _INDEX / _RANGES
            self._key_ranges().write.parquet(ranges_folder.location)
            ranges_folder.mark_complete()

    def _block_rows(self) -> int:
        return max(max_group_rows(self._folder.spark), _MIN_ROWS_PER_BLOCK)

    def _key_ranges(self) -> DataFrame:
        """Get each file's key range from its first and last row, since aggregating all keys would sort every row."""
        file = F.col("_metadata.file_path").alias("file")
        row_index = F.col("_metadata.row_index").alias("place")
        rows = self._read([self._folder.location]).select(
            file, row_index, self._key.alias("key")
        )
        last_row_indexes = materialize(
            rows.groupBy("file").agg(F.max("place").alias("last_place"))
        )
        boundary_rows = rows.join(broadcast_if_small(last_row_indexes), "file").where(
            "place IN (0, last_place)"
        )
        return boundary_rows.groupBy("file").agg(
            F.min("key").alias("key"), F.max("key").alias("highest")
        )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        reader = self._folder.spark.read
        self._schema = self._schema or reader.parquet(self._folder.location).schema
        return reader.schema(self._schema).parquet(*paths)
