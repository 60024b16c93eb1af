"""A merge-on-read Parquet table that supports upserts without a full rewrite."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ontime.errors import ArtifactNotFoundError
from ontime.operators.joins import semi_join_keys, anti_join_keys
from ontime.operators.materialize import measure
from ontime.sources.folders import Folder
from ontime.sources.key_blocks import KeyBlocks
from ontime.sources.replacing import replacing_writer

_SNAPSHOTS = "snapshots"
_CHANGES = "changes"
_DIGESTS = "digests"
_VERSION_COLUMN = "table_version"

# Rewriting the snapshot pays off once the changes reach this fraction of its size in bytes.
_COMPACTION_RATIO = 0.1


class _Batch(NamedTuple):
    kind: str
    version: int


class KeyedTable:
    """A table with one row per key, stored as a snapshot plus subsequent upsert batches.

    Each write goes to its own directory and becomes visible only once Spark has marked it complete. An
    interrupted write therefore leaves the previous version readable, and upsert cost scales with batch size
    rather than table size. Every ``compact_after`` batches are compacted into one merged batch (a digest), or
    into a new snapshot once they are large relative to the current one. Both are range-partitioned by key so
    that readers can skip irrelevant blocks. Only a single writer is supported.
    Directories older than the latest snapshot are left to the storage's retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        keys: list[str],
        compact_after: int = 32,
    ):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._keys = keys
        self._compact_after = compact_after

    def version(self) -> int | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return max(self._versions(_SNAPSHOTS) + self._versions(_CHANGES), default=None)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df`` as the next version. Its keys must be unique.

        Streaming jobs pass their batch ID as ``version``, so that a replayed batch overwrites its own output.
        """
        if version is None:
            latest_version = self.version()
            version = 0 if latest_version is None else latest_version + 1
        base_version = self._snapshot_at(version - 1)
        self._write(df, _SNAPSHOTS if base_version is None else _CHANGES, version)
        if base_version is not None:
            self._fold_if_due(base_version, version, df.schema)

    def create(self, df: DataFrame) -> None:
        """Bulk load a large table as version 0, in key blocks. ``df`` should be cheap to read and may have duplicates."""
        self._blocks(_SNAPSHOTS, 0).write_distinct(df)

    def replace(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as a full snapshot at ``version``."""
        self._write(df, _SNAPSHOTS, version)

    def compact(self) -> None:
        """Compact the upsert batches into a new snapshot now, so that reads are a plain scan again."""
        version = self.version()
        if version is not None and self._snapshot_at(version) < version:
            self._blocks(_SNAPSHOTS, version).write(self.read(version))

    def read(
        self, version: int | None = None, touching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        If ``touching`` is given, return only rows whose keys appear in that DataFrame, and skip
        blocks that contain none of those keys.
        """
        version = self.version() if version is None else version
        base_version = None if version is None else self._snapshot_at(version)
        if base_version is None:
            raise ArtifactNotFoundError(
                f"No table has been written at {self._folder.location}."
            )
        batches = self._batches(base_version, version)
        return (
            self._combine(base_version, batches)
            if touching is None
            else self._look_up(base_version, batches, touching)
        )

    def _fold_if_due(self, base_version: int, version: int, schema: StructType) -> None:
        """Compact if due. The decision depends only on earlier versions, so replaying a batch is idempotent."""
        previous_batches = self._batches(base_version, version - 1)
        batches = [*previous_batches, _Batch(_CHANGES, version)]
        if len(batches) < self._compact_after:
            return
        changed_bytes = sum(
            self._subfolder(*batch).size() for batch in previous_batches
        )
        if (
            changed_bytes
            < _COMPACTION_RATIO * self._subfolder(_SNAPSHOTS, base_version).size()
        ):
            self._blocks(_DIGESTS, version).write(
                self._newest(self._changes(batches, schema))
            )
        else:
            self._blocks(_SNAPSHOTS, version).write(
                self._combine(base_version, batches)
            )

    def _batches(self, base_version: int, version: int) -> list[_Batch]:
        """List the batches between the base snapshot and ``version``: the latest digest, if any, and later changes."""
        digest = [
            _Batch(_DIGESTS, v)
            for v in self._versions(_DIGESTS)
            if base_version < v <= version
        ][-1:]
        start_version = digest[0].version if digest else base_version
        return digest + [
            _Batch(_CHANGES, v)
            for v in self._versions(_CHANGES)
            if start_version < v <= version
        ]

    def _combine(self, base_version: int, batches: list[_Batch]) -> DataFrame:
        blocks = self._blocks(_SNAPSHOTS, base_version)
        snapshot, _ = blocks.divide(None)
        if not batches:
            return snapshot
        changes = self._changes(batches, snapshot.schema)
        affected, unaffected = blocks.divide(changes)
        return self._overlay(affected, changes).union(unaffected)

    def _look_up(
        self, base_version: int, batches: list[_Batch], touching: DataFrame
    ) -> DataFrame:
        """Filter to the requested keys before comparing versions, so no task holds or sorts all earlier changes."""
        snapshot, _ = self._blocks(_SNAPSHOTS, base_version).divide(touching)
        keys = measure(touching.select(*self._keys))
        if not batches:
            return semi_join_keys(snapshot, keys)
        changes = self._changes(batches, snapshot.schema, touching)
        return self._overlay(
            semi_join_keys(snapshot, keys), semi_join_keys(changes, keys)
        )

    def _overlay(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        # A key has at most one row per batch, so neither the window nor the join can be skewed.
        return anti_join_keys(
            snapshot, measure(changes.select(*self._keys))
        ).unionByName(self._newest(changes))

    def _changes(
        self,
        batches: list[_Batch],
        schema: StructType,
        touching: DataFrame | None = None,
    ) -> DataFrame:
        def read_batch(batch: _Batch) -> DataFrame:
            matched, _ = self._blocks(*batch, schema).divide(touching)
            return matched.withColumn(_VERSION_COLUMN, F.lit(batch.version))

        return reduce(DataFrame.union, map(read_batch, batches))

    def _newest(self, changes: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(F.desc(_VERSION_COLUMN))
        )
        return (
            changes.withColumn(_VERSION_COLUMN, row_number)
            .where(F.col(_VERSION_COLUMN) == 1)
            .drop(_VERSION_COLUMN)
        )

    def _blocks(
        self, kind: str, version: int, schema: StructType | None = None
    ) -> KeyBlocks:
        return KeyBlocks(self._subfolder(kind, version), self._keys, schema)

    def _snapshot_at(self, version: int) -> int | None:
        return max(
            (v for v in self._versions(_SNAPSHOTS) if v <= version), default=None
        )

    def _write(self, df: DataFrame, kind: str, version: int) -> None:
        folder = self._subfolder(kind, version)
        replacing_writer(df, folder.location).format("parquet").save()
        folder.mark_complete()

    def _subfolder(self, kind: str, version: int) -> Folder:
        return self._folder / f"{kind}/{_VERSION_COLUMN}={version}"

    def _versions(self, kind: str) -> list[int]:
        return sorted(
            int(name.partition("=")[2])
            for name in (self._folder / kind).complete_subfolders()
        )
