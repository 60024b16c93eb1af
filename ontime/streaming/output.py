"""Manage a streaming job's output tables, checkpoints and query lifecycle."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ontime.errors import LateMessagesError
from ontime.sources.keyed_table import KeyedTable
from ontime.sources.tables import publish_table

_BATCH = "batch"

# Store state in RocksDB rather than on the heap, so it can exceed executor memory.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Merge session windows within each partition first, so a hot key shuffles only its merged sessions.
_LOCAL_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


@dataclass(frozen=True)
class StreamOutput:
    """A streaming job's output directory, with one table and one checkpoint per named query.

    With a trigger ``interval`` such as ``"1 minute"``, queries keep running; without one, they stop after
    processing all available input. ``settings`` provides defaults for Spark configs the session has not set.
    ``state_stores`` is the number of state partitions for a new query and defaults to the shuffle partition count.
    """

    spark: SparkSession
    location: str
    interval: str | None = None
    settings: Mapping[str, str] = field(default_factory=ROCKSDB_STATE_SETTINGS.copy)
    state_stores: int | None = None

    def append(self, name: str, stream_df: DataFrame) -> StreamingQuery:
        """Append the stream's finalized rows to the Parquet table ``name``."""
        return self._start(
            name,
            stream_df.writeStream.format("parquet").option("path", self._table(name)),
        )

    def upsert(
        self, name: str, stream_df: DataFrame, keys: list[str]
    ) -> StreamingQuery:
        """Upsert each micro-batch's updated rows into the keyed table ``name``."""
        return self.each_batch(
            name, stream_df, "update", self.keyed_table(name, keys).upsert
        )

    def each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        output_mode: str,
        batch_handler: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Pass each batch and its ID to ``batch_handler``, which must be idempotent as the last batch may be retried."""
        return self._start(
            name,
            stream_df.writeStream.outputMode(output_mode).foreachBatch(batch_handler),
        )

    def write_batch(
        self,
        name: str,
        batch_df: DataFrame,
        batch_id: int,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append a batch to the Parquet table ``name`` and return its rows. A retry overwrites the batch's partition."""
        return publish_table(
            batch_df, self._table(name), f"{_BATCH}={batch_id}", partition_by
        )

    def table(self, name: str) -> DataFrame:
        """Read the append-only table ``name``."""
        return self.spark.read.parquet(self._table(name)).drop(_BATCH)

    def keyed_table(self, name: str, keys: list[str]) -> KeyedTable:
        """Return the keyed table ``name``, which supports upserts."""
        return KeyedTable(self.spark, self._table(name), keys)

    def state(self, name: str, **options: str) -> DataFrame:
        """Read the state of the query's last stateful operator, as of the last committed batch."""
        return (
            self.spark.read.format("statestore")
            .options(**options)
            .load(self._checkpoint(name))
        )

    def _start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        defaults = {**_LOCAL_SESSION_MERGE_SETTINGS, **self.settings}
        query_settings = {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }
        if self.state_stores:
            query_settings["spark.sql.shuffle.partitions"] = str(self.state_stores)
        with _session_settings(self.spark, query_settings):
            return (
                writer.option("checkpointLocation", self._checkpoint(name))
                .trigger(**trigger)
                .start()
            )

    def _table(self, name: str) -> str:
        return f"{self.location}/{name}"

    def _checkpoint(self, name: str) -> str:
        return f"{self.location}/checkpoints/{name}"


def await_queries(queries: Iterable[StreamingQuery]) -> None:
    """Block until all queries have terminated.

    If a query fails or its watermark drops a late message, stop the others and raise an error.
    """
    checked_batch_ids = dict.fromkeys(queries, -1)
    try:
        while checked_batch_ids:
            for query in list(checked_batch_ids):
                has_terminated = query.awaitTermination(1)
                checked_batch_ids[query] = _check_no_watermark_drops(
                    query, checked_batch_ids[query]
                )
                if has_terminated:
                    del checked_batch_ids[query]
    finally:
        for query in checked_batch_ids:
            query.stop()


def _check_no_watermark_drops(query: StreamingQuery, checked_batch_id: int) -> int:
    """Raise if a batch after ``checked_batch_id`` dropped late rows; otherwise return the last checked batch ID."""
    last_progress = query.lastProgress
    if last_progress is None or last_progress.batchId == checked_batch_id:
        return checked_batch_id
    for progress in (
        [last_progress]
        if last_progress.batchId == checked_batch_id + 1
        else query.recentProgress
    ):
        if num_dropped := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            raise LateMessagesError(
                f"Batch {progress.batchId} left out {num_dropped} messages that landed out of the order of receipt. "
                "Start the job again to carry on without them, or on a new output to count them."
            )
    # An idle query reports progress under the ID of its next batch, which has not run yet.
    return (
        last_progress.batchId
        if last_progress.numInputRows
        else last_progress.batchId - 1
    )


@contextmanager
def _session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply session settings so that a query can copy them on startup."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
