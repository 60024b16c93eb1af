"""Replay historical data through a streaming job, to backfill a new job or validate one against a batch run.

The data lands in ``<location>/landing`` in several deliveries, and the job resumes from its checkpoint
in ``<location>/output`` for each. A live job started on these two directories continues where the replay ended.
"""

import math
from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ontime.functions.draws import SEED, seeded_uniform
from ontime.operators.batches import batch_by_time
from ontime.settings import active_shuffle_cores, max_heap_state_rows
from ontime.sources.flight_csv import write_lines
from ontime.sources.folders import Folder
from ontime.streaming.feeds import csv_feed, end_feed, message_feed, parquet_feed
from ontime.streaming.output import ROCKSDB_STATE_SETTINGS, StreamOutput, await_queries

StartJob = Callable[[DataFrame, StreamOutput], list[StreamingQuery]]

_DELIVERY = "delivery"
_MIN_DELIVERIES = 3
_ROWS_PER_DELIVERY = 1_000_000_000

# Empty input is still delivered as one empty file, so that the job creates its tables.
_EMPTY_DELIVERY = f"{_DELIVERY}=0"

# Skip no-data micro-batches between deliveries: rows finalized by the watermark can wait for the next batch.
_DISABLE_NO_DATA_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}


class Replay:
    """A single replay of ``history_df`` at an unused ``location``. Each replay method returns the job's output.

    Small inputs use in-memory state with one store per core, which is faster. A job's state stores are fixed
    once it starts, so set ``goes_live`` if it will keep running after the replay and its state needs to scale.
    Otherwise, an end-of-feed marker is added to the last delivery of a message feed.
    """

    def __init__(self, history_df: DataFrame, location: str, goes_live: bool = False):
        self._history = history_df
        self._goes_live = goes_live
        self._spark = history_df.sparkSession
        root_dir = Folder(self._spark, location)
        self._staging = root_dir / "staging"
        self._landing = root_dir / "landing"
        self._output = StreamOutput(self._spark, (root_dir / "output").location)
        row_count = history_df.count()
        self._deliveries = max(
            _MIN_DELIVERIES, math.ceil(row_count / _ROWS_PER_DELIVERY)
        )
        use_heap_state = not goes_live and row_count <= max_heap_state_rows(self._spark)
        self._settings = (
            {"spark.sql.shuffle.partitions": str(active_shuffle_cores(self._spark))}
            if use_heap_state
            else ROCKSDB_STATE_SETTINGS
        )

    def at_random(self, start_job: StartJob) -> StreamOutput:
        """Replay the rows, assigning each to a random delivery."""
        self._stage_parquet(F.floor(F.rand(SEED) * self._deliveries))
        return self._deliver(
            partial(parquet_feed, self._spark, schema=self._history.schema), start_job
        )

    def file_by_file(self, source_dir: str, start_job: StartJob) -> StreamOutput:
        """Stream the historical Parquet files directly from ``source_dir``, without copying them.

        ``source_dir`` then serves as the landing directory. Falls back to :meth:`at_random`
        if there are too few files to form several batches.
        """
        files_per_batch = len(self._history.inputFiles()) // self._deliveries
        if files_per_batch == 0:
            return self.at_random(start_job)
        reader = self._spark.readStream.schema(self._history.schema).option(
            "maxFilesPerTrigger", files_per_batch
        )
        await_queries(
            start_job(
                reader.parquet(source_dir),
                replace(self._output, settings=self._settings),
            )
        )
        return self._output

    def in_order_of(self, time_column: str, start_job: StartJob) -> StreamOutput:
        """Replay movement messages so that ``time_column`` never decreases from one batch to the next.

        Unless the job goes live, it uses one state store per core, regardless of the session's shuffle partition
        count. Every task reports a metric for every store, so metrics grow quadratically with the store count.
        """
        self._stage_parquet(batch_by_time(self._history, time_column, self._deliveries))
        if not self._goes_live:
            end_feed(self._spark, (self._staging / self._staged()[-1]).location)
            self._output = replace(
                self._output, state_stores=active_shuffle_cores(self._spark)
            )
        return self._deliver(partial(message_feed, self._spark), start_job)

    def as_csv_files(self, start_job: StartJob) -> StreamOutput:
        """Rebuild the original files from archived CSV lines and replay them."""
        delivery_id = F.floor(seeded_uniform("file_name", _DELIVERY) * self._deliveries)
        write_lines(
            self._history.withColumn(_DELIVERY, delivery_id),
            self._staging.location,
            _DELIVERY,
        )
        if not self._staging.entries():
            self._history.select("line_text").write.text(
                (self._staging / _EMPTY_DELIVERY).location
            )
        return self._deliver(partial(csv_feed, self._spark), start_job)

    def _stage_parquet(self, delivery_id: Column) -> None:
        self._history.withColumn(_DELIVERY, delivery_id).write.partitionBy(
            _DELIVERY
        ).parquet(self._staging.location)
        if not self._staging.entries():
            self._history.write.parquet((self._staging / _EMPTY_DELIVERY).location)

    def _staged(self) -> list[str]:
        return sorted(
            self._staging.entries(), key=lambda name: int(name.partition("=")[2])
        )

    def _deliver(
        self, open_feed: Callable[[str], DataFrame], start_job: StartJob
    ) -> StreamOutput:
        self._landing.create()
        feed_df = open_feed(self._landing.location)
        deliveries = self._staged()
        for delivery in deliveries:
            (self._staging / delivery).move_to(self._landing / delivery)
            settings = (
                self._settings
                if delivery == deliveries[-1]
                else {**self._settings, **_DISABLE_NO_DATA_BATCHES}
            )
            await_queries(start_job(feed_df, replace(self._output, settings=settings)))
        return self._output
