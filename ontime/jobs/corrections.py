"""Merge corrections (updates, late-arriving inserts and deletes) into the stored flight table."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.operators.batches import batch_by_time
from ontime.plans.revisions import (
    PRECEDENCE,
    get_unapplied_corrections,
    to_baseline_corrections,
)
from ontime.schema import FLIGHTS
from ontime.sources.keyed_table import KeyedTable

_STORED_COLUMNS = (*FLIGHTS.names, *PRECEDENCE, "is_deleted")


class FlightTable:
    """Table of the current record for each flight, stored under ``location``.

    Each row tracks the correction that produced it, and deleted flights are kept as tombstones.
    Merges are therefore idempotent and independent of how corrections are batched or ordered. An
    interrupted merge leaves the table unchanged and can be completed by rerunning it.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._rows = KeyedTable(spark, f"{location}/current_flights", ["flight_id"])

    def create_if_absent(self, flights: DataFrame) -> None:
        """Initialize the table with one row per reported flight, unless it already exists."""
        if self._rows.version() is None:
            self._rows.create(to_baseline_corrections(flights.select(FLIGHTS.names)))

    def merge(self, corrections: DataFrame) -> None:
        """Upsert a batch of corrections, reading only the affected blocks and writing only the changed rows."""
        existing_rows = self._rows.read(touching=corrections)
        applied = existing_rows.where(F.isnotnull("correction_id")).select(
            "flight_id", *PRECEDENCE
        )
        self._rows.upsert(
            get_unapplied_corrections(
                corrections.select(*_STORED_COLUMNS), applied
            ).drop("replaced")
        )

    def compact(self) -> None:
        """Compact all merged batches into the base table, so that reads need no join."""
        self._rows.compact()

    def read(self) -> DataFrame:
        """Read the non-deleted flights, each with the ``correction_id`` that produced its current record, if any."""
        return (
            self._rows.read()
            .where(~F.col("is_deleted"))
            .select(*FLIGHTS.names, "correction_id")
        )


def split_correction_batches(
    corrections: DataFrame, num_batches: int
) -> Iterator[DataFrame]:
    """Split a backlog of corrections into ``num_batches`` batches by ``issued_at``."""
    batch_index = batch_by_time(corrections, "issued_at", num_batches)
    return (corrections.where(batch_index == i) for i in range(num_batches))
