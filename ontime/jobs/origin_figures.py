"""Incrementally refresh the stored airport congestion metrics without rescanning the full history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.functions.delays import minutes_or_zero
from ontime.functions.measures import sum_columns
from ontime.operators.materialize import materialize
from ontime.plans.cleaning import ROUTE_CODES, filter_complete_routes
from ontime.plans.revisions import (
    PRECEDENCE,
    get_unapplied_corrections,
    to_baseline_corrections,
)
from ontime.sources.keyed_table import KeyedTable

_RECORD_COLUMNS = ("flight_id", *ROUTE_CODES, "dep_delay")
_UNCORRECTED = 0


class OriginMetrics:
    """Flight count and total departure delay per origin, stored under ``location``.

    Each correction batch subtracts the replaced records and adds the new ones. A narrow ledger of all flights,
    partitioned by ID range, is used to detect stale corrections and look up each flight's current contribution.
    The metrics are written last and the ledger is read as of their version, so an interrupted refresh has no effect.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._figures = KeyedTable(spark, f"{location}/origin_figures", ["origin"])
        self._ledger = KeyedTable(spark, f"{location}/counted_flights", ["flight_id"])

    def create_if_absent(self, flights: DataFrame) -> None:
        """Compute the baseline metrics if none are stored yet, counting each flight once."""
        if self._figures.version() is None:
            self._ledger.create(
                to_baseline_corrections(flights.select(*_RECORD_COLUMNS))
            )
            self._figures.replace(
                _sum_by_origin(
                    _signed_contributions(self._ledger.read(_UNCORRECTED), +1)
                ),
                _UNCORRECTED,
            )

    def refresh(self, corrections: DataFrame) -> None:
        """Apply a batch of corrections, reading only the affected ledger partitions."""
        version = self._figures.version()
        corrections = corrections.select(*_RECORD_COLUMNS, *PRECEDENCE, "is_deleted")
        changes = materialize(
            get_unapplied_corrections(
                corrections, self._ledger.read(version, touching=corrections)
            )
        )
        if changes.rows == 0:
            return

        is_active = ~F.col("is_deleted")
        additions = _signed_contributions(changes.frame.where(is_active), +1)
        retractions = _signed_contributions(
            changes.frame.select("replaced.*").where(is_active), -1
        )
        contributions = self._figures.read(version).unionByName(
            additions.union(retractions)
        )
        self._ledger.upsert(changes.frame.drop("replaced"), version + 1)
        self._figures.replace(_sum_by_origin(contributions), version + 1)

    def read(self, version: int | None = None) -> DataFrame:
        """Return ``flights`` and ``avg_delay`` for each origin with flights, as of ``version`` (default: latest)."""
        metrics_df = self._figures.read(version).where(F.col("flights") > 0)
        return metrics_df.select(
            "origin",
            "flights",
            (F.col("minutes") / F.col("flights")).alias("avg_delay"),
        )

    def before_and_after(self) -> DataFrame:
        """Return each origin's uncorrected metrics alongside its current metrics."""
        before_df = self.read(_UNCORRECTED).toDF(
            "origin", "flights_before", "avg_delay_before"
        )
        after_df = self.read().toDF("origin", "flights_after", "avg_delay_after")
        return before_df.join(after_df, "origin", "full").fillna(
            0, ["flights_before", "flights_after"]
        )


def _signed_contributions(records: DataFrame, sign: int) -> DataFrame:
    flights_delta = F.lit(sign)
    minutes_delta = minutes_or_zero("dep_delay") * sign
    return filter_complete_routes(records).select(
        "origin", flights_delta.alias("flights"), minutes_delta.alias("minutes")
    )


def _sum_by_origin(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy("origin").agg(*sum_columns("flights", "minutes"))
