"""Tests that correction jobs produce the same tables regardless of batching, order, replays or interruptions."""

from datetime import timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ontime.jobs import origin_figures
from ontime.jobs.corrections import FlightTable
from ontime.jobs.origin_figures import OriginMetrics
from ontime.jobs.restatement import restate_reports
from ontime.settings import MAX_BROADCAST_BYTES
from ontime.sources import key_blocks
from ontime.sources.keyed_table import KeyedTable
from ontime.streaming.corrections import read_current_flights as streamed_flights
from ontime.streaming.corrections import start_correction_merge
from ontime.streaming.output import StreamOutput
from ontime.streaming.replay import Replay
from ontime.streaming.seen_ids import SeenIds
from tests.support import (
    NOON,
    make_corrections_df,
    make_flights_df,
    largest_broadcast_rows,
    physical_plan,
    collect_sorted_rows,
    settings,
)

LATER = NOON + timedelta(days=1)

EARLY_BATCH = [
    {"correction_id": 9, "flight_id": 1, "dep_delay": 99.0},
    {"correction_id": 8, "flight_id": 2, "is_deleted": True},
    {"correction_id": 6, "flight_id": 7, "origin": "NEW", "dep_delay": 6.0},
]
LATE_BATCH = [
    {"correction_id": 1, "flight_id": 1, "issued_at": LATER, "is_deleted": True},
    {
        "correction_id": 2,
        "flight_id": 2,
        "issued_at": LATER,
        "origin": "MOVED",
        "dep_delay": None,
    },
    {"correction_id": 7, "flight_id": 7, "origin": "NEW", "dep_delay": 7.0},
]
EXPECTED_FLIGHTS = [(2, "MOVED", None, 2), (3, "AAA", 30.0, None), (7, "NEW", 7.0, 7)]
EXPECTED_AGGREGATES = [("AAA", 1, 30.0), ("MOVED", 1, 0.0), ("NEW", 1, 7.0)]

BATCH_ORDERS = {
    "in order": [EARLY_BATCH, LATE_BATCH],
    "reversed": [LATE_BATCH, EARLY_BATCH],
    "repeated": [EARLY_BATCH, EARLY_BATCH, LATE_BATCH, EARLY_BATCH, LATE_BATCH],
    "at once": [[], (LATE_BATCH + EARLY_BATCH) * 2],
}


@pytest.fixture
def flights(spark):
    duplicate_row = {"flight_id": 3, "dep_delay": 30.0}
    return make_flights_df(
        spark,
        {"origin": "GONE", "dep_delay": 10.0},
        {"dep_delay": 20.0},
        duplicate_row,
        duplicate_row,
    )


def collect_current_flights(table):
    return collect_sorted_rows(
        table.read(), "flight_id", "origin", "dep_delay", "correction_id"
    )


@pytest.mark.parametrize("order", BATCH_ORDERS)
def test_merge_does_not_depend_on_batching(spark, tmp_path, flights, order):
    table = FlightTable(spark, str(tmp_path))
    for batch in BATCH_ORDERS[order]:
        table.create_if_absent(flights)
        table.merge(make_corrections_df(spark, *batch))
    assert collect_current_flights(table) == EXPECTED_FLIGHTS


@pytest.mark.parametrize("order", BATCH_ORDERS)
def test_refresh_does_not_depend_on_batching(spark, tmp_path, flights, order):
    metrics = OriginMetrics(spark, str(tmp_path))
    for batch in BATCH_ORDERS[order]:
        metrics.create_if_absent(flights)
        metrics.refresh(make_corrections_df(spark, *batch))
    assert collect_sorted_rows(metrics.read()) == EXPECTED_AGGREGATES
    assert ("GONE", 1, 10.0, 0, None) in collect_sorted_rows(metrics.before_and_after())


def test_failed_merge_leaves_table_unchanged_and_retry_succeeds(
    spark, tmp_path, flights
):
    table = FlightTable(spark, str(tmp_path))
    table.create_if_absent(flights)
    table.merge(make_corrections_df(spark, *EARLY_BATCH))
    before = collect_current_flights(table)
    late_batch = make_corrections_df(spark, *LATE_BATCH).repartition(2)
    with pytest.raises(PySparkException, match="stopped"):
        table.merge(
            late_batch.withColumn(
                "fl_num",
                F.when(F.col("flight_id") == 7, F.raise_error("stopped")).cast(
                    "string"
                ),
            )
        )
    assert collect_current_flights(table) == before
    table.merge(late_batch)
    assert collect_current_flights(table) == EXPECTED_FLIGHTS


def test_refresh_interrupted_between_writes_has_no_effect(
    spark, tmp_path, flights, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    metrics = OriginMetrics(spark, str(tmp_path))
    metrics.create_if_absent(flights)
    for interrupted_batch, completed_batch in (
        (LATE_BATCH, EARLY_BATCH),
        (LATE_BATCH, LATE_BATCH),
    ):
        before = collect_sorted_rows(metrics.read())
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(KeyedTable, "replace", raise_interrupt)
            metrics.refresh(make_corrections_df(spark, *interrupted_batch))
        assert collect_sorted_rows(metrics.read()) == before
        metrics.refresh(make_corrections_df(spark, *completed_batch))
    assert collect_sorted_rows(metrics.read()) == EXPECTED_AGGREGATES


@pytest.mark.usefixtures("tight_limits")
def test_batch_with_min_and_max_ids_reads_only_two_blocks(spark, tmp_path, monkeypatch):
    ids = [64 * i for i in range(4000)]
    history = make_flights_df(spark, *({"flight_id": flight_id} for flight_id in ids))
    batch = make_corrections_df(
        spark,
        *(
            {"correction_id": id_, "flight_id": id_, "dep_delay": 2e3}
            for id_ in (0, ids[-1])
        ),
    )
    table = FlightTable(spark, str(tmp_path))
    metrics = OriginMetrics(spark, str(tmp_path))
    seen_ids = SeenIds(StreamOutput(spark, str(tmp_path)), "flight_id")
    table.create_if_absent(history)
    metrics.create_if_absent(history)
    seen_ids.admit(history, 0)

    blocks_read, original_read = [], KeyedTable.read

    def spy_read(self, version=None, touching=None):
        df = original_read(self, version, touching)
        if touching is not None:
            blocks_read.append(
                (
                    len(df.inputFiles()),
                    len(original_read(self, version).inputFiles()) >= 8,
                )
            )
        return df

    monkeypatch.setattr(KeyedTable, "read", spy_read)
    table.merge(batch)
    metrics.refresh(batch)
    assert seen_ids.admit(batch, 1).isEmpty()
    assert blocks_read == [(2, True)] * 3
    assert collect_sorted_rows(table.read().groupBy("dep_delay").count()) == [
        (0, 3998),
        (2000, 2),
    ]
    assert collect_sorted_rows(metrics.read()) == [("AAA", 4000, 1)]


def test_restated_reports_drop_groups_emptied_by_corrections(spark, tmp_path):
    long_haul = {
        "flight_id": 2,
        "op_unique_carrier": None,
        "crs_dep_time": 2300,
        "distance": 3000,
        "dep_delay": 90.0,
    }
    flights = make_flights_df(spark, {"dep_delay": 10.0}, long_haul, long_haul)
    revision = {
        "correction_id": 1,
        "flight_id": 1,
        "dep_delay": 40.0,
        "weather_delay": 35.0,
    }
    corrections = make_corrections_df(
        spark,
        revision,
        revision,
        {"correction_id": 2, "flight_id": 2, "is_deleted": True},
    )
    assert collect_sorted_rows(
        restate_reports(flights, corrections, str(tmp_path))
    ) == [
        ("delay_cause_breakdown", "Carrier", 0, None, None),
        ("delay_cause_breakdown", "Weather", None, 35, None),
        ("distance_rate", "Long Haul (> 2000 mi)", 100, None, None),
        ("distance_rate", "Short Haul (< 500 mi)", 0, 100, 100),
        ("hourly_delays", "23", 1, None, None),
        ("hourly_delays", "9", None, 1, None),
        ("top_carriers", None, 90, None, None),
        ("top_carriers", "C1", 10, 40, 30),
    ]


@pytest.mark.usefixtures("tight_limits")
def test_block_ranges_are_computed_without_sorting_all_flights(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(self, path):
        plans.append(physical_plan(self._df))
        original_write(self, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    FlightTable(spark, str(tmp_path)).create_if_absent(
        make_flights_df(spark, *[{}] * 2100)
    )
    assert "Join" in plans[0].rpartition("SortAggregate")[2]
    (snapshot,) = tmp_path.glob("current_flights/snapshots/*")
    blocks = spark.read.parquet(str(snapshot)).groupBy("_metadata.file_path")
    ranges = spark.read.parquet(f"{snapshot}/_blocks/ranges").selectExpr(
        "file", "key.*", "highest.flight_id AS last"
    )
    assert collect_sorted_rows(ranges) == collect_sorted_rows(
        blocks.agg(F.min("flight_id"), F.max("flight_id"))
    )


@pytest.mark.usefixtures("tight_limits")
def test_streaming_merge_distributes_history_blocks_across_tasks(spark, tmp_path):
    history = make_flights_df(spark, *[{}] * 12_000, *[{"flight_id": 5}] * 3000)
    replay = Replay(
        make_corrections_df(
            spark, {"correction_id": 1, "flight_id": 1, "is_deleted": True}
        ),
        str(tmp_path),
    )
    output = replay.at_random(
        lambda stream, output: start_correction_merge(stream, output, history)
    )
    assert collect_sorted_rows(streamed_flights(output), "flight_id") == [
        (flight_id,) for flight_id in range(2, 12_001)
    ]
    (snapshot,) = tmp_path.glob("output/current_flights/snapshots/*")
    rows_per_task = (
        spark.read.parquet(str(snapshot))
        .groupBy(F.substring_index("_metadata.file_name", "-", 2))
        .count()
    )
    assert max(collect_sorted_rows(rows_per_task, "count")) < (2000,)


def test_ledger_write_uses_one_shuffle_and_no_input_sort(spark, tmp_path, monkeypatch):
    plans = []
    original_writer = key_blocks.replacing_writer

    def spy_writer(df, path):
        plans.append(physical_plan(df))
        return original_writer(df, path)

    monkeypatch.setattr(key_blocks, "replacing_writer", spy_writer)
    metrics = OriginMetrics(spark, str(tmp_path))
    metrics.create_if_absent(
        make_flights_df(spark, {}, {"flight_id": 1}, {"dep_delay": 8.0})
    )
    assert (
        plans[0].count("Exchange") == 1
        and "Sort" not in plans[0].partition("Exchange")[2]
    )
    assert collect_sorted_rows(metrics.read()) == [("AAA", 2, 4)]


def make_delay_corrections_df(spark, ids):
    return make_corrections_df(
        spark,
        *({"correction_id": id_, "flight_id": id_, "dep_delay": 10.0} for id_ in ids),
    )


def test_streaming_merge_does_not_broadcast_all_prior_corrections(
    spark, tmp_path, monkeypatch
):
    broadcast_row_counts = []
    original_upsert = KeyedTable.upsert

    def spy_upsert(self, df):
        broadcast_row_counts.append(largest_broadcast_rows(df))
        original_upsert(self, df)

    history = make_flights_df(spark, *[{}] * 1000)
    table = FlightTable(spark, f"{tmp_path}/output")
    table.create_if_absent(history)
    table.merge(make_delay_corrections_df(spark, range(1, 801)))
    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    replay = Replay(make_delay_corrections_df(spark, [800, 801]), str(tmp_path))
    output = replay.at_random(
        lambda stream, output: start_correction_merge(stream, output, history)
    )
    assert 0 < max(broadcast_row_counts) <= 2
    assert collect_sorted_rows(
        streamed_flights(output).groupBy("dep_delay").count()
    ) == [(0, 199), (10, 801)]


def test_refresh_respects_broadcast_limit_for_large_batches(
    spark, tmp_path, monkeypatch
):
    broadcast_row_counts = []
    original_materialize = origin_figures.materialize

    def spy_materialize(df):
        broadcast_row_counts.append(largest_broadcast_rows(df))
        return original_materialize(df)

    monkeypatch.setattr(origin_figures, "materialize", spy_materialize)
    metrics = OriginMetrics(spark, str(tmp_path))
    metrics.create_if_absent(make_flights_df(spark, *[{}] * 1000))
    with settings(spark, {MAX_BROADCAST_BYTES: "6400"}):
        for ids in (range(1, 501), range(301, 801)):
            metrics.refresh(make_delay_corrections_df(spark, ids))
    assert 0 < max(broadcast_row_counts) <= 100
    assert collect_sorted_rows(metrics.read()) == [("AAA", 1000, 8)]
