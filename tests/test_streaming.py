"""Tests for streaming jobs across micro-batches and restarts. Flight events are synthetic."""

from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from ontime import cli
from ontime.catalog import load_sql
from ontime.errors import LateMessagesError
from ontime.jobs.csv_load import quarantined_records
from ontime.jobs.delay_reports import read_published_measures
from ontime.ml.models import fit_logistic_baseline
from ontime.schema import FLIGHT_EVENTS, FLIGHT_SCHEDULE
from ontime.settings import MAX_BROADCAST_BYTES
from ontime.sources.tables import publish_table, read_flights, read_table
from ontime.streaming import (
    alerts,
    congestion,
    csv_load,
    delay_reports,
    episodes,
    feeds,
    matches,
    scoring,
    status,
)
from ontime.streaming.corrections import read_current_flights, start_correction_merge
from ontime.streaming.feeds import csv_feed, end_feed, parquet_feed
from ontime.streaming.output import StreamOutput, await_queries
from ontime.streaming.replay import Replay, StartJob
from ontime.streaming.seen_ids import SeenIds
from tests.support import (
    NAN,
    NOON,
    DEFAULT_FLIGHT,
    assert_same_rows,
    make_corrections_df,
    make_csv_record,
    make_events_df,
    make_flights_df,
    make_df,
    largest_broadcast_rows,
    make_event,
    collect_sorted_rows,
    run_sql,
    settings,
)


class RestartingJob:
    """Test harness that restarts a streaming job for each input batch."""

    def __init__(self, spark: SparkSession, folder: Path, start: StartJob):
        self.output = StreamOutput(spark, str(folder / "output"))
        self._folder = folder
        self._start = start

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the landing folder and run the job twice, simulating a crash before the last batch commit."""
        landing_dir = str(self._folder / "landing")
        df.coalesce(1).write.mode("append").parquet(landing_dir)
        stream_df = parquet_feed(df.sparkSession, landing_dir, df.schema)
        await_queries(self._start(stream_df, self.output))
        delete_last_commits(self._folder / "output")
        await_queries(self._start(stream_df, self.output))

    def receive(self, *events: dict) -> None:
        self.deliver(make_events_df(self.output.spark, *events))

    def end(self) -> None:
        end_feed(self.output.spark, str(self._folder / "landing"))
        self.receive()


def delete_last_commits(output_dir: Path) -> None:
    for commits_dir in output_dir.glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink()


def minutes_after_noon(minutes: float):
    return NOON + timedelta(minutes=minutes)


def test_loads_each_csv_file_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    output = StreamOutput(spark, str(tmp_path / "output"))
    landing_dir.mkdir()
    for name, lines in {
        "a.csv": ["fl_date", make_csv_record(), "stray"],
        "b.csv": [make_csv_record(dep_delay=16)] * 2,
    }.items():
        (landing_dir / name).write_text("\n".join(lines))
        await_queries(
            csv_load.start_csv_load(csv_feed(spark, str(landing_dir)), output)
        )
        delete_last_commits(tmp_path / "output")
    assert collect_sorted_rows(
        csv_load.read_daily_load_summary(output), "flights", "delayed", "files"
    ) == [(3, 2, 2)]
    assert collect_sorted_rows(quarantined_records(spark, output.location)) == [
        (None, "a.csv", "stray", "wrong_field_count")
    ]


def test_reports_refresh_after_each_batch_and_ignore_duplicates(spark, tmp_path):
    def read_carrier_means():
        return collect_sorted_rows(
            read_published_measures(spark, job.output.location).where(
                "report = 'top_carriers'"
            ),
            "value",
        )

    job = RestartingJob(spark, tmp_path, delay_reports.start_delay_reports)
    job.deliver(make_flights_df(spark, {"dep_delay": 10.0}))
    assert read_carrier_means() == [(10,)]
    job.deliver(make_flights_df(spark, {"dep_delay": 10.0}, {"dep_delay": 40.0}))
    assert read_carrier_means() == [(25,)]


def test_out_of_order_correction_does_not_restore_deleted_flight(spark, tmp_path):
    job = RestartingJob(
        spark,
        tmp_path,
        partial(start_correction_merge, flights=make_flights_df(spark, {}, {})),
    )
    job.deliver(
        make_corrections_df(
            spark,
            {
                "correction_id": 1,
                "flight_id": 1,
                "issued_at": minutes_after_noon(60),
                "is_deleted": True,
            },
        )
    )
    assert collect_sorted_rows(
        read_current_flights(job.output), "flight_id", "correction_id"
    ) == [(2, None)]
    job.deliver(
        make_corrections_df(
            spark,
            {"correction_id": 2, "flight_id": 1},
            {"correction_id": 3, "flight_id": 3},
        )
    )
    assert collect_sorted_rows(
        read_current_flights(job.output), "flight_id", "correction_id"
    ) == [(2, None), (3, 3)]


def test_out_of_order_event_does_not_revert_status(spark, tmp_path):
    job = RestartingJob(spark, tmp_path, status.start_flight_status)
    job.receive(
        make_event(3, "ARRIVED", 90, delay_minutes=5.0),
        make_event(9, "CANCELLED", 0, flight_id=2),
    )
    assert collect_sorted_rows(status.flight_status(job.output))[0] == (
        1,
        "ARRIVED",
        minutes_after_noon(90),
        None,
        5,
        0,
    )
    job.receive(
        make_event(1, "DEPARTED", 0, late_by=5000),
        make_event(2, "DEPARTED", 1, late_by=5000, delay_minutes=NAN),
    )
    assert collect_sorted_rows(status.flight_status(job.output)) == [
        (1, "ARRIVED", minutes_after_noon(90), 20, 5, 1),
        (2, "CANCELLED", minutes_after_noon(0), None, None, 0),
    ]


def test_congestion_counts_event_at_lateness_limit_and_quarantines_later_events(
    spark, tmp_path
):
    job = RestartingJob(spark, tmp_path, congestion.start_origin_congestion)
    future_dated_event = make_event(1, "DEPARTED", 240, late_by=-120)
    job.receive(future_dated_event)
    job.receive(
        future_dated_event,
        make_event(2, "DEPARTED", 0, late_by=120),
        make_event(3, "DEPARTED", 0, late_by=121),
    )
    windows = collect_sorted_rows(
        congestion.origin_congestion(job.output), "window_start", "departures"
    )
    assert windows == [
        (minutes_after_noon(60 * hour), 1) for hour in (-2, -1, 0, 2, 3, 4)
    ]
    assert collect_sorted_rows(
        congestion.read_mistimed_departures(job.output), "event_id"
    ) == [(3,)]


def test_departure_stays_pending_until_matched_or_expired(spark, tmp_path):
    job = RestartingJob(spark, tmp_path, matches.start_departure_arrival_match)
    job.receive(make_event(1, "DEPARTED", 0), make_event(2, "DEPARTED", 0, flight_id=2))
    assert collect_sorted_rows(matches.read_pending_departures(job.output)) == [
        (1, 1),
        (2, 2),
    ]
    job.receive(
        make_event(3, "ARRIVED", 0.5, late_by=100, delay_minutes=5.0),
        make_event(4, "ARRIVED", 720, delay_minutes=NAN),
        make_event(5, "ARRIVED", 721, flight_id=2),
        make_event(6, "DEPARTED", 5000, flight_id=3),
        make_event(7, "ARRIVED", 5000, flight_id=4),
    )
    assert collect_sorted_rows(matches.read_pending_departures(job.output)) == [(3, 6)]
    job.end()
    assert collect_sorted_rows(
        spark.read.parquet(f"{job.output.location}/departure_arrival_matches")
    ) == [
        (1, 1, 3, 0.5, 15),
        (1, 1, 4, 720, None),
        (2, 2, None, None, None),
        (3, 6, None, None, None),
    ]


def test_late_event_merges_two_episodes(spark, tmp_path):
    def read_closed_episodes():
        return collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/output/delay_episodes"),
            "first_time",
            "last_time",
            "departures",
        )

    job = RestartingJob(spark, tmp_path, episodes.start_delay_episodes)
    job.receive(make_event(1, "DEPARTED", 0), make_event(2, "DEPARTED", 120))
    assert collect_sorted_rows(episodes.read_open_episodes(job.output)) == [
        ("AAA", minutes_after_noon(0), minutes_after_noon(0)),
        ("AAA", minutes_after_noon(120), minutes_after_noon(120)),
    ]
    job.receive(
        make_event(3, "DEPARTED", 60, late_by=90),
        make_event(4, "DEPARTED", 180.01),
        make_event(5, "DEPARTED", 900),
    )
    assert read_closed_episodes() == [
        (minutes_after_noon(0), minutes_after_noon(120), 3),
        (minutes_after_noon(180.01), minutes_after_noon(180.01), 1),
    ]
    job.end()
    assert read_closed_episodes() == [
        (minutes_after_noon(0), minutes_after_noon(120), 3),
        (minutes_after_noon(180.01), minutes_after_noon(180.01), 1),
        (minutes_after_noon(900), minutes_after_noon(900), 1),
    ]


def test_skewed_flight_join_is_distributed_across_tasks(spark, tmp_path):
    events = [make_event(i, "DEPARTED" if i < 40 else "ARRIVED", i) for i in range(80)]
    job = RestartingJob(spark, tmp_path, matches.start_departure_arrival_match)
    with settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        job.receive(*events)
    matches_df = spark.read.parquet(f"{job.output.location}/departure_arrival_matches")
    pairs_per_task = [
        pair_count
        for (pair_count,) in collect_sorted_rows(
            matches_df.groupBy("_metadata.file_name").count(), "count"
        )
    ]
    assert sum(pairs_per_task) == 40 * 40 and max(pairs_per_task) <= 1000


def test_join_state_stores_at_most_three_copies_per_arrival(spark, tmp_path):
    job = RestartingJob(spark, tmp_path, matches.start_departure_arrival_match)
    job.receive(*(make_event(i, "ARRIVED", i, flight_id=i) for i in range(10)))
    assert (
        10
        <= job.output.state("departure_arrival_matches", joinSide="right").count()
        <= 30
    )


def test_same_flight_departures_on_different_days_have_distinct_join_keys(
    spark, tmp_path
):
    job = RestartingJob(spark, tmp_path, matches.start_departure_arrival_match)
    job.receive(*(make_event(day, "DEPARTED", 1440 * day) for day in range(40)))
    state_df = job.output.state(
        "departure_arrival_matches", joinSide="left", batchId="0"
    )
    assert state_df.select("key").distinct().count() == 40


def test_matches_pairs_once_across_time_buckets_with_duplicates_and_null_flight_ids(
    spark, tmp_path
):
    minutes = [
        boundary + offset
        for boundary in (-720, 0, 720, 1440)
        for offset in (-1 / 128, 0, 1)
    ]
    departures = list(enumerate(minutes))
    arrivals = list(enumerate(minutes, start=100))
    events = [
        make_event(event_id, "DEPARTED", minute) for event_id, minute in departures
    ]
    events += [make_event(event_id, "ARRIVED", minute) for event_id, minute in arrivals]
    events += [
        make_event(200, "DEPARTED", 0, flight_id=None),
        make_event(201, "ARRIVED", 5, flight_id=None),
    ]
    replay = Replay(make_events_df(spark, *events * 2), str(tmp_path))
    matches_df = matches.departure_arrival_matches(
        replay.in_order_of("received_at", matches.start_departure_arrival_match)
    )
    expected_pairs = [
        (dep_id, arr_id)
        for dep_id, start in departures
        for arr_id, end in arrivals
        if 0 <= end - start <= 720
    ]
    assert collect_sorted_rows(
        matches_df, "departure_event_id", "arrival_event_id"
    ) == [*expected_pairs, (200, None)]


@pytest.mark.parametrize(
    ("job", "statement", "read"),
    [
        (
            ["stream-congestion"],
            "stream_origin_congestion",
            congestion.origin_congestion,
        ),
        (
            ["stream-episodes", "--end-feed"],
            "stream_delay_episodes",
            episodes.delay_episodes,
        ),
        (
            ["stream-matches", "--end-feed"],
            "stream_departure_arrival_match",
            matches.departure_arrival_matches,
        ),
    ],
)
def test_processes_out_of_order_backlog_without_dropping_events(
    spark, awkward_dir, tmp_path, monkeypatch, job, statement, read
):
    monkeypatch.setattr(feeds, "_MAX_BATCH_BYTES", 1)
    read_table(spark, awkward_dir, "flight_events").repartition(4).write.parquet(
        f"{tmp_path}/landing"
    )
    cli.run(
        spark,
        cli.parse_arguments(
            [*job, "--landing", f"{tmp_path}/landing", "--output", f"{tmp_path}/out"]
        ),
    )
    expected = run_sql(load_sql("ontime.streaming", statement), awkward_dir)
    assert_same_rows(read(StreamOutput(spark, f"{tmp_path}/out")), expected)


def test_raises_when_watermark_drops_late_event(spark, tmp_path):
    job = RestartingJob(spark, tmp_path, congestion.start_origin_congestion)
    job.receive(make_event(1, "DEPARTED", 5000))
    with pytest.raises(LateMessagesError, match="left out 1 messages"):
        job.receive(make_event(2, "DEPARTED", 0))
    assert spark.streams.active == []


def test_alerts_once_per_flight_in_batch_of_first_delay(spark, tmp_path):
    baseline_df = alerts.avg_delay_by_origin(make_flights_df(spark, {"dep_delay": 8.0}))
    job = RestartingJob(
        spark, tmp_path, partial(alerts.start_delay_alerts, usual=baseline_df)
    )
    job.receive(
        make_event(1, "ESTIMATE", 0, delay_minutes=15.0),
        make_event(3, "ESTIMATE", 5),
        make_event(2, "ESTIMATE", 5),
    )
    first_alert = (1, 2, minutes_after_noon(5), "AAA", 20, 8, 12)
    assert collect_sorted_rows(alerts.delay_alerts(job.output)) == [first_alert]
    other_flight_event = make_event(5, "DEPARTED", 30, flight_id=2, origin=None)
    job.receive(
        make_event(2, "ESTIMATE", 5), make_event(4, "DEPARTED", 30), other_flight_event
    )
    assert collect_sorted_rows(alerts.delay_alerts(job.output)) == [
        first_alert,
        (2, 5, minutes_after_noon(30), None, 20, None, None),
    ]


def test_scores_each_scheduled_flight_once(spark, tmp_path):
    model = fit_logistic_baseline(
        make_flights_df(spark, {}, {}, {}, {"dep_delay": 30.0})
    )
    job = RestartingJob(
        spark, tmp_path, partial(scoring.start_schedule_scoring, model=model)
    )
    for ids in ([1, 1], [1, 2]):
        job.deliver(
            make_df(
                spark,
                ({"schedule_id": schedule_id, **DEFAULT_FLIGHT} for schedule_id in ids),
                FLIGHT_SCHEDULE,
            )
        )
    assert collect_sorted_rows(scoring.schedule_scores(job.output), "schedule_id") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        scoring.read_expected_delays(job.output), "flights", "expected_delayed"
    ) == [(2, pytest.approx(0.5))]


@pytest.mark.parametrize("limits", [None, "tight_limits"])
def test_deduplicates_ids_at_any_block_offset(spark, tmp_path, limits, request):
    if limits:
        request.getfixturevalue(limits)
    min_id, max_id = -(2**63), 2**63 - 1
    batches = [
        [0, 0, 63, -1, max_id],
        [],
        [64, 63, 62, -64, -65, min_id],
        [0, 1, 1, 62, 64, -1, min_id, max_id],
    ]
    seen_ids = SeenIds(StreamOutput(spark, str(tmp_path)), "id")
    previous_ids = set()
    for batch_id, ids in enumerate(batches):
        batch_df = make_df(spark, ({"id": value} for value in ids), "id bigint")
        for _attempt in range(2):
            assert collect_sorted_rows(seen_ids.admit(batch_df, batch_id)) == [
                (value,) for value in sorted(set(ids) - previous_ids)
            ]
        previous_ids.update(ids)


def test_replays_multi_file_table_in_place(spark, awkward_dir, tmp_path):
    flights_df = publish_table(
        read_flights(spark, awkward_dir).repartition(7), str(tmp_path), "flights"
    )
    replay = Replay(flights_df, f"{tmp_path}/replay")
    output = replay.file_by_file(
        f"{tmp_path}/flights", delay_reports.start_delay_reports
    )
    assert [folder.name for folder in (tmp_path / "replay").iterdir()] == ["output"]
    assert len(list(Path(output.location).glob("checkpoints/*/commits/[0-9]*"))) == 4
    expected = run_sql(
        load_sql("ontime.streaming", "stream_delay_reports"), awkward_dir
    )
    assert_same_rows(read_published_measures(spark, output.location), expected)


def test_live_job_resumes_from_replay_checkpoint(spark, tmp_path):
    history_df = make_events_df(
        spark, *(make_event(i, "DEPARTED", 50 * i) for i in range(6))
    )
    Replay(history_df, str(tmp_path), goes_live=True).in_order_of(
        "received_at", episodes.start_delay_episodes
    )
    job = RestartingJob(spark, tmp_path, episodes.start_delay_episodes)
    job.receive(make_event(5, "DEPARTED", 250), make_event(6, "DEPARTED", 300))
    job.end()
    assert collect_sorted_rows(
        episodes.delay_episodes(job.output), "first_time", "departures"
    ) == [(minutes_after_noon(0), 7)]


def test_query_failure_stops_other_queries_and_restores_session_config(spark, tmp_path):
    def fail_batch(_batch_df, _batch_id):
        raise OSError("disk full")

    make_events_df(spark, make_event(1, "DEPARTED", 0)).write.parquet(
        f"{tmp_path}/landing"
    )
    stream_df = parquet_feed(spark, f"{tmp_path}/landing", FLIGHT_EVENTS)
    output = StreamOutput(spark, f"{tmp_path}/output", interval="1 second")
    conf_before = spark.conf.getAll
    with pytest.raises(StreamingQueryException, match="disk full"):
        await_queries(
            [
                output.append("sound", stream_df),
                output.each_batch("failing", stream_df, "append", fail_batch),
            ]
        )
    assert spark.streams.active == [] and spark.conf.getAll == conf_before


def replay_with_many_partitions(
    spark: SparkSession, folder: Path, start: StartJob
) -> StreamOutput:
    """Replay one flight, asserting one state store per core and an unchanged shuffle partition setting."""
    history_df = make_events_df(spark, make_event(1, "DEPARTED", 0))
    num_cores = spark.sparkContext.defaultParallelism
    with settings(spark, {"spark.sql.shuffle.partitions": str(3 * num_cores)}):
        output = Replay(history_df, str(folder)).in_order_of("received_at", start)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(3 * num_cores)
    assert len(list(folder.glob("output/checkpoints/*/state/0/[0-9]*"))) == num_cores
    return output


def test_replayed_matches_keep_one_state_store_per_core(spark, tmp_path):
    output = replay_with_many_partitions(
        spark, tmp_path, matches.start_departure_arrival_match
    )
    assert collect_sorted_rows(matches.departure_arrival_matches(output)) == [
        (1, 1, None, None, None)
    ]


def test_replayed_episodes_keep_one_state_store_per_core(spark, tmp_path):
    output = replay_with_many_partitions(spark, tmp_path, episodes.start_delay_episodes)
    assert collect_sorted_rows(episodes.delay_episodes(output)) == [
        ("AAA", minutes_after_noon(0), minutes_after_noon(0), 1, 20, 20)
    ]


def test_replayed_congestion_keeps_one_state_store_per_core(spark, tmp_path):
    output = replay_with_many_partitions(
        spark, tmp_path, congestion.start_origin_congestion
    )
    assert collect_sorted_rows(congestion.origin_congestion(output)) == [
        ("AAA", minutes_after_noon(start), 1, 1, 20) for start in (-120, -60, 0)
    ]


def test_congestion_read_respects_broadcast_limit_with_many_updated_windows(
    spark, tmp_path
):
    history_df = make_events_df(
        spark, *(make_event(hour, "DEPARTED", 60 * hour) for hour in range(900))
    )
    output = Replay(history_df, str(tmp_path)).in_order_of(
        "received_at", congestion.start_origin_congestion
    )
    with settings(spark, {MAX_BROADCAST_BYTES: "6400"}):
        windows_df = congestion.origin_congestion(output)
        assert 0 < largest_broadcast_rows(windows_df) <= 100
    expected = [
        (minutes_after_noon(60 * hour), min(3, hour + 3, 900 - hour))
        for hour in range(-2, 900)
    ]
    assert collect_sorted_rows(windows_df, "window_start", "departures") == expected
