"""Replay a data directory's historical data through each streaming job and return the final result."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ontime.jobs.delay_reports import REPORT_INPUT_COLUMNS, read_published_measures
from ontime.ml.models import DelayModel, fit_logistic_baseline
from ontime.sources.tables import read_flights, read_table, table_location
from ontime.sources.workspace import new_scratch_path
from ontime.streaming import (
    alerts,
    congestion,
    csv_load,
    delay_reports,
    episodes,
    matches,
    scoring,
    status,
)
from ontime.streaming.corrections import read_current_flights, start_correction_merge
from ontime.streaming.output import StreamOutput
from ontime.streaming.replay import Replay, StartJob


def stream_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all CSV files into the typed table and return its daily flight summary."""
    lines_df = read_table(spark, data_dir, "flight_csv_lines")
    return csv_load.read_daily_load_summary(
        _create_replay(lines_df).as_csv_files(csv_load.start_csv_load)
    )


def stream_delay_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all flights and return the four published delay reports."""
    flights_df = read_flights(spark, data_dir).select(*REPORT_INPUT_COLUMNS)
    output = _create_replay(flights_df).file_by_file(
        table_location(data_dir, "flights"), delay_reports.start_delay_reports
    )
    return read_published_measures(spark, output.location)


def stream_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all corrections in arbitrary order and return the merged flight table."""
    start = partial(start_correction_merge, flights=read_flights(spark, data_dir))
    replay = _create_replay(read_table(spark, data_dir, "flight_corrections"))
    return read_current_flights(
        replay.file_by_file(table_location(data_dir, "flight_corrections"), start)
    )


def stream_flight_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest status and delays for each flight."""
    return status.flight_status(
        _replay_events(spark, data_dir, status.start_flight_status)
    )


def stream_origin_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return departures and delays per airport over three-hour sliding windows."""
    return congestion.origin_congestion(
        _replay_events(spark, data_dir, congestion.start_origin_congestion)
    )


def stream_departure_arrival_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join departure messages to their arrivals, with nulls for unmatched departures."""
    return matches.departure_arrival_matches(
        _replay_events(spark, data_dir, matches.start_departure_arrival_match)
    )


def stream_delay_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the episodes of delayed departures at each airport."""
    return episodes.delay_episodes(
        _replay_events(spark, data_dir, episodes.start_delay_episodes)
    )


def stream_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each flight with an estimated or actual delay."""
    start = partial(
        alerts.start_delay_alerts,
        usual=alerts.avg_delay_by_origin(read_flights(spark, data_dir)),
    )
    return alerts.delay_alerts(_replay_events(spark, data_dir, start))


def stream_schedule_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected delays per airport and day, as predicted by the saved logistic regression model."""
    model_path = new_scratch_path(spark, "model")
    fit_logistic_baseline(read_flights(spark, data_dir)).save(model_path)
    start = partial(
        scoring.start_schedule_scoring, model=DelayModel.load(spark, model_path)
    )
    replay = _create_replay(read_table(spark, data_dir, "flight_schedule"))
    return scoring.read_expected_delays(
        replay.file_by_file(table_location(data_dir, "flight_schedule"), start)
    )


def _create_replay(history_df: DataFrame) -> Replay:
    return Replay(history_df, new_scratch_path(history_df.sparkSession, "replay"))


def _replay_events(spark: SparkSession, data_dir: str, start: StartJob) -> StreamOutput:
    return _create_replay(read_table(spark, data_dir, "flight_events")).in_order_of(
        "received_at", start
    )
