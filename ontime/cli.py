"""Command-line interface for running jobs with ``spark-submit`` or ``python -m ontime``."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ontime.catalog import get_all_queries
from ontime.errors import OntimeError
from ontime.jobs.backfill import MonthlyRanking
from ontime.jobs.chart_data import build_chart_data
from ontime.jobs.corrections import FlightTable
from ontime.jobs.delay_reports import run_delay_reports
from ontime.jobs.exports import export_route_report, publish_clean_flights
from ontime.jobs.mixed_load import run_mixed_load
from ontime.jobs.origin_figures import OriginMetrics
from ontime.jobs.portable_models import export_model, run_portable_models
from ontime.jobs.repair import run_flight_repair
from ontime.jobs.restatement import restate_reports
from ontime.jobs.scoring import run_scoring
from ontime.jobs.training import run_smoke_training, run_training
from ontime.jobs.year_over_year import run_year_over_year
from ontime.ml.examples import HourSource
from ontime.ml.models import DelayModel
from ontime.plans.deliveries import csv_load_audit, csv_schema_inference
from ontime.plans.sampling import DEFAULT_SAMPLE_SIZE
from ontime.schema import FLIGHT_CORRECTIONS, FLIGHT_SCHEDULE, FLIGHTS
from ontime.session import build_session
from ontime.sources.flight_csv import read_lines, read_numbered_lines
from ontime.sources.headers import read_headers, with_layouts
from ontime.sources.records import Layout, detect_layout
from ontime.sources.tables import publish_table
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
from ontime.streaming.corrections import start_correction_merge
from ontime.streaming.feeds import csv_feed, end_feed, message_feed, parquet_feed
from ontime.streaming.output import StreamOutput, await_queries

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_MAX_DISPLAY_ROWS = 100

_ARGUMENTS = {
    "name": {
        "choices": sorted(get_all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "--data": {"required": True, "help": "folder of Parquet tables"},
    "--csv": {"required": True, "help": "flight CSV file, or folder of them"},
    "--input": {
        "required": True,
        "help": "flight records, as CSV files or a Parquet table",
    },
    "--layout": {
        "type": Layout,
        "help": "standard, header, inferred, mixed, lines or typed; by default detected",
    },
    "--flights": {"required": True, "help": "Parquet table of flights"},
    "--corrections": {"required": True, "help": "Parquet table of corrections"},
    "--airports": {"required": True, "help": "Parquet table of airport codes"},
    "--carriers": {"required": True, "help": "Parquet table of carrier codes"},
    "--before": {
        "required": True,
        "help": "the earlier flight records, as CSV files or a Parquet table",
    },
    "--schedule": {"required": True, "help": "Parquet table of planned flights"},
    "--landing": {"required": True, "help": "folder in which new files land"},
    "--model": {"required": True, "help": "folder of a saved model"},
    "--reports": {"required": True, "help": "folder that holds the published reports"},
    "--output": {"required": True, "help": "folder below which results are published"},
    "--hour-from": {
        "type": HourSource,
        "default": HourSource.DATE,
        "help": "fl_date (default) or crs_dep_time",
    },
    "--strict-holdout": {
        "action": "store_true",
        "help": "fit the features on the training side only",
    },
    "--limit": {
        "type": int,
        "default": DEFAULT_SAMPLE_SIZE,
        "help": "number of records to take",
    },
    "--skip-broken": {
        "action": "store_true",
        "help": "log broken report folders and go on with the others",
    },
    "--compact": {
        "action": "store_true",
        "help": "then rewrite the table, which makes reading it faster",
    },
    "--months": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "replace the months of these days (yyyy-mm-dd)",
    },
    "--end-feed": {
        "action": "store_true",
        "help": "no more messages will land: store all that is still open",
    },
    "--interval": {
        "help": 'keep running at this interval, such as "1 minute", instead of stopping once caught up'
    },
}

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a single job in its own Spark session."""
    options = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ontime").setLevel(logging.INFO)
    try:
        with build_session(f"ontime {options.job}") as spark:
            run(spark, options)
    except OntimeError as error:
        raise SystemExit(f"ontime {options.job}: {error}") from error


def parse_arguments(argv: Sequence[str] | None) -> Namespace:
    """Parse the job name and its options from the command line."""
    parser = argparse.ArgumentParser(
        prog="ontime", description="Airline punctuality jobs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (command, arguments) in _COMMANDS.items():
        job_parser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        for argument in arguments:
            job_parser.add_argument(argument, **_ARGUMENTS[argument])
    return parser.parse_args(argv)


def run(spark: SparkSession, options: Namespace) -> None:
    """Run the selected job and show its result, if any."""
    command, _ = _COMMANDS[options.job]
    result = command(spark, options)
    if result is not None:
        result.show(_MAX_DISPLAY_ROWS, truncate=False)


def _register_job(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = (command, arguments)
        return command

    return register


def _register_stream_job(name: str, *arguments: str) -> Callable[[Command], Command]:
    return _register_job(name, "--landing", *arguments, "--output", "--interval")


@_register_job("reports", "--input", "--layout", "--output")
def _reports(spark: SparkSession, options: Namespace) -> None:
    """Publish the four delay reports."""
    run_delay_reports(
        spark, options.input, options.output, _resolve_layout(spark, options)
    )


@_register_job("chart-data", "--reports", "--skip-broken")
def _chart_data(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the published reports as chart points."""
    return build_chart_data(spark, options.reports, options.skip_broken)


@_register_job(
    "train", "--input", "--layout", "--output", "--hour-from", "--strict-holdout"
)
def _train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train, evaluate and save the logistic regression baseline and the tuned random forest."""
    layout = _resolve_layout(spark, options)
    return run_training(
        spark,
        options.input,
        options.output,
        layout,
        options.hour_from,
        options.strict_holdout,
    )


@_register_job("smoke-train", "--input", "--layout", "--limit")
def _smoke_train(spark: SparkSession, options: Namespace) -> DataFrame:
    """Smoke-test the training pipeline on the first records without saving anything."""
    return run_smoke_training(
        spark, options.input, options.limit, _resolve_layout(spark, options)
    )


@_register_job("score", "--model", "--schedule", "--output")
def _score(spark: SparkSession, options: Namespace) -> None:
    """Score scheduled flights with a saved model."""
    run_scoring(spark, options.model, options.schedule, options.output)


@_register_job("train-portable", "--flights", "--output")
def _train_portable(spark: SparkSession, options: Namespace) -> None:
    """Train both models on all usable flights and save them as standard Spark ML models."""
    run_portable_models(spark, options.flights, options.output)


@_register_job("export-model", "--model", "--output")
def _export_model(spark: SparkSession, options: Namespace) -> None:
    """Export a trained model as a standard Spark ML PipelineModel."""
    export_model(
        DelayModel.load(spark, options.model), f"{options.output}/portable_model"
    )


@_register_job("load", "--csv", "--output")
def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load CSV files into a typed table using each file's header, and quarantine malformed records."""
    return run_mixed_load(spark, options.csv, options.output, allow_headerless=True)


@_register_job("audit", "--csv", "--output")
def _audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Reconcile the line counts and infer the column types of each CSV file."""
    headers = read_headers(spark, read_lines(spark, options.csv).inputFiles())
    lines = with_layouts(read_numbered_lines(spark, options.csv), headers)
    publish_table(csv_schema_inference(lines), options.output, "csv_schema_inference")
    return publish_table(csv_load_audit(lines), options.output, "csv_load_audit")


@_register_job("clean", "--flights", "--output")
def _clean(spark: SparkSession, options: Namespace) -> None:
    """Publish the cleaned flight table."""
    publish_clean_flights(spark.read.parquet(options.flights), options.output)


@_register_job("repair", "--flights", "--airports", "--carriers", "--output")
def _repair(spark: SparkSession, options: Namespace) -> None:
    """Publish the flights with repaired codes, airports and distances, along with a change log."""
    tables = (
        spark.read.parquet(path)
        for path in (options.flights, options.airports, options.carriers)
    )
    run_flight_repair(*tables, options.output)


@_register_job("year-over-year", "--before", "--input", "--output")
def _year_over_year(spark: SparkSession, options: Namespace) -> DataFrame:
    """Compare each carrier's delay rate against an earlier period."""
    return run_year_over_year(spark, options.before, options.input, options.output)


@_register_job("export-routes", "--flights", "--output")
def _export_routes(spark: SparkSession, options: Namespace) -> None:
    """Export the route report as a directory of CSV files."""
    export_route_report(spark.read.parquet(options.flights), options.output)


@_register_job(
    "merge-corrections", "--flights", "--corrections", "--output", "--compact"
)
def _merge_corrections(spark: SparkSession, options: Namespace) -> None:
    """Merge a batch of corrections into the stored flight table, creating it on the first run."""
    table = FlightTable(spark, options.output)
    table.create_if_absent(spark.read.parquet(options.flights))
    table.merge(spark.read.parquet(options.corrections))
    if options.compact:
        table.compact()


@_register_job("refresh-origins", "--flights", "--corrections", "--output")
def _refresh_origins(spark: SparkSession, options: Namespace) -> None:
    """Update the stored airport metrics from a batch of corrections, creating them on the first run."""
    metrics = OriginMetrics(spark, options.output)
    metrics.create_if_absent(spark.read.parquet(options.flights))
    metrics.refresh(spark.read.parquet(options.corrections))


@_register_job("restate-reports", "--flights", "--corrections", "--output")
def _restate_reports(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish the four delay reports with all corrections applied, and show how their metrics changed."""
    return restate_reports(
        spark.read.parquet(options.flights),
        spark.read.parquet(options.corrections),
        options.output,
    )


@_register_job("backfill", "--flights", "--output", "--months")
def _backfill(spark: SparkSession, options: Namespace) -> None:
    """Backfill missing monthly carrier rankings, or overwrite the given months."""
    ranking = MonthlyRanking(spark, options.output)
    flights = spark.read.parquet(options.flights)
    if options.months:
        ranking.rerun(flights, options.months)
    else:
        ranking.backfill(flights)


@_register_job("query", "name", "--data", "--output")
def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query on a data directory and publish its result as a Parquet table of the same name."""
    return publish_table(
        get_all_queries()[options.name](spark, options.data),
        options.output,
        options.name,
    )


@_register_stream_job("stream-load")
def _stream_load(spark: SparkSession, options: Namespace) -> None:
    """Load CSV files as they arrive, using each file's header."""
    await_queries(
        csv_load.start_csv_load(
            csv_feed(spark, options.landing), _output(spark, options), by_header=True
        )
    )


@_register_stream_job("stream-reports")
def _stream_reports(spark: SparkSession, options: Namespace) -> None:
    """Update the four delay reports as flight records arrive."""
    await_queries(
        delay_reports.start_delay_reports(
            parquet_feed(spark, options.landing, FLIGHTS), _output(spark, options)
        )
    )


@_register_stream_job("stream-corrections", "--flights")
def _stream_corrections(spark: SparkSession, options: Namespace) -> None:
    """Merge corrections into the stored flight table as they arrive, creating it on the first run."""
    corrections = parquet_feed(spark, options.landing, FLIGHT_CORRECTIONS)
    await_queries(
        start_correction_merge(
            corrections, _output(spark, options), spark.read.parquet(options.flights)
        )
    )


@_register_stream_job("stream-status")
def _stream_status(spark: SparkSession, options: Namespace) -> None:
    """Update each flight's status as movement events arrive."""
    await_queries(
        status.start_flight_status(
            _read_event_stream(spark, options), _output(spark, options)
        )
    )


@_register_stream_job("stream-congestion")
def _stream_congestion(spark: SparkSession, options: Namespace) -> None:
    """Track each airport's congestion over three-hour windows."""
    await_queries(
        congestion.start_origin_congestion(
            _read_event_stream(spark, options), _output(spark, options)
        )
    )


@_register_stream_job("stream-matches", "--end-feed")
def _stream_matches(spark: SparkSession, options: Namespace) -> None:
    """Match departure events to their arrival events."""
    await_queries(
        matches.start_departure_arrival_match(
            _read_event_stream(spark, options), _output(spark, options)
        )
    )


@_register_stream_job("stream-episodes", "--end-feed")
def _stream_episodes(spark: SparkSession, options: Namespace) -> None:
    """Detect episodes of delayed departures at each airport."""
    await_queries(
        episodes.start_delay_episodes(
            _read_event_stream(spark, options), _output(spark, options)
        )
    )


@_register_stream_job("stream-alerts", "--flights")
def _stream_alerts(spark: SparkSession, options: Namespace) -> None:
    """Emit one alert for each flight with an estimated or actual delay."""
    avg_delays = alerts.avg_delay_by_origin(spark.read.parquet(options.flights))
    await_queries(
        alerts.start_delay_alerts(
            _read_event_stream(spark, options), _output(spark, options), avg_delays
        )
    )


@_register_stream_job("stream-score", "--model")
def _stream_score(spark: SparkSession, options: Namespace) -> None:
    """Score a stream of scheduled flights with a saved model."""
    schedule = parquet_feed(spark, options.landing, FLIGHT_SCHEDULE)
    model = DelayModel.load(spark, options.model)
    await_queries(
        scoring.start_schedule_scoring(schedule, _output(spark, options), model)
    )


def _resolve_layout(spark: SparkSession, options: Namespace) -> Layout:
    return options.layout or detect_layout(spark, options.input)


def _read_event_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    if getattr(options, "end_feed", False):
        end_feed(spark, options.landing)
    return message_feed(spark, options.landing)


def _output(spark: SparkSession, options: Namespace) -> StreamOutput:
    return StreamOutput(spark, options.output, options.interval)
