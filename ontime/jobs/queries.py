"""Entry points that run each batch job end to end on a data directory.

Each job writes to a new folder under ``spark.checkpoint.dir`` and returns the stored result.
"""

from pyspark.sql import DataFrame, SparkSession

from ontime.jobs.backfill import MonthlyRanking
from ontime.jobs.chart_data import build_chart_data
from ontime.jobs.corrections import FlightTable, split_correction_batches
from ontime.jobs.csv_load import accepted_records, run_csv_load
from ontime.jobs.delay_reports import (
    publish_reports,
    read_published_metrics,
    aggregate_report_totals,
    run_delay_reports,
)
from ontime.jobs.exports import export_route_report, publish_clean_flights
from ontime.jobs.origin_figures import OriginMetrics
from ontime.jobs.portable_models import run_portable_models
from ontime.jobs.repair import run_flight_repair
from ontime.jobs.restatement import restate_reports
from ontime.jobs.scoring import run_scoring
from ontime.jobs.training import run_smoke_training, run_training
from ontime.jobs.year_over_year import run_year_over_year
from ontime.ml.models import DelayModel, fit_logistic_baseline
from ontime.ml.tuning import fit_tuned_forest
from ontime.operators.materialize import checkpoint
from ontime.plans.repairs import REPAIRED_COLUMNS
from ontime.sources.flight_csv import write_lines
from ontime.sources.records import Layout
from ontime.sources.tables import read_flights, read_table, table_location
from ontime.sources.workspace import new_scratch_path

_CORRECTION_BATCHES = 3


def delay_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four reports from the source CSV files and return their metrics."""
    results_dir = new_scratch_path(spark, "reports")
    run_delay_reports(spark, _restore_csv_files(spark, data_dir), results_dir)
    return read_published_metrics(spark, results_dir)


def chart_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four reports from the flight history and build chart data from the published output."""
    results_dir = new_scratch_path(spark, "reports")
    publish_reports(
        checkpoint(aggregate_report_totals(read_flights(spark, data_dir))), results_dir
    )
    return build_chart_data(spark, results_dir)


def delay_model_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models on the source CSV files, save them and return their test metrics."""
    return run_training(
        spark, _restore_csv_files(spark, data_dir), new_scratch_path(spark, "models")
    )


def smoke_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train two small models on the first 200,000 source records and return their accuracy."""
    return run_smoke_training(
        spark, table_location(data_dir, "flight_csv_lines"), layout=Layout.LINES
    )


def schedule_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each scheduled flight's delay probability with the saved logistic regression model."""
    return _save_and_score(
        spark, data_dir, fit_logistic_baseline(read_flights(spark, data_dir))
    )


def schedule_forest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each scheduled flight's delay probability with the saved, cross-validated random forest."""
    return _save_and_score(
        spark, data_dir, fit_tuned_forest(read_flights(spark, data_dir))
    )


def portable_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both models as standard Spark ML pipelines, reload them and score every flight."""
    return run_portable_models(
        spark, table_location(data_dir, "flights"), new_scratch_path(spark, "models")
    )


def flight_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's repaired carrier, airports and distance, with the number of changed values."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("flights", "airports", "carriers")
    )
    return run_flight_repair(*tables, new_scratch_path(spark, "repair")).select(
        "flight_id", *REPAIRED_COLUMNS, "repairs"
    )


def year_over_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's delay rate with its rate in the previous year's source files."""
    before_path, after_path = (
        table_location(data_dir, name) for name in ("flight_csv_lines", "flights")
    )
    return run_year_over_year(
        spark, before_path, after_path, new_scratch_path(spark, "comparison")
    )


def flights_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source CSV lines into the typed table and return the accepted records."""
    output = new_scratch_path(spark, "load")
    run_csv_load(read_table(spark, data_dir, "flight_csv_lines"), output)
    return accepted_records(spark, output)


def clean_flights_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the table of cleaned flights."""
    return publish_clean_flights(
        read_flights(spark, data_dir), new_scratch_path(spark, "clean")
    )


def route_report_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the route report to CSV and read it back."""
    return export_route_report(
        read_flights(spark, data_dir), new_scratch_path(spark, "export")
    )


def flight_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all corrections into the stored flight table in batches and return the result."""
    table = FlightTable(spark, new_scratch_path(spark, "merge"))
    table.create_if_absent(read_flights(spark, data_dir))
    for batch in split_correction_batches(
        read_table(spark, data_dir, "flight_corrections"), _CORRECTION_BATCHES
    ):
        table.merge(batch)
    return table.read()


def origin_avg_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origin's stored metrics before and after applying all corrections in batches."""
    metrics = OriginMetrics(spark, new_scratch_path(spark, "refresh"))
    metrics.create_if_absent(read_flights(spark, data_dir))
    for batch in split_correction_batches(
        read_table(spark, data_dir, "flight_corrections"), _CORRECTION_BATCHES
    ):
        metrics.refresh(batch)
    return metrics.before_and_after()


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the four reports with all corrections applied and return the original and restated values."""
    corrections = read_table(spark, data_dir, "flight_corrections")
    return restate_reports(
        read_flights(spark, data_dir), corrections, new_scratch_path(spark, "reports")
    )


def monthly_top_carriers_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the monthly ranking of the most delayed carriers."""
    ranking = MonthlyRanking(spark, new_scratch_path(spark, "backfill"))
    ranking.backfill(read_flights(spark, data_dir))
    return ranking.read()


def _restore_csv_files(spark: SparkSession, data_dir: str) -> str:
    location = new_scratch_path(spark, "deliveries")
    write_lines(read_table(spark, data_dir, "flight_csv_lines"), location)
    return location


def _save_and_score(spark: SparkSession, data_dir: str, model: DelayModel) -> DataFrame:
    output = new_scratch_path(spark, "scoring")
    model.save(f"{output}/model")
    return run_scoring(
        spark, f"{output}/model", table_location(data_dir, "flight_schedule"), output
    )
