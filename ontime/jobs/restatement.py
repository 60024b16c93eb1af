"""Republish the four delay reports with corrections applied and show which values changed."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.jobs.delay_reports import (
    REPORT_INPUT_COLUMNS,
    REPORTS,
    publish_reports,
    read_published_measures,
    aggregate_report_totals,
)
from ontime.operators.joins import join_distinct
from ontime.operators.materialize import checkpoint, materialize
from ontime.operators.selection import deduplicate_by_key
from ontime.plans.reports import merge_delay_totals, subtract_delay_totals
from ontime.plans.revisions import PRECEDENCE, get_latest_corrections


def restate_reports(
    flights: DataFrame, corrections: DataFrame, results_dir: str
) -> DataFrame:
    """Publish reports for the corrected flights under ``results_dir``, counting each flight once.

    Instead of building a corrected table, subtracts superseded records from the totals and adds their replacements.
    Returns the original value, the restated value and the ``change`` for each ``report`` and ``label``.
    A value is null if the label is missing from that version of the report.
    """
    flights = flights.select(*REPORT_INPUT_COLUMNS)
    latest_corrections = materialize(
        get_latest_corrections(
            corrections.select(*REPORT_INPUT_COLUMNS, *PRECEDENCE, "is_deleted")
        )
    )
    superseded_df = join_distinct(
        flights, latest_corrections.select("flight_id"), "flight_id"
    )
    replacements_df = latest_corrections.frame.where(~F.col("is_deleted"))

    original_totals = checkpoint(
        aggregate_report_totals(deduplicate_by_key(flights, "flight_id"))
    )
    unaffected_totals = subtract_delay_totals(
        original_totals, aggregate_report_totals(superseded_df)
    )
    publish_reports(
        checkpoint(
            merge_delay_totals(
                unaffected_totals, aggregate_report_totals(replacements_df)
            )
        ),
        results_dir,
    )

    restated_df = read_published_measures(
        flights.sparkSession, results_dir
    ).withColumnRenamed("value", "restated_value")
    return (
        _original_measures(original_totals)
        .unionByName(restated_df, allowMissingColumns=True)
        .groupBy("report", "label")
        .agg(
            *(
                F.max(column).alias(column)
                for column in ("first_value", "restated_value")
            )
        )
        .withColumn("change", F.col("restated_value") - F.col("first_value"))
    )


def _original_measures(totals: DataFrame) -> DataFrame:
    measure_dfs = (
        report.finish(totals).select(
            F.lit(report.name).alias("report"),
            F.col(report.group).cast("string").alias("label"),
            F.col(report.measure).cast("double").alias("first_value"),
        )
        for report in REPORTS
    )
    return reduce(DataFrame.union, measure_dfs)
