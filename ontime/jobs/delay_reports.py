"""Batch job that builds and publishes the four delay reports from raw CSV files."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.concurrency import map_concurrently
from ontime.operators.materialize import checkpoint
from ontime.plans import reports
from ontime.plans.cleaning import clean_flights
from ontime.schema import CARRIER, CAUSES
from ontime.sources.csv_folder import read_csv_folder, write_csv_folder
from ontime.sources.records import Layout, read_records

_log = logging.getLogger(__name__)

_PREVIEW_ROWS = 30


@dataclass(frozen=True)
class Report:
    """A report definition: its folder name, the function that builds it from aggregated totals, and its CSV schema.

    The first column is the grouping key, and ``measure`` names the column to chart.
    """

    name: str
    finish: Callable[[DataFrame], DataFrame]
    columns: dict[str, str]
    measure: str

    @property
    def group(self) -> str:
        """The name of the report's grouping column."""
        return next(iter(self.columns))

    def read(self, spark: SparkSession, results_dir: str) -> DataFrame:
        """Read the report from ``results_dir``, adding its ``report`` name and grouping key as a string ``label``."""
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )
        report_df = read_csv_folder(spark, f"{results_dir}/{self.name}", schema)
        return report_df.select(
            F.lit(self.name).alias("report"),
            F.col(self.group).cast("string").alias("label"),
            "*",
        )


# Folder and column names of the published reports; dashboards and chart scripts depend on them.
TOP_CARRIERS = Report(
    "top_carriers",
    reports.finish_top_carriers,
    {
        CARRIER: "string",
        "AVG_DEP_DELAY_MIN": "double",
        "TOTAL_DELAYED_FLIGHTS": "bigint",
    },
    measure="AVG_DEP_DELAY_MIN",
)
HOURLY_DELAYS = Report(
    "hourly_delays",
    reports.finish_hourly_delays,
    {"DEP_HOUR": "int", "DELAY_COUNT": "bigint"},
    measure="DELAY_COUNT",
)
DISTANCE_RATE = Report(
    "distance_rate",
    reports.finish_distance_rate,
    {
        "DISTANCE_GROUP": "string",
        "TOTAL_DELAYED": "bigint",
        "TOTAL_FLIGHTS": "bigint",
        "DELAY_RATE": "double",
    },
    measure="DELAY_RATE",
)
CAUSE_BREAKDOWN = Report(
    "delay_cause_breakdown",
    reports.finish_cause_breakdown,
    {"PRIMARY_DELAY_CAUSE": "string", "TOTAL_DELAY_MINUTES": "double"},
    measure="TOTAL_DELAY_MINUTES",
)
REPORTS = (TOP_CARRIERS, HOURLY_DELAYS, DISTANCE_RATE, CAUSE_BREAKDOWN)
REPORT_DIMENSIONS = tuple(report.group.lower() for report in REPORTS)

# The flight ID plus every column required by the four reports.
REPORT_INPUT_COLUMNS = (
    "flight_id",
    CARRIER,
    "crs_dep_time",
    "distance",
    "dep_delay",
    *CAUSES,
)


def run_delay_reports(
    spark: SparkSession, source: str, results_dir: str, layout: Layout = Layout.STANDARD
) -> None:
    """Read the flight records at ``source`` once, clean them and publish the four reports under ``results_dir``."""
    raw_df = read_records(spark, source, layout)
    cleaned_df = clean_flights(raw_df)
    _log.info("Raw schema:\n%s", raw_df.schema.treeString())
    _log.info("Cleaned schema:\n%s", cleaned_df.schema.treeString())

    totals = checkpoint(aggregate_report_totals(cleaned_df))
    _log.info(
        "Read %d records from %s",
        totals.select(F.zeroifnull(F.sum("flights"))).first()[0],
        source,
    )
    publish_reports(totals, results_dir)

    if _log.isEnabledFor(logging.INFO):
        for report in REPORTS:
            preview = report.finish(totals).limit(_PREVIEW_ROWS).toPandas()
            _log.info(
                "Published %s/%s:\n%s",
                results_dir,
                report.name,
                preview.to_string(index=False),
            )


def aggregate_report_totals(flights: DataFrame) -> DataFrame:
    """Aggregate a batch or stream of flights into the totals shared by all four reports."""
    return reports.aggregate_delay_totals(flights, *REPORT_DIMENSIONS)


def publish_reports(totals: DataFrame, results_dir: str) -> None:
    """Overwrite the reports under ``results_dir`` using materialized :func:`aggregate_report_totals` output."""

    def publish(report: Report) -> None:
        write_csv_folder(
            report.finish(totals).toDF(*report.columns), f"{results_dir}/{report.name}"
        )

    map_concurrently(totals.sparkSession, publish, REPORTS)


def read_published_metrics(spark: SparkSession, results_dir: str) -> DataFrame:
    """Read all reports as ``report``, ``label``, ``flights``, ``delayed`` and ``value``; missing metrics are null."""
    return _union_published_reports(spark, results_dir).select(
        "report",
        "label",
        F.coalesce("TOTAL_DELAYED_FLIGHTS", "TOTAL_FLIGHTS").alias("flights"),
        F.coalesce("DELAY_COUNT", "TOTAL_DELAYED").alias("delayed"),
        F.coalesce("AVG_DEP_DELAY_MIN", "DELAY_RATE", "TOTAL_DELAY_MINUTES").alias(
            "value"
        ),
    )


def read_published_measures(spark: SparkSession, results_dir: str) -> DataFrame:
    """Read all reports as ``report``, ``label`` and the ``value`` of each report's measure."""
    value = F.coalesce(*(report.measure for report in REPORTS))
    return _union_published_reports(spark, results_dir).select(
        "report", "label", value.alias("value")
    )


def _union_published_reports(spark: SparkSession, results_dir: str) -> DataFrame:
    report_dfs = (report.read(spark, results_dir) for report in REPORTS)
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        report_dfs,
    )
