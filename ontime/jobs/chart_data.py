"""Convert the published reports into chart data points in plot order."""

import logging
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ontime.concurrency import map_concurrently
from ontime.errors import ReportFolderError
from ontime.functions.measures import percentage
from ontime.jobs.delay_reports import CAUSE_BREAKDOWN, HOURLY_DELAYS, REPORTS, Report
from ontime.operators.materialize import checkpoint

_log = logging.getLogger(__name__)


def build_chart_data(
    spark: SparkSession, reports_dir: str, skip_broken: bool = False
) -> DataFrame:
    """Build the data points for the four charts from the reports under ``reports_dir``, without modifying them.

    Hours are ranked ascending and everything else by descending value. Causes also get a ``percentage``
    for the pie chart. Missing, empty or unreadable directories raise a single error that lists them
    all. With ``skip_broken`` they are logged instead, provided at least one report loads.
    """

    def load_chart(report: Report) -> DataFrame | ReportFolderError:
        try:
            return checkpoint(_to_chart_points(report, report.read(spark, reports_dir)))
        except ReportFolderError as error:
            return error
        except (PySparkException, Py4JJavaError) as error:
            return ReportFolderError(
                f"Report folder {reports_dir}/{report.name} cannot be read: {error}"
            )

    results = map_concurrently(spark, load_chart, REPORTS)
    charts = [result for result in results if isinstance(result, DataFrame)]
    error_messages = [
        str(error) for error in results if isinstance(error, ReportFolderError)
    ]
    if error_messages and not (skip_broken and charts):
        raise ReportFolderError("\n".join(error_messages))
    for message in error_messages:
        _log.error("Skipping a chart. %s", message)

    chart_window = Window.partitionBy("chart")
    position = F.row_number().over(chart_window.orderBy("rank", "label"))
    cause_pct = F.when(
        F.col("chart") == CAUSE_BREAKDOWN.name,
        percentage("value", F.sum("value").over(chart_window)),
    )
    points = reduce(DataFrame.union, charts)
    return points.select(
        "chart",
        position.alias("position"),
        "label",
        "value",
        cause_pct.alias("percentage"),
    )


def _to_chart_points(report: Report, df: DataFrame) -> DataFrame:
    value = F.col(report.measure).cast("double")
    sort_key = F.col(report.group).cast("double") if report is HOURLY_DELAYS else -value
    return df.select(
        F.col("report").alias("chart"),
        "label",
        value.alias("value"),
        sort_key.alias("rank"),
    )
