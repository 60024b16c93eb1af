"""Publish tables for downstream jobs and tools."""

from pyspark.sql import DataFrame

from ontime.plans.cleaning import clean_flights
from ontime.plans.routes import ROUTE, route_report
from ontime.schema import CARRIER
from ontime.settings import shuffle_partitions
from ontime.sources.csv_folder import read_csv_folder, write_csv_folder
from ontime.sources.tables import publish_table

_MIN_EXPORT_FILES = 4


def publish_clean_flights(flights: DataFrame, output: str) -> DataFrame:
    """Overwrite ``<output>/clean_flights`` with the cleaned flights and return the stored table."""
    return publish_table(clean_flights(flights), output, "clean_flights")


def export_route_report(flights: DataFrame, output: str) -> DataFrame:
    """Overwrite the CSV folder ``<output>/route_report`` and return the report read back from it.

    The output is range-partitioned and sorted by route, with at least one file per shuffle partition.
    """
    location = f"{output}/route_report"
    report_df = route_report(flights)
    sort_columns = [*ROUTE, CARRIER, "month_start"]
    num_partitions = max(_MIN_EXPORT_FILES, shuffle_partitions(flights.sparkSession))
    write_csv_folder(
        report_df.repartitionByRange(
            num_partitions, *sort_columns
        ).sortWithinPartitions(*sort_columns),
        location,
    )
    return read_csv_folder(flights.sparkSession, location, report_df.schema)
