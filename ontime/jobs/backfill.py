"""Backfill the monthly ranking of the most delayed carriers. Runs are resumable and months can be overwritten."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.functions.clock import date_literal
from ontime.functions.schedule import month_start
from ontime.operators.materialize import checkpoint
from ontime.plans.reports import monthly_top_carriers
from ontime.sources.folders import Folder
from ontime.sources.replacing import (
    DATA_FILE_PATTERN,
    replacing_writer,
    validate_folder_contents,
)

_MONTH_COLUMN = "month_start"
_SCHEMA = "month_start date, position int, op_unique_carrier string, avg_dep_delay_min double, total_delayed_flights bigint"


class MonthlyRanking:
    """The ``<location>/monthly_top_carriers`` table, partitioned by month.

    A partition is complete once it contains a marker file. The marker is written after the rows are
    committed and removed when they are overwritten, so it stays accurate if a run is interrupted at any point.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._table = Folder(spark, f"{location}/monthly_top_carriers")

    def complete_months(self) -> list[date]:
        """Return the start date of each fully published month."""
        return [
            date.fromisoformat(name.removeprefix(f"{_MONTH_COLUMN}="))
            for name in self._table.complete_subfolders()
        ]

    def backfill(self, flights: DataFrame) -> list[date]:
        """Publish all missing or incomplete months in a single pass over their flights, and return those months."""
        return self._publish(
            flights.where(~_month_filter(flights, self.complete_months()))
        )

    def rerun(self, flights: DataFrame, months: Collection[date]) -> None:
        """Overwrite only the given months' partitions, for example to include late-arriving records."""
        months = {month.replace(day=1) for month in months}
        empty_months = months.difference(
            self._publish(flights.where(_month_filter(flights, months)))
        )
        for month in empty_months:
            empty_ranking = monthly_top_carriers(flights.where(F.lit(False))).drop(
                _MONTH_COLUMN
            )
            replacing_writer(empty_ranking, self._folder(month).location).format(
                "parquet"
            ).save()
            self._folder(month).mark_complete()

    def read(self) -> DataFrame:
        """Read the rankings for all complete months."""
        df = self._table.spark.read.schema(_SCHEMA).parquet(self._table.location)
        return df.where(_month_filter(df, self.complete_months())).select(
            _MONTH_COLUMN, *df.drop(_MONTH_COLUMN).columns
        )

    def _publish(self, flights: DataFrame) -> list[date]:
        ranking = checkpoint(monthly_top_carriers(flights))
        months = sorted(ranking.select(F.collect_set(_MONTH_COLUMN)).first()[0])
        for month in months:
            validate_folder_contents(self._folder(month), DATA_FILE_PATTERN)
        writer = ranking.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(_MONTH_COLUMN).parquet(self._table.location)
        for month in months:
            self._folder(month).mark_complete()
        return months

    def _folder(self, month: date) -> Folder:
        return self._table / f"{_MONTH_COLUMN}={month.isoformat()}"


def _month_filter(df: DataFrame, months: Collection[date]) -> Column:
    """Build a predicate matching the given months. Enables partition pruning on tables partitioned by month."""
    month_col = F.col(_MONTH_COLUMN) if _MONTH_COLUMN in df.columns else month_start()
    return month_col.isin([date_literal(month) for month in months])
