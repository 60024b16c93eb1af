"""Compare carrier delay rates year over year, separating like-for-like changes from changes in route mix."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.functions.delays import is_delayed
from ontime.functions.measures import percentage, sum_where, sum_columns
from ontime.plans.cleaning import ROUTE_CODES, filter_complete_routes
from ontime.schema import CARRIER
from ontime.sources.csv_folder import read_csv_folder, write_csv_folder
from ontime.sources.records import detect_layout, read_records

_PERIODS = ("before", "after")


def run_year_over_year(
    spark: SparkSession, before_path: str, after_path: str, output: str
) -> DataFrame:
    """Compare the flight records at two paths, detecting each layout, and overwrite ``<output>/year_over_year``."""
    comparison_df = year_over_year(
        *(
            read_records(spark, path, detect_layout(spark, path))
            for path in (before_path, after_path)
        )
    )
    write_csv_folder(comparison_df, f"{output}/year_over_year")
    return read_csv_folder(spark, f"{output}/year_over_year", comparison_df.schema)


def year_over_year(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return each carrier's flight and route counts and its delay rates per period, overall and on shared routes.

    Shared routes are flown in both periods. ``expected_rate_after`` is their rate if only flight volumes had changed.
    """
    before_flights, after_flights = (
        filter_complete_routes(records).select(
            *ROUTE_CODES, "dep_delay", F.lit(period).alias("side")
        )
        for period, records in zip(_PERIODS, (before_df, after_df))
    )
    route_counts = (
        before_flights.union(after_flights)
        .groupBy(*ROUTE_CODES)
        .agg(
            *(
                F.count_if(F.col("side") == period).alias(f"flights_{period}")
                for period in _PERIODS
            ),
            *(
                F.count_if((F.col("side") == period) & is_delayed()).alias(
                    f"delayed_{period}"
                )
                for period in _PERIODS
            ),
        )
    )
    flown_before, flown_after = (F.col(f"flights_{period}") > 0 for period in _PERIODS)

    def shared_route_rate(delayed_count: Column | str, period: str) -> Column:
        return percentage(
            sum_where(flown_before & flown_after, delayed_count),
            sum_where(flown_before & flown_after, f"flights_{period}"),
        )

    expected_delays = F.try_divide("delayed_before", "flights_before") * F.col(
        "flights_after"
    )
    return route_counts.groupBy(CARRIER).agg(
        *sum_columns("flights_before", "flights_after"),
        *(
            percentage(F.sum(f"delayed_{period}"), F.sum(f"flights_{period}")).alias(
                f"rate_{period}"
            )
            for period in _PERIODS
        ),
        F.count_if(flown_before & flown_after).alias("shared_routes"),
        F.count_if(~flown_before).alias("new_routes"),
        F.count_if(~flown_after).alias("dropped_routes"),
        *(
            shared_route_rate(f"delayed_{period}", period).alias(
                f"shared_rate_{period}"
            )
            for period in _PERIODS
        ),
        shared_route_rate(expected_delays, "after").alias("expected_rate_after"),
    )
