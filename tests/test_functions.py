"""Tests for column expressions on boundary values and edge cases."""

from datetime import date, datetime

import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from ontime.functions.clock import to_timestamp_ntz, to_timestamp_ltz
from ontime.functions.delays import (
    is_delayed,
    largest_cause_minutes,
    minutes_or_zero,
    primary_cause,
)
from ontime.functions.draws import seeded_hash, lottery_quantile, seeded_uniform
from ontime.functions.schedule import (
    LONG_HAUL,
    MEDIUM_HAUL,
    SHORT_HAUL,
    dep_hour,
    distance_group,
    is_valid_hhmm,
    month_start,
    scheduled_minute,
)
from tests.support import NAN, make_flights_df


def evaluate(
    spark: SparkSession, expression: Column, column: str, values: list
) -> list:
    flights = make_flights_df(spark, *({column: value} for value in values))
    return [value for (value,) in flights.select(expression).collect()]


def test_delay_starts_above_fifteen_minutes_and_missing_is_on_time(spark):
    minutes = [-4.0, 15.0, 15.5, None, NAN]
    assert evaluate(spark, is_delayed(), "dep_delay", minutes) == [
        False,
        False,
        True,
        False,
        False,
    ]
    assert evaluate(spark, minutes_or_zero("dep_delay"), "dep_delay", minutes) == [
        -4,
        15,
        15.5,
        0,
        0,
    ]


def test_dep_hour_rounds_down_without_range_validation(spark):
    times = [5, 59, 530, 1275, 2400, 2401, -5, None]
    assert evaluate(spark, dep_hour(), "crs_dep_time", times) == [
        0,
        0,
        5,
        12,
        24,
        24,
        -1,
        None,
    ]
    assert (
        evaluate(spark, is_valid_hhmm(), "crs_dep_time", times)
        == [True] * 3 + [False, True] + [False] * 3
    )


def test_scheduled_minute_rolls_2400_over_to_next_day(spark):
    first, last, midnight = evaluate(
        spark, scheduled_minute(), "crs_dep_time", [0, 2359, 2400]
    )
    assert (last - first, midnight - first) == (1439, 1440)


def test_distance_groups(spark):
    expected = {
        -1: SHORT_HAUL,
        499: SHORT_HAUL,
        500: MEDIUM_HAUL,
        1999: MEDIUM_HAUL,
        2000: LONG_HAUL,
        None: LONG_HAUL,
    }
    assert evaluate(spark, distance_group(), "distance", list(expected)) == list(
        expected.values()
    )
    assert evaluate(spark, distance_group(missing="unknown"), "distance", [None]) == [
        "unknown"
    ]


def test_month_start_uses_wall_clock_time(spark):
    assert evaluate(
        spark, month_start(), "fl_date", [datetime(2024, 2, 29, 23, 59)]
    ) == [date(2024, 2, 1)]


@pytest.mark.parametrize(
    ("causes", "expected"),
    [
        ({}, ("Carrier", 0)),
        ({"weather_delay": 5.0, "nas_delay": 5.0}, ("Weather", 5)),
        ({"carrier_delay": NAN, "late_aircraft_delay": 1.0}, ("Late Aircraft", 1)),
        ({"carrier_delay": -3.0}, ("Weather", 0)),
        ({"carrier_delay": -0.0}, ("Carrier", 0)),
    ],
)
def test_primary_cause_is_first_cause_with_max_delay(spark, causes, expected):
    assert (
        tuple(
            make_flights_df(spark, causes)
            .select(primary_cause(), largest_cause_minutes())
            .first()
        )
        == expected
    )


def test_timestamp_round_trip_preserves_times_in_dst_gaps_and_overlaps(spark):
    times = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(2024, 11, 3, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    flights = make_flights_df(spark, *({"fl_date": time} for time in times)).select(
        to_timestamp_ltz("fl_date").alias("instant")
    )
    assert [
        time for (time,) in flights.select(to_timestamp_ntz("instant")).collect()
    ] == times


def test_seeded_values_are_uniform_and_uncorrelated(spark):
    first = seeded_uniform("id", "first")
    second = seeded_uniform("id", "second")
    in_lowest_quartile = seeded_hash("id", "first") <= lottery_quantile(0.25)
    stats = (
        spark.range(100_000)
        .select(
            F.avg(first), F.corr(first, second), F.avg(in_lowest_quartile.cast("int"))
        )
        .first()
    )
    assert tuple(stats) == pytest.approx((0.5, 0, 0.25), abs=0.01)
