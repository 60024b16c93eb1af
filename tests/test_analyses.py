"""Tests for the analytical queries, using inputs small enough to verify by hand."""

from datetime import date, datetime, timedelta

from ontime.plans.airports import (
    airport_disruption_days,
    departure_congestion,
    origin_history_avg_delay,
)
from ontime.plans.ranking import carrier_rank_stability
from ontime.plans.reconciliation import feed_reconciliation
from ontime.plans.reliability import cancellation_breakdown, chronically_delayed_flights
from ontime.plans.reports import hourly_delays, top_carriers
from ontime.plans.revisions import correction_impact
from ontime.plans.rotations import delay_chains, turnaround_buffer_effect
from tests.support import (
    NAN,
    NOON,
    make_corrections_df,
    make_events_df,
    make_flights_df,
    make_event,
    collect_sorted_rows,
)

RETURN_LEG = {"origin": "BBB", "dest": "AAA"}


def make_flight_on_day(day: int, month: int = 5, **overrides: object) -> dict:
    return {"fl_date": datetime(2024, month, day), **overrides}


def test_report_rules_are_configurable(spark):
    delays = {2400: 20.0, 5: 40.0, 900: 3.0}
    flights = make_flights_df(
        spark,
        *({"crs_dep_time": time, "dep_delay": delay} for time, delay in delays.items())
    )
    assert collect_sorted_rows(hourly_delays(flights)) == [(0, 1), (24, 1)]
    assert collect_sorted_rows(hourly_delays(flights, midnight_as_zero=True)) == [
        (0, 2)
    ]
    assert collect_sorted_rows(top_carriers(flights)) == [("C1", 21, 3)]
    assert collect_sorted_rows(top_carriers(flights, late_threshold=15)) == [
        ("C1", 30, 2)
    ]


def test_origin_history_includes_only_prior_days(spark):
    flights = make_flights_df(
        spark,
        make_flight_on_day(1, dep_delay=10.0),
        make_flight_on_day(1, dep_delay=NAN),
        make_flight_on_day(9, dep_delay=500.0),
    )
    history = collect_sorted_rows(
        origin_history_avg_delay(flights),
        "flight_id",
        "history_flights",
        "history_avg_delay",
    )
    assert history == [(1, 0, None), (2, 0, None), (3, 2, 5)]


def test_congestion_counts_nearby_departures_across_midnight(spark):
    times = [(1, 2330), (1, 2400), (2, 30), (2, 101)]
    flights = make_flights_df(
        spark, *(make_flight_on_day(day, crs_dep_time=time) for day, time in times)
    )
    assert collect_sorted_rows(
        departure_congestion(flights), "nearby_departures", "flights"
    ) == [(0, 1), (1, 2), (2, 1)]


def test_day_is_disrupted_at_exactly_twice_the_baseline_rate(spark):
    baseline_rows = [make_flight_on_day(1, dep_delay=20.0), make_flight_on_day(1)]
    flights = make_flights_df(
        spark,
        *baseline_rows,
        *[make_flight_on_day(29, dep_delay=20.0)] * 3,
        *[make_flight_on_day(1, 7, dep_delay=20.0)] * 3
    )
    days = collect_sorted_rows(
        airport_disruption_days(flights), "fl_day", "prior_flights", "is_disrupted"
    )
    assert [metrics for _, *metrics in days] == [[0, False], [2, True], [0, False]]


def test_delay_chain_ends_when_legs_do_not_connect(spark):
    flights = make_flights_df(
        spark,
        {"crs_dep_time": 600, "weather_delay": 50.0},
        {"crs_dep_time": 800, "late_aircraft_delay": 40.0, **RETURN_LEG},
        {"crs_dep_time": 1000, "late_aircraft_delay": 30.0},
        {"crs_dep_time": 1200, "late_aircraft_delay": 20.0},
    )
    assert collect_sorted_rows(delay_chains(flights)) == [(1, 3, "Weather", 2, 70)]


def test_short_turnaround_propagates_delay_and_long_turnaround_absorbs_it(spark):
    flights = make_flights_df(
        spark,
        {"crs_dep_time": 600, "arr_delay": 50.0},
        {"crs_dep_time": 744, "dep_delay": 40.0, "arr_delay": 35.0, **RETURN_LEG},
        {"crs_dep_time": 2000, "dep_delay": -2.0},
    )
    assert collect_sorted_rows(turnaround_buffer_effect(flights)) == [
        (30, 1, 1, 100, None, 10),
        (675, 1, 1, 0, None, 35),
    ]


def test_negative_turnaround_is_bucketed_separately_from_zero(spark):
    flights = make_flights_df(
        spark,
        {"crs_dep_time": 600},
        {"crs_dep_time": 659, **RETURN_LEG},
        {"crs_dep_time": 759},
    )
    assert collect_sorted_rows(
        turnaround_buffer_effect(flights), "buffer_minutes", "turnarounds"
    ) == [(-15, 1), (0, 1)]


def test_only_departed_flights_without_arrival_count_as_diverted(spark):
    diverted = {"arr_delay": None}
    cancelled = {"dep_delay": None, "arr_delay": None, "cancellation_code": "B"}
    arrived = [{"arr_delay": NAN}, {"dep_delay": 16.0}]
    flights = make_flights_df(
        spark, diverted, diverted | {"dep_delay": NAN}, cancelled, *arrived
    )
    assert collect_sorted_rows(cancellation_breakdown(flights)) == [
        ("C1", date(2024, 5, 1), 5, 1, 0, 1, 0, 0, 2, 20, 80)
    ]


def test_on_time_or_low_volume_month_ends_chronic_delay_streak(spark):
    def make_month_rows(
        month: int, cancelled_count: int, on_time_count: int
    ) -> list[dict]:
        flight = make_flight_on_day(3, month, fl_num="7")
        return [flight | {"cancellation_code": "B"}] * cancelled_count + [
            flight
        ] * on_time_count

    duplicate_rows = [
        make_flight_on_day(3, 5, fl_num="7", dep_delay=99.0, flight_id=0)
    ] * 20
    monthly_rows = (
        make_month_rows(1, 6, 4)
        + make_month_rows(2, 11, 0)
        + make_month_rows(3, 5, 5)
        + make_month_rows(4, 9, 1)
    )
    flights = make_flights_df(spark, *monthly_rows, *duplicate_rows)
    assert collect_sorted_rows(
        chronically_delayed_flights(flights),
        "first_month",
        "months",
        "delayed_or_cancelled",
    ) == [
        (date(2024, 1, 1), 2, 17),
        (date(2024, 4, 1), 1, 9),
    ]


def test_correction_impact_uses_only_latest_correction_per_flight(spark):
    flights = make_flights_df(spark, {"dep_delay": 16.0}, {})
    corrections = make_corrections_df(
        spark,
        {
            "correction_id": 1,
            "flight_id": 1,
            "dep_delay": 15.0,
            "issued_at": NOON + timedelta(days=1),
        },
        {"correction_id": 2, "flight_id": 1, "dep_delay": 90.0},
        {
            "correction_id": 3,
            "flight_id": 2,
            "is_deleted": True,
            "op_unique_carrier": None,
        },
        {"correction_id": 4, "flight_id": 8},
        {"correction_id": 5, "flight_id": 9, "is_deleted": True},
    )
    assert collect_sorted_rows(correction_impact(flights, corrections)) == [
        ("C1", 1, 1, 1, 1, 0, -1)
    ]


def test_reconciliation_includes_only_days_covered_by_feed(spark):
    today = {"fl_date": NOON}
    yesterday = {"fl_date": NOON - timedelta(days=1)}
    flights = make_flights_df(
        spark, {**today, "dep_delay": 19.5}, today, today, yesterday
    )
    departures = (
        make_event(flight_id, "DEPARTED", 0, flight_id=flight_id)
        for flight_id in (1, 2, 99)
    )
    events = make_events_df(spark, *departures, make_event(5, "ARRIVED", 60))
    assert collect_sorted_rows(feed_reconciliation(flights, events)) == [
        (NOON.date(), 3, 1, 1, 2, 1, 1)
    ]


def test_reconciliation_reports_outage_days_and_matches_older_flights(spark):
    rows = [
        make_flight_on_day(2, 12),
        make_flight_on_day(4, 12),
        make_flight_on_day(20, 11),
        *[make_flight_on_day(3, 12)] * 3,
    ]
    events = make_events_df(
        spark,
        *(
            make_event(id_, "DEPARTED", 2880 * (id_ == 2), flight_id=id_)
            for id_ in (1, 2, 3)
        )
    )
    result = feed_reconciliation(make_flights_df(spark, *rows), events)
    assert collect_sorted_rows(
        result, "fl_day", "flights", "silent_flights", "unknown_flights"
    ) == [
        (date(2024, 11, 20), 1, 0, 0),
        (date(2024, 12, 2), 1, 0, 0),
        (date(2024, 12, 3), 3, 3, 0),
        (date(2024, 12, 4), 1, 0, 0),
    ]


def test_rank_range_reflects_overlapping_confidence_intervals(spark):
    delays = {
        "SLOW": [100, 102],
        "TIE1": [50, 50],
        "TIE2": [50, 50],
        None: [5, 7, NAN, -3],
    }
    rows = [
        {"op_unique_carrier": code, "dep_delay": float(delay)}
        for code in delays
        for delay in delays[code]
    ]
    duplicate_rows = [
        {"flight_id": 99, "op_unique_carrier": "typo", "dep_delay": 500.0}
    ] * 3
    ranking = carrier_rank_stability(
        make_flights_df(spark, *rows, *duplicate_rows), min_flights=2
    )
    assert collect_sorted_rows(
        ranking,
        "position",
        "op_unique_carrier",
        "late_flights",
        "first_position",
        "last_position",
    ) == [
        (1, "typo", 1, 1, 5),
        (2, "SLOW", 2, 1, 2),
        (3, "TIE1", 2, 2, 4),
        (4, "TIE2", 2, 2, 4),
        (5, None, 2, 4, 5),
    ]
