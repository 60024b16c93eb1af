"""Tests for shuffle volume and edge cases in the movement event analyses. All events are synthetic."""

from math import inf

import pytest

from ontime.operators.materialize import materialize
from ontime.plans import movements
from ontime.plans import queries as plans
from tests.support import (
    NAN,
    make_events_df,
    make_flights_df,
    make_event,
    physical_plan,
    collect_sorted_rows,
    count_shuffled_rows,
)


def make_hub_event(
    event_id: int,
    kind: str,
    minute: float,
    delay: float | None = 0.0,
    **columns: object
) -> dict:
    """Build an event that defaults to a fixed carrier and airport, with its event ID as the flight ID."""
    defaults = {
        "flight_id": event_id,
        "dest": "AAA",
        "op_unique_carrier": "C1",
        "delay_minutes": delay,
    }
    return make_event(event_id, kind, minute, **{**defaults, **columns})


def test_missed_connections_shuffle_is_linear_in_event_count(spark):
    arrivals = [make_hub_event(minute, "ARRIVED", minute) for minute in range(1000)]
    departures = [
        make_hub_event(1000 + minute, "DEPARTED", minute) for minute in range(1200)
    ]
    result = movements.missed_connections(make_events_df(spark, *arrivals, *departures))
    assert 0 < count_shuffled_rows(result) <= 2 * 2200
    assert collect_sorted_rows(result) == [("AAA", "C1", 1000 * 151, 0, 0, 0)]


@pytest.mark.parametrize("limits", [None, "tight_limits"])
def test_missed_connections_handles_null_keys_duplicates_and_infinite_delays(
    spark, limits, request
):
    if limits:
        request.getfixturevalue(limits)
    events = [
        make_hub_event(1, "ARRIVED", 40, 40.0),
        make_hub_event(2, "ARRIVED", 0, flight_id=None),
        make_hub_event(3, "DEPARTED", 60, flight_id=None),
        make_hub_event(4, "DEPARTED", 70),
    ]
    edge_cases = [
        {"delay": None},
        {"delay": NAN},
        {"op_unique_carrier": None},
        {"origin": None, "dest": None},
        {"op_unique_carrier": "C2", "delay": inf},
        {"op_unique_carrier": "C2", "delay": -inf},
        {"op_unique_carrier": "C2", "delay": 1e200},
        {"op_unique_carrier": "C2", "event_time": None},
    ]
    for i, overrides in enumerate(edge_cases):
        events += [
            make_hub_event(10 + i, "ARRIVED", 0, **overrides),
            make_hub_event(20 + i, "DEPARTED", 60, **overrides),
        ]
    result = movements.missed_connections(make_events_df(spark, *events * 2))
    assert collect_sorted_rows(result) == [
        ("AAA", "C1", 2, 1, 50, 1),
        ("AAA", "C2", 4, 0, 0, 0),
    ]


def test_missed_connections_is_empty_without_events(spark):
    assert (
        collect_sorted_rows(movements.missed_connections(make_events_df(spark))) == []
    )


def test_schedule_padding_shuffle_excludes_carrier_airport_and_derived_time_columns(
    spark, awkward_dir, monkeypatch
):
    def record_plan(df):
        captured_plans.append(physical_plan(df))
        return materialize(df)

    captured_plans = []
    monkeypatch.setattr(movements, "materialize", record_plan)
    plans.schedule_padding(spark, awkward_dir)
    _, before_shuffle = captured_plans[0].split("Exchange hashpartitioning(flight_id")
    assert "event_time" in before_shuffle
    assert [
        name
        for name in ("op_unique_carrier", "origin#", "dest#", "unix_micros")
        if name in before_shuffle
    ] == []


@pytest.mark.parametrize("limits", [None, "tight_limits"])
def test_schedule_padding_handles_null_keys_duplicates_ties_and_missing_events(
    spark, limits, request
):
    def make_event_pair(
        flight_id: int | None, **arrival_overrides: object
    ) -> list[dict]:
        departure_id = 10 * (flight_id or 0)
        departure = make_event(departure_id, "DEPARTED", 0, flight_id=flight_id)
        return [
            departure,
            make_event(
                departure_id + 1,
                "ARRIVED",
                60,
                flight_id=flight_id,
                **arrival_overrides
            ),
        ]

    if limits:
        request.getfixturevalue(limits)
    flights_df = make_flights_df(
        spark,
        {},
        {"origin": None},
        {},
        {},
        {},
        {},
        {"flight_id": 1},
        {"flight_id": None},
    )
    tiebreak_winner = make_event(12, "ARRIVED", 60, delay_minutes=5.0, origin=None)
    ignored = [
        *make_event_pair(None),
        *make_event_pair(2),
        *make_event_pair(3, delay_minutes=None),
        *make_event_pair(4, event_time=None),
    ]
    events_df = make_events_df(
        spark,
        tiebreak_winner,
        *make_event_pair(1) * 2,
        *ignored,
        make_event_pair(5)[0],
        make_event_pair(6)[1],
        *make_event_pair(9)
    )
    assert collect_sorted_rows(movements.schedule_padding(flights_df, events_df)) == [
        ("C1", "AAA", "BBB", 1, 75, 60, 60, 15, 1)
    ]
    assert (
        collect_sorted_rows(
            movements.schedule_padding(flights_df, make_events_df(spark))
        )
        == []
    )
