"""Check queries against hand-computed expected results, using data with nulls, NaNs, ties and duplicates."""

from datetime import date, datetime

import pytest

from ontime.jobs.repair import REPAIR_LOG_TABLE, run_flight_repair
from ontime.jobs.year_over_year import year_over_year
from ontime.ml import baselines
from ontime.ml.examples import build_examples, aggregate_examples, with_model_inputs
from ontime.ml.features import FEATURES, SCALED_FEATURES, FeatureSteps, category_indexes
from ontime.plans import (
    carriers,
    deliveries,
    movements,
    overview,
    quality,
    rotations,
    routes,
)
from ontime.schema import AIRPORTS, CARRIERS
from tests.support import (
    NAN,
    make_csv_record,
    make_events_df,
    make_flights_df,
    make_df,
    make_lines_df,
    make_event,
    collect_sorted_rows,
)

SHORT = "Short Haul (< 500 mi)"
LONG = "Long Haul (> 2000 mi)"
MAY, JUNE, AUGUST = (date(2024, month, 1) for month in (5, 6, 8))
RETURN_LEG = {"origin": "BBB", "dest": "AAA"}

# Flight 1 is duplicated, and its two delay causes are tied. Flights 1 and 2 use the same aircraft on the same day.
DUPLICATED_FLIGHT = {
    "flight_id": 1,
    "dep_delay": 20.0,
    "arr_delay": 10.0,
    "weather_delay": 5.0,
    "nas_delay": 5.0,
}
FLIGHTS = [
    DUPLICATED_FLIGHT,
    DUPLICATED_FLIGHT,
    {
        "flight_id": 2,
        **RETURN_LEG,
        "crs_dep_time": 1200,
        "dep_delay": 40.0,
        "arr_delay": 50.0,
        "late_aircraft_delay": 30.0,
    },
    {
        "flight_id": 3,
        "fl_date": datetime(2024, 6, 1),
        "dep_delay": NAN,
        "arr_delay": 30.0,
        "air_time": 90,
    },
    {
        "flight_id": 4,
        "fl_date": datetime(2024, 8, 1),
        "dep_delay": None,
        "arr_delay": None,
        "air_time": 70,
    },
    {
        "flight_id": 5,
        "op_unique_carrier": None,
        "dep_delay": 15.0,
        "distance": None,
        "air_time": 0,
        "tail_num": None,
    },
]


@pytest.fixture(scope="module")
def flights(spark):
    return make_flights_df(spark, *FLIGHTS)


@pytest.fixture(scope="module")
def airport_list(spark):
    return make_df(
        spark,
        [{"airport_code": "AAA", "hub_class": "large"}, {"airport_code": "BBB"}],
        AIRPORTS,
    )


@pytest.fixture(scope="module")
def carrier_list(spark):
    rows = [
        {"carrier_code": code, "carrier_name": f"Air {code}", "carrier_type": "budget"}
        for code in ("C1", "C2")
    ]
    return make_df(spark, rows, CARRIERS)


def assert_rows(result, *expected):
    rows = collect_sorted_rows(result)
    assert len(rows) == len(expected), rows
    for row, expected_row in zip(rows, expected):
        assert row == tuple(
            pytest.approx(value) if isinstance(value, (int, float)) else value
            for value in expected_row
        )


def test_monthly_seasonality(flights):
    assert_rows(
        carriers.monthly_seasonality(flights),
        (None, MAY, 1, 0, 0, 15, None),
        ("C1", MAY, 3, 3, 100, 80 / 3, None),
        ("C1", JUNE, 1, 0, 0, 0, -100),
        ("C1", AUGUST, 1, 0, 0, 0, None),
    )


def test_carrier_scorecard(spark, carrier_list):
    flights_with_peer_df = make_flights_df(
        spark, *FLIGHTS, {"op_unique_carrier": "C2", "cancellation_code": "A"}
    )
    assert_rows(
        carriers.carrier_scorecard(flights_with_peer_df, carrier_list),
        (None, None, None, 1, 0, 0, 15, None),
        ("C1", "Air C1", "budget", 5, 0, 60, 80 / 3, 50),
        ("C2", "Air C2", "budget", 1, 1, 0, None, 50),
    )


def test_cause_minutes_by_carrier(flights):
    assert_rows(
        carriers.cause_minutes_by_carrier(flights),
        ("C1", "Carrier", 0, 0, 0, 0),
        ("C1", "Late Aircraft", 1, 30, 30, 60),
        ("C1", "NAS (System)", 2, 10, 0, 20),
        ("C1", "Security", 0, 0, 0, 0),
        ("C1", "Weather", 2, 10, 10, 20),
    )


def test_departure_arrival_correlation(flights):
    result = carriers.departure_arrival_correlation(flights)
    assert_rows(result, (None, LONG, 1, None, 15, 0), ("C1", SHORT, 3, 1, 10 / 3, 2))


def test_delay_rule_sensitivity(flights):
    assert_rows(
        carriers.delay_rule_sensitivity(flights),
        (None, 0, 1, 0, 1, 15, 100, 100),
        (None, 15, 1, 0, 0, None, 0, 0),
        ("C1", 0, 5, 2, 3, 80 / 3, 60, 100),
        ("C1", 15, 5, 2, 3, 80 / 3, 60, 100),
    )


def test_worst_routes_per_carrier(flights):
    result = routes.worst_routes_per_carrier(flights)
    assert_rows(
        result,
        ("C1", 1, "AAA", "BBB", 2, 40, 20, 50),
        ("C1", 2, "BBB", "AAA", 1, 40, 40, 50),
    )


def test_hub_pair_delay_rates(flights, airport_list):
    assert_rows(
        routes.hub_pair_delay_rates(flights, airport_list),
        ("large", "unknown", LONG, 1, 0, 0),
        ("large", "unknown", SHORT, 4, 2, 50),
        ("unknown", "large", SHORT, 1, 1, 100),
    )


def test_air_time_profile(flights):
    result = routes.air_time_profile(flights)
    assert_rows(
        result,
        ("AAA", "BBB", 4, 60, 60, 90, 90, 70),
        ("BBB", "AAA", 1, 60, 60, 60, 60, 60),
    )


def test_hourly_delay_severity(spark):
    result = overview.hourly_delay_severity(
        make_flights_df(spark, *FLIGHTS, {"crs_dep_time": 1259, "dep_delay": 90.0})
    )
    assert_rows(result, (9, 5, 2, 40, 20, 20), (12, 2, 2, 100, 65, 40))


def test_delay_summary_cube(flights):
    cube = overview.delay_summary_cube(flights)
    assert collect_sorted_rows(cube.groupBy("rolled_up").sum("flights")) == [
        (level, 6) for level in range(8)
    ]
    assert_rows(
        cube.where("rolled_up IN (3, 5, 7)"),
        (3, None, None, None, 1, 0, 0, 15),
        (3, "C1", None, None, 5, 3, 60, 16),
        (5, None, "AAA", None, 5, 2, 40, 11),
        (5, None, "BBB", None, 1, 1, 100, 40),
        (7, None, None, None, 6, 3, 50, 95 / 6),
    )


def test_inbound_delay_carryover(flights):
    assert_rows(rotations.inbound_delay_carryover(flights), (2, 1, 10, 40, 30, 10))


def test_delay_by_leg_of_day(flights):
    result = rotations.delay_by_leg_of_day(flights)
    assert_rows(
        result,
        (1, False, 2, 0, 0, 0),
        (1, True, 1, 1, 100, 20),
        (2, True, 1, 1, 100, 40),
    )


def test_flight_record_checks(spark, airport_list, carrier_list):
    dirty_df = make_flights_df(
        spark,
        *FLIGHTS,
        {"flight_id": 6, "dest": "bbb", "crs_dep_time": 1275, "dep_delay": 16.0},
    )
    assert_rows(
        quality.flight_record_checks(dirty_df, airport_list, carrier_list),
        (1, "repeated", 2),
        (3, "missing_delay", 1),
        (4, "missing_delay", 1),
        (5, "bad_distance", 1),
        (5, "missing_key", 1),
        (6, "bad_time", 1),
        (6, "no_cause", 1),
        (6, "unknown_code", 1),
    )


def test_dep_delay_imputation(flights):
    assert_rows(
        quality.dep_delay_imputation(flights), (3, 30, "regression"), (4, 0, "zero")
    )


def test_csv_load_audit(spark):
    rejected = ["stray", make_csv_record(fl_date=""), make_csv_record(dep_delay="NaN")]
    lines = make_lines_df(
        spark,
        "FL_DATE,x",
        " ",
        *rejected,
        make_csv_record(),
        make_csv_record(),
        make_csv_record(fl_date="2024-01-31"),
    )
    audit = deliveries.csv_load_audit(lines)
    assert_rows(
        audit, ("a.csv", 8, 1, 1, 1, 1, 1, 3, 1, date(2024, 1, 31), date(2024, 5, 6))
    )


def test_csv_schema_inference(spark):
    lines = make_lines_df(
        spark,
        "fl_date",
        *["2024-01-01,7,7,7,NaN,"] * 2,
        '2024-01-01 10:00:00," 8 ",7.5,2147483648,7',
    )
    assert_rows(
        deliveries.csv_schema_inference(lines).where("position <= 6").drop("file_name"),
        (1, "fl_date", "timestamp", 3),
        (2, "op_unique_carrier", "int", 3),
        (3, "origin", "double", 3),
        (4, "dest", "bigint", 3),
        (5, "crs_dep_time", "string", 3),
        (6, "dep_delay", "string", 0),
    )


def test_category_indexes(spark):
    tied_df = make_flights_df(
        spark,
        DUPLICATED_FLIGHT,
        DUPLICATED_FLIGHT,
        RETURN_LEG,
        RETURN_LEG | {"dest": "AAa"},
        {"origin": None},
    )
    assert_rows(
        category_indexes(tied_df),
        ("dest", "AAA", 1, 1),
        ("dest", "AAa", 1, 2),
        ("dest", "BBB", 2, 0),
        ("op_unique_carrier", "C1", 4, 0),
        ("origin", "AAA", 2, 0),
        ("origin", "BBB", 2, 1),
    )


def test_schedule_feature_vectors(spark, flights):
    schedule_df = with_model_inputs(
        make_flights_df(
            spark,
            {"origin": "NEW", "dest": "AAA", "crs_dep_time": None, "distance": 900},
        )
    )
    vectors = FeatureSteps.fit(aggregate_examples(build_examples(flights))).transform(
        schedule_df
    )
    assert_rows(vectors.select(*FEATURES), (2, 1, 0, 900, 9, 5, 16))
    assert_rows(
        vectors.select(*SCALED_FEATURES),
        (2 / 0.2**0.5, 1 / 0.2**0.5, 0, 0, 9 / 1.8**0.5, 5 / 1.7**0.5, 16 / 180**0.5),
    )


def test_feature_auc(flights):
    assert_rows(
        baselines.feature_auc(flights),
        ("avg_delay_origin", 3, 2, 4 / 6),
        ("date_hour", 3, 2, 0.5),
        ("dep_hour", 3, 2, 4 / 6),
        ("distance", 3, 2, 0.5),
        ("fl_month", 3, 2, 0),
    )


def test_baseline_roc_curve(spark):
    delayed = {"dep_delay": 16.0}
    october = {"fl_date": datetime(2024, 10, 1)}
    holdout_rows = [
        RETURN_LEG | delayed | {"crs_dep_time": 1230},
        {"origin": "NEW", "dep_delay": NAN},
        delayed,
        {},
    ]
    assert_rows(
        baselines.baseline_roc_curve(
            make_flights_df(
                spark, *FLIGHTS, *(flight | october for flight in holdout_rows)
            )
        ),
        (1, 40, 1, 0, 0.5, 0, 0.75),
        (2, 16, 1, 1, 0.5, 0.5, 0.5),
        (3, 10, 2, 2, 1, 1, 0.5),
    )


def test_estimate_accuracy(spark, flights):
    estimates = [
        (1, 0, 99.0),
        (1, 5, 10.0),
        (1, 9, NAN),
        (2, 0, 5.0),
        (2, 0, 30.0),
        (3, 0, 10.0),
        (77, 0, 50.0),
    ]
    events = (
        make_event(
            event_id, "ESTIMATE", minute, flight_id=flight_id, delay_minutes=delay
        )
        for event_id, (flight_id, minute, delay) in enumerate(estimates)
    )
    assert_rows(
        baselines.gate_estimate_accuracy(flights, make_events_df(spark, *events)),
        ("C1", 1, 0, 1, 1, 2 / 3, 0.75),
    )


def test_year_over_year(spark, flights):
    current_year_df = make_flights_df(
        spark,
        {},
        *[RETURN_LEG | {"dep_delay": 16.0}] * 2,
        RETURN_LEG,
        {"dest": "NEW"},
        {"op_unique_carrier": "C2"},
    )
    assert_rows(
        year_over_year(flights, current_year_df),
        ("C1", 5, 5, 60, 40, 2, 1, 0, 60, 50, (50 + 3 * 100) / 4),
        ("C2", 0, 1, None, 0, 0, 1, 0, None, None, None),
    )


def test_flight_repair(spark, airport_list, carrier_list, tmp_path):
    malformed_row = {
        "flight_id": 1,
        "op_unique_carrier": None,
        "unique_carrier": " c1",
        "dest": "bbb ",
        "distance": 0,
    }
    input_df = make_flights_df(
        spark,
        malformed_row,
        {"crs_dep_time": 1000, "origin": None, "dest": None, "distance": None},
        {"crs_dep_time": 1100, "distance": 410},
        {"tail_num": None, "distance": 390, "op_unique_carrier": "zz"},
        malformed_row,
    )
    repaired_df = run_flight_repair(
        input_df, airport_list, carrier_list, f"{tmp_path}/first"
    )
    assert_rows(
        repaired_df.select(
            "flight_id", "op_unique_carrier", "origin", "dest", "distance", "repairs"
        ),
        (1, "C1", "AAA", "BBB", 390, 3),
        (2, "C1", "BBB", "AAA", None, 2),
        (3, "C1", "AAA", "BBB", 410, 0),
        (4, "zz", "AAA", "BBB", 390, 0),
    )
    log_df = spark.read.parquet(f"{tmp_path}/first/{REPAIR_LOG_TABLE}").where(
        "flight_id = 1"
    )
    assert_rows(
        log_df,
        (1, "dest", "bbb ", "BBB"),
        (1, "distance", "0", "390"),
        (1, "op_unique_carrier", None, "C1"),
    )
    assert set(
        collect_sorted_rows(
            run_flight_repair(repaired_df, airport_list, carrier_list, f"{tmp_path}/2"),
            "repairs",
        )
    ) == {(0,)}


def test_schedule_padding(spark, flights):
    def make_flight_events(
        flight_id: int, block_minutes: float, dep_delay: float, arr_delay: float
    ) -> list[dict]:
        departure = make_event(
            10 * flight_id, "DEPARTED", 0, flight_id=flight_id, delay_minutes=dep_delay
        )
        return [
            departure,
            make_event(
                10 * flight_id + 1,
                "ARRIVED",
                block_minutes,
                flight_id=flight_id,
                delay_minutes=arr_delay,
            ),
        ]

    ignored_events = [
        *make_flight_events(5, 10, 0, 0),
        *make_flight_events(2, 0, 9, 0),
        make_event(99, "ARRIVED", 500, delay_minutes=NAN),
    ]
    events = make_events_df(
        spark,
        *make_flight_events(1, 60, 15, 5) * 2,
        *make_flight_events(3, 70.5, 5, 15),
        *make_flight_events(4, 90, 0, 20),
        *ignored_events,
    )
    assert_rows(
        movements.schedule_padding(flights, events),
        ("C1", "AAA", "BBB", 3, 200.5 / 3, 73.5, 60, 20.5 / 3, 1),
    )


def test_missed_connections(spark):
    def make_hub_event(
        event_type: str,
        flight_id: int,
        scheduled_minute: float,
        delay: float,
        carrier: str | None = "C1",
    ) -> dict:
        columns = {
            "flight_id": flight_id,
            "dest": "AAA",
            "op_unique_carrier": carrier,
            "delay_minutes": delay,
        }
        return make_event(
            10 * flight_id + (event_type == "ARRIVED"),
            event_type,
            scheduled_minute + delay,
            **columns,
        )

    arrivals = [make_hub_event("ARRIVED", 1, 700, 20)] * 2 + [
        make_hub_event("ARRIVED", 9, 730, 0)
    ]
    departures = [
        (1, 740, 0),
        (2, 729, 0),
        (3, 730, 0),
        (4, 730, 20),
        (5, 880, 0),
        (6, 881, 0),
        (7, 800, 0, None),
    ]
    events = make_events_df(
        spark,
        *arrivals,
        *(make_hub_event("DEPARTED", *departure) for departure in departures),
    )
    assert_rows(movements.missed_connections(events), ("AAA", "C1", 5, 1, 20, 1))
