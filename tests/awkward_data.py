"""Generate small tables covering the edge cases of every rule. All data, including malformed text, is synthetic."""

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from ontime.schema import CAUSES, FLIGHT_RECORD, TABLES
from tests.support import NAN, DEFAULT_FLIGHT, make_arrow_table

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
_AIRPORTS = ["HUB"] * 6 + [
    "AAA",
    "BBB",
    "CCC",
    "hub",
    "HUB ",
    "",
    'A,"B"',
    None,
    "Ａ",
    "\U0001f6eb",
]
_CARRIERS = (
    ["C1"] * 5
    + [f"C{i}" for i in range(2, 11)]
    + ["c1", " C1", "", "null", "a\\", "x\ny", None]
)
_TIMES = [
    0,
    5,
    20,
    59,
    600,
    629,
    630,
    631,
    900,
    900,
    1275,
    1730,
    2335,
    2359,
    2400,
    2560,
    -5,
    None,
]
_MINUTES = [
    None,
    NAN,
    -12.0,
    -0.5,
    0.0,
    0.0,
    0.5,
    4.0,
    15.0,
    15.5,
    16.0,
    30.0,
    30.0,
    95.0,
    1200.0,
]
_DISTANCES = [None, -1, 0, 120, 499, 500, 800, 1999, 2000, 3100]
_DAYS = [
    datetime(2024, 1, 1),
    datetime(2024, 1, 2),
    datetime(2024, 1, 29, 7),
    datetime(2024, 1, 30),
    datetime(2024, 1, 31, 23, 59, 59),
    datetime(2024, 2, 29),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 6, 15),
    datetime(2024, 9, 30, 23),
    datetime(2024, 10, 1),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 31),
]

_RAW_DATES = [
    "2023-01-05",
    "2023-03-12 02:30:00",
    " 2023-07-01 ",
    '"2023-12-31 23:59:59"',
    "2023-11-05 01:30:00",
]
_INVALID_DATES = [
    "",
    "2023-02-29",
    "2023-1-5",
    "2023-01-05T10:00:00",
    "2023-01-05 24:00:00",
    "0000-00-00",
    "unknown",
]
_RAW_NUMBERS = [
    "",
    '""',
    "  ",
    "0",
    "-4",
    "0059",
    "812.0",
    " 16 ",
    '"45"',
    "15.5",
    "-0.5",
    "2400",
    "1999.99",
]
_INVALID_NUMBERS = [
    "n/a",
    '"1,204"',
    "1e3",
    "+5",
    "5.",
    ".5",
    "NaN",
    "\t5",
    "٣",
    "2147483648",
    "9" * 25,
    "5d",
    "- 5",
]
_RAW_TEXTS = [
    "HUB",
    "HUB",
    '"HUB"',
    "AAA",
    " AAA",
    '"a, b"',
    "",
    '""',
    "  ",
    "NULL",
    "é",
    "a\\",
    '"b\\"',
    "#1",
]
_RAW_TEXTS += ["a\rb", "\x00", "\uffff"]
_FILE_NAMES = [
    "jan.csv",
    "jan.csv",
    "feb 2023 (new).csv",
    "_hidden.csv",
    "a%20b+c=d.csv",
    "in/box:1.csv",
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> None:
    """Write every input table to ``output_dir`` as Parquet with small row groups."""
    rng = Random(seed)
    tables = {
        "flights": _random_flights(rng),
        "flight_csv_lines": _random_csv_lines(rng),
        "flight_corrections": _add_duplicates(
            rng, [_random_correction(rng, i) for i in range(400)]
        ),
        "flight_events": _add_duplicates(
            rng, [_random_event(rng, i) for i in range(900)]
        ),
        "flight_schedule": _add_duplicates(
            rng, [_random_scheduled_flight(rng, i) for i in range(150)]
        ),
        "airports": [
            {"airport_code": code, "airport_name": "Field, é", "hub_class": hub_class}
            for code, hub_class in [
                ("HUB", "large"),
                ("AAA", "small"),
                ("BBB", None),
                ("ZZZ", "medium"),
            ]
        ],
        "carriers": [
            {"carrier_code": code, "carrier_name": "Air", "carrier_type": carrier_type}
            for code, carrier_type in [
                ("C1", "legacy"),
                ("C2", "legacy"),
                ("C3", "budget"),
                ("C4", None),
                ("C99", "budget"),
            ]
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLES[name]),
            output_dir / f"{name}.parquet",
            row_group_size=200,
        )


def _random_record(rng: Random) -> dict:
    return {
        "fl_date": rng.choice(_DAYS),
        "op_unique_carrier": rng.choice(_CARRIERS),
        "origin": rng.choice(_AIRPORTS),
        "dest": rng.choice(_AIRPORTS),
        "crs_dep_time": rng.choice(_TIMES),
        "air_time": rng.choice([None, 0, -3, 40, 41, 41, 55, 300]),
        "distance": rng.choice(_DISTANCES),
        "fl_num": rng.choice(["1", None]),
        "tail_num": rng.choice(["UNKNOWN"] * 5 + ["T1", "T2", "T3", "t1", "", None]),
        "cancellation_code": rng.choice([None] * 12 + ["A", ""]),
        **{
            column: rng.choice(_MINUTES)
            for column in ("dep_delay", "arr_delay", *CAUSES)
        },
    }


def _random_flights(rng: Random) -> list[dict]:
    rare_key_records = [
        {
            **DEFAULT_FLIGHT,
            "op_unique_carrier": "ONE",
            "origin": "ONE",
            "crs_dep_time": 300,
        },
        {**DEFAULT_FLIGHT, "op_unique_carrier": "ONE", "dep_delay": NAN},
        {**DEFAULT_FLIGHT, "op_unique_carrier": "GAP", "dep_delay": None},
        {**DEFAULT_FLIGHT, "op_unique_carrier": "NIL", "dep_delay": 20.0},
        {
            **DEFAULT_FLIGHT,
            "fl_date": _DAYS[-1],
            "origin": "NEW",
            "dest": "NEW",
            "op_unique_carrier": "NEW",
        },
    ]
    records = [_random_record(rng) for _ in range(1500)] + rare_key_records
    flight_ids = rng.sample(range(-100, 2000), len(records))
    return _add_duplicates(
        rng,
        [
            {"flight_id": flight_id, **record}
            for flight_id, record in zip(flight_ids, records)
        ],
    )


def _random_correction(rng: Random, correction_id: int) -> dict:
    is_deleted = rng.random() < 0.25
    return {
        "correction_id": correction_id,
        "flight_id": rng.choice([5, rng.randrange(-120, 60), rng.randrange(-120, 60)]),
        "issued_at": rng.choice(_DAYS),
        "is_deleted": is_deleted,
        "remark": rng.choice([None, "", "two\nlines"]),
        **(
            {}
            if is_deleted
            else {**_random_record(rng), "origin": rng.choice([*_AIRPORTS, "MOVED"])}
        ),
    }


def _random_event(rng: Random, index: int) -> dict:
    """Generate an event within a microsecond of a half-hour boundary, around a daylight saving transition."""
    start_time = rng.choice([datetime(2024, 3, 9, 12), datetime(2024, 11, 2, 12)])
    event_time = start_time + timedelta(
        minutes=30 * rng.randrange(100), microseconds=rng.choice([0, 0, 0, 1, -1])
    )
    receipt_lag = timedelta(
        hours=rng.choice([0, 0, 0, 1, 2, -2, 90, -20]),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )
    return {
        "event_id": (index * 37) % 901,
        "flight_id": rng.choice([5, rng.randrange(-120, 60), rng.randrange(-120, 60)]),
        "event_type": rng.choice(
            ["DEPARTED"] * 4 + ["ARRIVED", "ESTIMATE"] * 2 + ["CANCELLED", "DIVERTED"]
        ),
        "event_time": event_time,
        "received_at": event_time + receipt_lag,
        "origin": rng.choice([*_AIRPORTS, "UNSEEN"]),
        "delay_minutes": rng.choice(_MINUTES),
    }


def _random_scheduled_flight(rng: Random, schedule_id: int) -> dict:
    return {
        "schedule_id": schedule_id,
        **_random_record(rng),
        "origin": rng.choice([*_AIRPORTS, "UNSEEN"]),
    }


def _random_csv_lines(rng: Random) -> list[dict]:
    header = ",".join(FLIGHT_RECORD.names)
    non_data_lines = [
        "",
        "   ",
        header,
        header.upper(),
        '"Fl_Date",x',
        "fl_date",
        " fl_date,x",
        "fl_dates",
        "end of page",
        ",",
    ]
    line_texts = [_random_csv_record(rng) for _ in range(900)] + non_data_lines * 3
    line_texts += rng.choices(line_texts, k=100) + [line_texts[0]] * 300
    rng.shuffle(line_texts)
    lines = [(rng.choice(_FILE_NAMES), text) for text in line_texts]
    lines += [("headers.csv", header), ("headers.csv", "")]
    lines += [
        ("typed.csv", "2023-01-05,2023-01-05,7,7,7,2023-01-05,99999999999999999999, 7 ")
    ]
    lines += [
        (
            "typed.csv",
            '2023-01-06,2023-01-05 10:00:00,-2147483648,2147483648,7.0,7,1,"  "',
        )
    ]
    return [
        {"line_id": 3 * i, "file_name": file_name, "line_text": text}
        for i, (file_name, text) in enumerate(lines)
    ]


def _random_csv_record(rng: Random) -> str:
    def sample_value(valid_values: list[str], invalid_values: list[str]) -> str:
        return rng.choice(invalid_values if rng.random() < 0.03 else valid_values)

    fields = [sample_value(_RAW_DATES, _INVALID_DATES), *rng.choices(_RAW_TEXTS, k=3)]
    fields += [
        sample_value(_RAW_NUMBERS, _INVALID_NUMBERS) for _ in range(10)
    ] + rng.choices(_RAW_TEXTS, k=4)
    fields += ["", "long " * 3000]
    return ",".join(fields[: rng.choice([18] * 20 + [3, 17, 19, 20])])


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Add random duplicates, then skew the data by repeating one row until it is about a third of the table."""
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows
