"""Schemas of the library's input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CARRIER = "op_unique_carrier"

# The five columns that break down delay minutes by cause, mapped to their display names.
# Their order breaks ties between causes with equal minutes.
CAUSES = {
    "carrier_delay": "Carrier",
    "weather_delay": "Weather",
    "nas_delay": "NAS (System)",
    "security_delay": "Security",
    "late_aircraft_delay": "Late Aircraft",
}


def _struct_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


# A flight record as reported by carriers, in the column order of the source CSV files.
FLIGHT_RECORD = StructType(
    _struct_fields(
        fl_date=TimestampNTZType(),
        op_unique_carrier=StringType(),
        origin=StringType(),
        dest=StringType(),
        crs_dep_time=IntegerType(),
        dep_delay=DoubleType(),
        arr_delay=DoubleType(),
        air_time=IntegerType(),
        distance=IntegerType(),
        **dict.fromkeys(CAUSES, DoubleType()),
        fl_num=StringType(),
        unique_carrier=StringType(),
        tail_num=StringType(),
        cancellation_code=StringType(),
    )
)

FLIGHTS = StructType([*_struct_fields(flight_id=LongType()), *FLIGHT_RECORD])

FLIGHT_CSV_LINES = StructType(
    _struct_fields(line_id=LongType(), file_name=StringType(), line_text=StringType())
)

FLIGHT_CORRECTIONS = StructType(
    [
        *_struct_fields(
            correction_id=LongType(),
            flight_id=LongType(),
            issued_at=TimestampNTZType(),
            is_deleted=BooleanType(),
        ),
        *FLIGHT_RECORD,
        *_struct_fields(remark=StringType()),
    ]
)

FLIGHT_EVENTS = StructType(
    _struct_fields(
        event_id=LongType(),
        flight_id=LongType(),
        event_type=StringType(),
        event_time=TimestampNTZType(),
        received_at=TimestampNTZType(),
        op_unique_carrier=StringType(),
        origin=StringType(),
        dest=StringType(),
        delay_minutes=DoubleType(),
        remark=StringType(),
    )
)

FLIGHT_SCHEDULE = StructType(
    [
        *_struct_fields(schedule_id=LongType()),
        *(
            FLIGHT_RECORD[name]
            for name in (
                "fl_date",
                CARRIER,
                "origin",
                "dest",
                "crs_dep_time",
                "distance",
                "fl_num",
            )
        ),
    ]
)

AIRPORTS = StructType(
    _struct_fields(
        airport_code=StringType(),
        airport_name=StringType(),
        area_name=StringType(),
        hub_class=StringType(),
    )
)

CARRIERS = StructType(
    _struct_fields(
        carrier_code=StringType(), carrier_name=StringType(), carrier_type=StringType()
    )
)

TABLES = {
    "flights": FLIGHTS,
    "flight_csv_lines": FLIGHT_CSV_LINES,
    "flight_corrections": FLIGHT_CORRECTIONS,
    "flight_events": FLIGHT_EVENTS,
    "flight_schedule": FLIGHT_SCHEDULE,
    "airports": AIRPORTS,
    "carriers": CARRIERS,
}
