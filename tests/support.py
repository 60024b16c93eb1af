"""Helpers for building small test tables and comparing results."""

import io
import math
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ontime.schema import (
    FLIGHT_CORRECTIONS,
    FLIGHT_CSV_LINES,
    FLIGHT_EVENTS,
    FLIGHT_RECORD,
    FLIGHTS,
    TABLES,
)
from ontime.sources.tables import table_location

NAN = math.nan
NOON = datetime(2024, 12, 2, 12)

DEFAULT_FLIGHT = {
    "fl_date": datetime(2024, 5, 6),
    "op_unique_carrier": "C1",
    "origin": "AAA",
    "dest": "BBB",
    "crs_dep_time": 900,
    "dep_delay": 0.0,
    "arr_delay": 0.0,
    "air_time": 60,
    "distance": 400,
    "tail_num": "T1",
}


def make_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_flights_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    """Build one flight per mapping of column overrides, applied to ``DEFAULT_FLIGHT``, with IDs starting at 1."""
    rows = (
        {"flight_id": flight_id, **DEFAULT_FLIGHT, **override}
        for flight_id, override in enumerate(overrides, start=1)
    )
    return make_df(spark, rows, FLIGHTS)


def make_corrections_df(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    rows = (
        {**DEFAULT_FLIGHT, "issued_at": NOON, "is_deleted": False, **override}
        for override in overrides
    )
    return make_df(spark, rows, FLIGHT_CORRECTIONS)


def make_lines_df(
    spark: SparkSession, *lines: str, file_name: str = "a.csv"
) -> DataFrame:
    rows = (
        {"line_id": line_id, "file_name": file_name, "line_text": line}
        for line_id, line in enumerate(lines, 1)
    )
    return make_df(spark, rows, FLIGHT_CSV_LINES)


def make_csv_record(**overrides: object) -> str:
    """Return the default flight as a CSV line, overriding the given fields with raw text."""
    values = {**DEFAULT_FLIGHT, **overrides}
    return ",".join(str(values.get(name, "")) for name in FLIGHT_RECORD.names)


def make_event(
    event_id: int, event_type: str, minute: float, late_by: float = 0, **columns: object
) -> dict:
    """Build a flight event that occurs ``minute`` minutes after noon and is received ``late_by`` minutes later."""
    event_time = NOON + timedelta(minutes=minute)
    defaults = {"flight_id": 1, "origin": "AAA", "delay_minutes": 20.0}
    timestamps = {
        "event_time": event_time,
        "received_at": event_time + timedelta(minutes=late_by),
    }
    return {
        "event_id": event_id,
        "event_type": event_type,
        **timestamps,
        **defaults,
        **columns,
    }


def make_events_df(spark: SparkSession, *events: Mapping) -> DataFrame:
    return make_df(spark, events, FLIGHT_EVENTS)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_location(data_dir, name)}')"
            )
        return pa.table(conn.sql(statement))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, selecting only ``columns`` if given."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_columns = sorted(
        actual.schema.names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for left, right in zip(
        collect_sorted_rows(actual, *sort_columns),
        collect_sorted_rows(expected, *sort_columns),
    ):
        assert left == right or all(map(_values_equal, left, right)), (
            sort_columns,
            left,
            right,
        )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_broadcast_rows(df: DataFrame) -> int:
    """Execute the query and return the row count of its largest broadcast table."""
    df.collect()
    row_counts = re.findall(
        r"BroadcastQueryStage.*rowCount=([\d.E+]+)", _capture_explain(df)
    )
    return max((int(float(count)) for count in row_counts), default=0)


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total row count across its shuffle stages."""
    df.collect()
    return sum(
        int(float(count))
        for count in re.findall(
            r"ShuffleQueryStage.*rowCount=([\d.E+]+)", _capture_explain(df)
        )
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _capture_explain(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _sort_key(row: tuple) -> tuple:
    return tuple(
        (0, 0) if value is None else (2, 0) if _is_nan(value) else (1, value)
        for value in row
    )


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            _is_nan(left) and _is_nan(right)
        )
    return left == right


def _is_nan(value: object) -> bool:
    return isinstance(value, float) and math.isnan(value)
