"""Tests for readers and writers. Malformed lines and files are synthetic."""

from datetime import datetime
from types import SimpleNamespace

import pytest
from hypothesis import example, given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ontime.errors import MissingSettingError
from ontime.jobs.csv_load import RECORDS_TABLE, run_csv_load
from ontime.schema import FLIGHT_RECORD
from ontime.sources.csv_folder import read_csv_folder, write_csv_folder
from ontime.sources.flight_csv import (
    parse_records,
    read_lines,
    validate_lines,
    write_lines,
)
from ontime.sources.keyed_table import KeyedTable
from ontime.sources.records import (
    Layout,
    detect_layout,
    read_first_records,
    read_records,
)
from ontime.sources.tables import read_table, table_location
from ontime.sources.workspace import get_shared_folder
from tests.support import (
    assert_same_rows,
    make_csv_record,
    make_df,
    make_lines_df,
    collect_sorted_rows,
)

HEADER = ",".join(FLIGHT_RECORD.names)


def test_validate_lines_applies_first_matching_rule(spark):
    expected_verdicts = {
        "": "blank",
        "   ": "blank",
        HEADER.upper(): "header",
        '"Fl_Date"': "header",
        "end of page": "wrong_field_count",
        make_csv_record(fl_date="never") + ",": "wrong_field_count",
        make_csv_record(fl_date=""): "bad_date",
        make_csv_record(fl_date="2023-02-29", distance="far"): "bad_date",
        make_csv_record(distance='"1,204"'): "bad_number",
        make_csv_record(distance="2147483648"): "bad_number",
        make_csv_record(dep_delay="NaN"): "bad_number",
        make_csv_record(
            distance="2147483647.9", dep_delay="  ", tail_num='"T1, swapped"'
        ): "accepted",
    }
    assert (
        dict(
            collect_sorted_rows(
                validate_lines(make_lines_df(spark, *expected_verdicts)),
                "line_text",
                "verdict",
            )
        )
        == expected_verdicts
    )


def test_parse_records_casts_fields_and_preserves_strings(spark):
    lines_df = make_lines_df(
        spark, HEADER, '" 2023-04-05 "," Z3","",,0059, -4.5 ,junk,-0.9'
    )
    parsed_df = parse_records(lines_df).select(FLIGHT_RECORD.names[:9])
    assert collect_sorted_rows(parsed_df) == [
        (datetime(2023, 4, 5), " Z3", None, None, 59, -4.5, None, 0, None)
    ]


def test_lines_round_trip_preserves_file_names(spark, awkward_dir, tmp_path):
    lines_df = read_table(spark, awkward_dir, "flight_csv_lines")
    write_lines(lines_df, str(tmp_path / "files"))
    assert_same_rows(
        read_lines(spark, str(tmp_path / "files")).drop("source"),
        lines_df.drop("line_id"),
    )


def test_read_lines_handles_special_file_names_bom_and_crlf(spark, tmp_path):
    (tmp_path / "may 100%+.csv").write_bytes(
        f"﻿{HEADER}\r\n{make_csv_record()}\r\n".encode()
    )
    lines_df = read_lines(spark, str(tmp_path)).drop("source")
    assert collect_sorted_rows(lines_df) == [
        ("may 100%+.csv", make_csv_record()),
        ("may 100%+.csv", HEADER),
    ]


@pytest.mark.parametrize(
    ("layout", "year"), [(Layout.HEADER, "2024"), (Layout.INFERRED, 2024)]
)
def test_resolves_columns_by_header(spark, tmp_path, layout, year):
    text = "Year,DISTANCE,Fl_Date,dep_delay\n2024,812.0,2024-03-10 02:30:00,n/a\n2024,,2024-03-11,7\n"
    (tmp_path / "export.csv").write_text(text)
    records_df = read_records(spark, str(tmp_path), layout)
    assert records_df.columns == ["Year", "distance", "fl_date", "dep_delay"]
    assert collect_sorted_rows(records_df) == [
        (year, None, datetime(2024, 3, 11), 7.0),
        (year, 812, datetime(2024, 3, 10, 2, 30), None),
    ]


@pytest.mark.parametrize(
    ("first_line", "layout"),
    [
        ("", Layout.STANDARD),
        (make_csv_record(), Layout.STANDARD),
        (HEADER.upper(), Layout.STANDARD),
        ('Year,"FL_DATE","DEP_DELAY"', Layout.HEADER),
        ("fl_date,dep_delay,origin", Layout.HEADER),
    ],
)
def test_detects_layout_from_first_line(spark, tmp_path, first_line, layout):
    (tmp_path / "export.csv").write_text(first_line)
    assert detect_layout(spark, str(tmp_path)) is layout


def test_csv_files_archive_and_loaded_table_return_same_records(
    spark, awkward_dir, tmp_path
):
    lines_df = read_table(spark, awkward_dir, "flight_csv_lines")
    write_lines(lines_df, f"{tmp_path}/files")
    run_csv_load(lines_df, str(tmp_path))
    archive_location = table_location(awkward_dir, "flight_csv_lines")
    for layout, location in {
        Layout.LINES: archive_location,
        Layout.TYPED: f"{tmp_path}/{RECORDS_TABLE}",
    }.items():
        assert detect_layout(spark, location) is layout
        records_df = read_records(spark, location, layout).select(FLIGHT_RECORD.names)
        assert_same_rows(records_df, read_records(spark, f"{tmp_path}/files"))


@pytest.mark.parametrize(("limit", "files_used"), [(2, 1), (8, 4), (99, 6)])
def test_first_records_come_from_the_first_files(spark, tmp_path, limit, files_used):
    for file_index in range(6):
        (tmp_path / f"part [{file_index}] 5%.csv").write_text(
            "\n".join([HEADER, *[make_csv_record(fl_num=file_index)] * 2])
        )
    records_df = read_first_records(spark, str(tmp_path), Layout.STANDARD, limit)
    assert collect_sorted_rows(records_df, "fl_num") == sorted(
        [(str(file_index),) for file_index in range(files_used)] * 2
    )


@hypothesis_settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(codes=st.lists(st.none() | st.text(' ,"\\\n\r\t#aé'), min_size=20, max_size=60))
@example(codes=[None, "", " ", "code", "null", "\\N", '""', "a\r\nb"])
def test_csv_folder_round_trips_arbitrary_strings(spark, tmp_path_factory, codes):
    location = str(tmp_path_factory.mktemp("export") / "report")
    report_df = make_df(
        spark,
        ({"code": code, "twin": code} for code in codes),
        "code string, twin string",
    )
    write_csv_folder(report_df, location)
    assert_same_rows(read_csv_folder(spark, location, report_df.schema), report_df)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(MissingSettingError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


class TestKeyedTable:
    @staticmethod
    def rows(spark, values):
        return make_df(
            spark,
            ({"key": key, "value": value} for key, value in values.items()),
            "key string, value int",
        )

    @pytest.mark.parametrize("compact_after", [2, 32])
    def test_upsert_keeps_latest_value_per_key(self, spark, tmp_path, compact_after):
        table = KeyedTable(spark, str(tmp_path), ["key"], compact_after)
        expected = {}
        for batch in (
            {"a": 1, None: 1},
            {"a": 2, "b": 2},
            {},
            {None: 4, "b": 4},
            {"b": 5},
        ):
            table.upsert(self.rows(spark, batch))
            expected |= batch
            assert_same_rows(table.read(), self.rows(spark, expected))
        table.compact()
        assert_same_rows(table.read(), self.rows(spark, expected))
        assert collect_sorted_rows(table.read(version=1)) == [
            (None, 1),
            ("a", 2),
            ("b", 2),
        ]

    @pytest.mark.parametrize("compact_after", [1, 32])
    def test_upsert_overwrites_existing_version(self, spark, tmp_path, compact_after):
        table = KeyedTable(spark, str(tmp_path), ["key"], compact_after)
        for version, batch in (
            (0, {"x": 0}),
            (0, {"a": 1}),
            (1, {"y": 0}),
            (1, {"b": 2}),
        ):
            table.upsert(self.rows(spark, batch), version)
        assert collect_sorted_rows(table.read()) == [("a", 1), ("b", 2)]

    def test_failed_upsert_preserves_previous_version(self, spark, tmp_path):
        table = KeyedTable(spark, str(tmp_path), ["key"])
        table.upsert(self.rows(spark, {"a": 1}))
        with pytest.raises(PySparkException, match="executor lost"):
            table.upsert(
                spark.range(2).select(
                    F.lit("a").alias("key"), F.raise_error("executor lost").cast("int")
                )
            )
        assert (table.version(), collect_sorted_rows(table.read())) == (0, [("a", 1)])

    def test_read_before_first_write_raises(self, spark, tmp_path):
        with pytest.raises(FileNotFoundError):
            KeyedTable(spark, str(tmp_path), ["key"]).read()


def test_compacts_small_upserts_without_rewriting_large_snapshot(spark, tmp_path):
    def list_versions(subdir):
        return sorted(
            int(folder.name.partition("=")[2])
            for folder in (tmp_path / subdir).iterdir()
        )

    def upsert(values, version):
        rows = ({"id": key, "value": value} for key, value in values.items())
        table.upsert(make_df(spark, rows, "id bigint, value bigint"), version)

    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=3)
    expected = {key: key**3 for key in range(50_000)}
    upsert(expected, 0)
    for version in range(1, 6):
        if version == 5:
            upsert({-1: 0}, version)
        changes = {None: version, 0: version, version: version}
        upsert(changes, version)
        expected |= changes
    assert (list_versions("snapshots"), list_versions("digests")) == ([0], [3, 5])
    assert dict(collect_sorted_rows(table.read())) == expected

    for version, changes in {
        6: {key: -(key**3) for key in range(10, 30_000)},
        7: {0: 7},
    }.items():
        upsert(changes, version)
        expected |= changes
        assert dict(collect_sorted_rows(table.read())) == expected
    assert list_versions("snapshots") == [0, 7]
    assert dict(collect_sorted_rows(table.read(4)))[None] == 4
