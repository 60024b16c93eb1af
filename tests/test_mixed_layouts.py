"""Tests for directories with mixed CSV layouts and for line numbering. All files and malformed lines are synthetic."""

import gzip

import pytest

from ontime import cli
from ontime.jobs.csv_load import accepted_records, quarantined_records
from ontime.jobs.delay_reports import read_published_measures
from ontime.jobs.mixed_load import run_mixed_load
from ontime.schema import FLIGHT_RECORD
from ontime.sources.flight_csv import read_numbered_lines
from ontime.sources.records import (
    Layout,
    detect_layout,
    read_first_records,
    read_records,
)
from tests.support import DEFAULT_FLIGHT, make_csv_record, collect_sorted_rows, settings

STANDARD = FLIGHT_RECORD.names
LAYOUTS = {
    "a standard.csv": STANDARD,
    "b swapped 5%.csv": [*STANDARD[:5], "arr_delay", "dep_delay", *STANDARD[7:]],
    "c wider.csv.gz": ["year", *STANDARD],
    "d narrow.csv": STANDARD[8::-1],
}
FLIGHT = DEFAULT_FLIGHT | {"dep_delay": 1, "arr_delay": 99, "year": 2024}


@pytest.fixture
def delivery(tmp_path):
    """Write a CSV per layout (header, 1-minute-late flight, repeated header, malformed line) plus a headerless CSV."""
    (tmp_path / "csv").mkdir()
    for name, columns in LAYOUTS.items():
        header = ",".join(columns)
        record = ",".join(str(FLIGHT.get(column, "")) for column in columns)
        content = "\r\n".join([header.upper(), record, header, "stray"]).encode(
            "utf-8-sig"
        )
        (tmp_path / "csv" / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    (tmp_path / "csv" / "e headerless.csv").write_text(make_csv_record(**FLIGHT))
    return str(tmp_path / "csv")


def run(spark, *args):
    cli.run(spark, cli.parse_arguments(list(map(str, args))))


def test_reports_and_training_use_per_file_headers(spark, delivery, tmp_path):
    assert detect_layout(spark, delivery) is Layout.MIXED
    malformed = (None, None)
    valid = ("AAA", 1)
    columns = ("origin", "dep_delay")
    assert (
        collect_sorted_rows(read_records(spark, delivery, Layout.MIXED), *columns)
        == [malformed] * 4 + [valid] * 5
    )
    assert collect_sorted_rows(
        read_first_records(spark, delivery, Layout.MIXED, 3), *columns
    ) == [malformed, valid, valid]
    run(spark, "reports", "--input", delivery, "--output", tmp_path)
    assert ("top_carriers", "C1", 1) in collect_sorted_rows(
        read_published_measures(spark, str(tmp_path))
    )


@pytest.mark.parametrize("job", [("load", "--csv"), ("stream-load", "--landing")])
def test_load_jobs_use_per_file_headers(spark, delivery, tmp_path, job):
    run(spark, *job, delivery, "--output", tmp_path)
    assert (
        collect_sorted_rows(
            accepted_records(spark, str(tmp_path)), "dep_delay", "arr_delay"
        )
        == [(1, 99)] * 5
    )
    quarantined = collect_sorted_rows(
        quarantined_records(spark, str(tmp_path)), "file_name", "line_text"
    )
    assert quarantined == [(name, "stray") for name in LAYOUTS]


def test_audit_attributes_duplicate_to_later_file_regardless_of_size(
    spark, delivery, tmp_path
):
    (tmp_path / "csv" / "e headerless.csv").write_text(
        make_csv_record(**FLIGHT) + "\n" * 5000
    )
    run(spark, "audit", "--csv", delivery, "--output", tmp_path)
    audit_df = spark.read.parquet(f"{tmp_path}/csv_load_audit")
    audit_rows = collect_sorted_rows(
        audit_df, "file_name", "header_lines", "accepted", "repeated"
    )
    assert audit_rows == [
        *((name, 2, 1, 0) for name in LAYOUTS),
        ("e headerless.csv", 0, 1, 1),
    ]


def test_load_reports_every_file_and_rejects_file_without_date_column(
    spark, delivery, tmp_path, caplog
):
    for _rerun in range(2):
        report = {
            row.file_name: tuple(row)[1:]
            for row in run_mixed_load(spark, delivery, str(tmp_path)).collect()
        }
        assert report["c wider.csv.gz"] == (False, ["year"], [], 4, 1, 1, 2)
        assert report["d narrow.csv"] == (False, [], STANDARD[9:], 4, 1, 1, 2)
        assert report["e headerless.csv"] == (True, [], [], 1, 0, 0, 1)
        assert (
            collect_sorted_rows(
                quarantined_records(spark, str(tmp_path), "line_number"), "line_number"
            )
            == [(4,)] * 4
        )
    assert "Refused e headerless.csv" in caplog.text


@pytest.mark.parametrize("bytes_per_task", ["700", "128m"])
def test_line_ids_are_ordered_by_file_name_and_line_number(
    spark, tmp_path, bytes_per_task
):
    line_counts = {"a.csv": 10, "b.csv": 900, "c.csv": 50}
    for name, count in line_counts.items():
        (tmp_path / name).write_text("".join(f"{i + 1}\n" for i in range(count)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": bytes_per_task}):
        lines = collect_sorted_rows(
            read_numbered_lines(spark, str(tmp_path)),
            "line_id",
            "file_name",
            "line_number",
            "line_text",
        )
    expected = [
        (name, i + 1, str(i + 1))
        for name, count in line_counts.items()
        for i in range(count)
    ]
    assert lines == [(line_id, *row) for line_id, row in enumerate(expected, 1)]


@pytest.mark.parametrize("layout", [Layout.STANDARD, Layout.HEADER])
def test_read_first_records_follows_file_order_with_uneven_file_sizes(
    spark, tmp_path, layout
):
    for name, distances in {
        "a.csv": range(10),
        "b.csv": range(10, 60),
        "c.csv": range(60, 560),
    }.items():
        (tmp_path / name).write_text(
            "\n".join(
                [",".join(STANDARD), *(make_csv_record(distance=d) for d in distances)]
            )
        )
    assert collect_sorted_rows(
        read_first_records(spark, str(tmp_path), layout, 30), "distance"
    ) == [(d,) for d in range(30)]
