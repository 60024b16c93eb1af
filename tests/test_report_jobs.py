"""Tests for the output of the load, report and export jobs. Malformed lines and folders are synthetic."""

import csv
import logging
from datetime import date, datetime
from pathlib import Path

import pytest

from ontime.errors import ReportFolderError
from ontime.functions.schedule import month_start
from ontime.jobs.backfill import MonthlyRanking
from ontime.jobs.chart_data import build_chart_data
from ontime.jobs.csv_load import accepted_records, quarantined_records, run_csv_load
from ontime.jobs.delay_reports import run_delay_reports
from ontime.jobs.exports import export_route_report, publish_clean_flights
from ontime.schema import FLIGHT_RECORD
from ontime.sources.folders import Folder
from ontime.sources.tables import publish_table, read_flights
from tests.support import (
    NAN,
    make_csv_record,
    make_flights_df,
    make_lines_df,
    collect_sorted_rows,
)


def read_published_lines(folder: Path) -> list[list[str]]:
    return [
        line
        for part_file in sorted(folder.glob("part-*"))
        for line in csv.reader(part_file.read_text().splitlines())
    ]


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
    return str(folder)


def test_delay_reports_log_progress_and_overwrite_four_sorted_reports(
    spark, tmp_path, caplog
):
    records = [
        ",".join(FLIGHT_RECORD.names),
        make_csv_record(dep_delay=20, crs_dep_time=1000, nas_delay=20),
        make_csv_record(
            dep_delay=90, op_unique_carrier=" C2", distance=900, weather_delay=80
        ),
        make_csv_record(dep_delay="n/a"),
    ]
    input_dir = write_files(tmp_path / "in", {"a.csv": "\n".join(records)})
    output_dir = write_files(
        tmp_path / "out", {"hourly_delays/part-old.csv": "stale", "notes.txt": "kept"}
    )
    with caplog.at_level(logging.INFO, "ontime"):
        run_delay_reports(spark, input_dir, output_dir)

    published = {
        folder.name: read_published_lines(folder)
        for folder in Path(output_dir).iterdir()
        if folder.is_dir()
    }
    assert published == {
        "top_carriers": [
            ["op_unique_carrier", "AVG_DEP_DELAY_MIN", "TOTAL_DELAYED_FLIGHTS"],
            [" C2", "90.0", "1"],
            ["C1", "20.0", "1"],
        ],
        "hourly_delays": [["DEP_HOUR", "DELAY_COUNT"], ["9", "1"], ["10", "1"]],
        "distance_rate": [
            ["DISTANCE_GROUP", "TOTAL_DELAYED", "TOTAL_FLIGHTS", "DELAY_RATE"],
            ["Medium Haul (500-2000 mi)", "1", "1", "100.0"],
            ["Short Haul (< 500 mi)", "1", "2", "50.0"],
        ],
        "delay_cause_breakdown": [
            ["PRIMARY_DELAY_CAUSE", "TOTAL_DELAY_MINUTES"],
            ["Weather", "80.0"],
            ["NAS (System)", "20.0"],
        ],
    }
    assert (tmp_path / "out/notes.txt").exists()
    raw_schema, cleaned_schema, count_message, *previews = caplog.messages
    assert "tail_num" in raw_schema and "tail_num" not in cleaned_schema
    assert "Read 3 records" in count_message and len(previews) == 4


class TestChartData:
    HOURLY = {
        "hourly_delays/part-0.csv": "DEP_HOUR,DELAY_COUNT\n10,1\n,4\n",
        "hourly_delays/part-1.csv": "dep_hour,delay_count\n9,2\n",
        "hourly_delays/_SUCCESS": "",
        "hourly_delays/.stray.crc": "not a report",
    }
    BROKEN = {
        "top_carriers/_SUCCESS": "",
        "distance_rate/part-0.csv": "some,other,table,entirely\na,1,2,3\n",
    }

    def test_error_lists_every_invalid_folder(self, spark, tmp_path):
        with pytest.raises(ReportFolderError) as exc_info:
            build_chart_data(spark, write_files(tmp_path, self.HOURLY | self.BROKEN))
        assert "top_carriers holds no data" in str(exc_info.value)
        assert "distance_rate cannot be read" in str(exc_info.value)
        assert "delay_cause_breakdown is missing" in str(exc_info.value)

    def test_skip_broken_charts_valid_folders_without_modifying_files(
        self, spark, tmp_path, caplog
    ):
        reports_dir = write_files(tmp_path, self.HOURLY | self.BROKEN)
        mtimes_before = get_file_mtimes(tmp_path)
        chart_df = build_chart_data(spark, reports_dir, skip_broken=True)
        assert collect_sorted_rows(chart_df, "position", "label", "value") == [
            (1, None, 4),
            (2, "9", 2),
            (3, "10", 1),
        ]
        assert caplog.text.count("Skipping a chart") == 3
        assert get_file_mtimes(tmp_path) == mtimes_before


def test_load_partitions_accepted_records_by_month_and_quarantines_invalid_records(
    spark, tmp_path
):
    bad_number_line = make_csv_record(air_time="15 min")
    lines_df = make_lines_df(
        spark,
        "fl_date",
        make_csv_record(),
        make_csv_record(fl_date="2023-01-09"),
        "",
        "stray",
        bad_number_line,
    )
    for _ in range(2):
        run_csv_load(lines_df, str(tmp_path))
        assert collect_sorted_rows(
            accepted_records(spark, str(tmp_path)), "line_id"
        ) == [(2,), (3,)]
        assert collect_sorted_rows(quarantined_records(spark, str(tmp_path))) == [
            (5, "a.csv", "stray", "wrong_field_count"),
            (6, "a.csv", bad_number_line, "bad_number"),
        ]
    month_partitions = Folder(
        spark, f"{tmp_path}/flight_records/status=accepted"
    ).entries()
    assert month_partitions == ["month_start=2023-01-01", "month_start=2024-05-01"]


def test_clean_flights_accepts_uppercase_columns_and_missing_identifiers(
    spark, tmp_path
):
    publish_clean_flights(make_flights_df(spark, {}, {}, {}), str(tmp_path))
    flights_df = make_flights_df(spark, {"dep_delay": NAN}).drop("tail_num")
    cleaned_df = publish_clean_flights(
        flights_df.toDF(*map(str.upper, flights_df.columns)), str(tmp_path)
    )
    assert "fl_num" not in cleaned_df.columns
    assert collect_sorted_rows(cleaned_df, "flight_id", "dep_delay", "is_delayed") == [
        (1, 0, 0)
    ]


def test_route_export_writes_multiple_files_with_headers_and_overwrites_previous_export(
    spark, awkward_dir, tmp_path
):
    export_route_report(read_flights(spark, awkward_dir), str(tmp_path))
    part_files = list((tmp_path / "route_report").glob("part-*"))
    assert len(part_files) > 1 and all(
        part_file.read_text().startswith("origin,dest,") for part_file in part_files
    )
    assert collect_sorted_rows(
        export_route_report(make_flights_df(spark, {}), str(tmp_path)),
        "origin",
        "flights",
    ) == [("AAA", 1)]


class TestMonthlyRanking:
    JANUARY, FEBRUARY, APRIL = date(2024, 1, 1), date(2024, 2, 1), date(2024, 4, 1)

    @staticmethod
    def history(spark, delay_minutes):
        timestamps = [
            datetime(2024, 1, 31, 23, 59),
            datetime(2024, 2, 1),
            datetime(2024, 4, 30),
        ]
        return make_flights_df(
            spark,
            *(
                {"fl_date": timestamp, "dep_delay": delay_minutes}
                for timestamp in timestamps
            ),
        )

    def test_interrupted_backfill_resumes_and_skips_completed_months(
        self, spark, tmp_path, monkeypatch
    ):
        ranking = MonthlyRanking(spark, str(tmp_path))
        mark_complete = Folder.mark_complete

        def interrupt_at_february(folder):
            if folder.location.endswith("02-01"):
                raise KeyboardInterrupt
            mark_complete(folder)

        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(Folder, "mark_complete", interrupt_at_february)
            ranking.backfill(self.history(spark, 5.0))
        assert collect_sorted_rows(ranking.read(), "month_start") == [(self.JANUARY,)]
        assert ranking.backfill(self.history(spark, 5.0)) == [self.FEBRUARY, self.APRIL]
        assert ranking.backfill(self.history(spark, 5.0)) == []
        assert ranking.read().count() == 3

    def test_rerun_overwrites_only_requested_months_even_with_empty_result(
        self, spark, tmp_path
    ):
        ranking = MonthlyRanking(spark, str(tmp_path))
        ranking.backfill(self.history(spark, 5.0))
        january_partition = tmp_path / "monthly_top_carriers/month_start=2024-01-01"
        mtimes_before = get_file_mtimes(january_partition)
        ranking.rerun(self.history(spark, 50.0), [date(2024, 2, 14)])
        ranking.rerun(self.history(spark, 0.0), [self.APRIL])
        assert collect_sorted_rows(
            ranking.read(), "month_start", "avg_dep_delay_min"
        ) == [(self.JANUARY, 5), (self.FEBRUARY, 50)]
        assert get_file_mtimes(january_partition) == mtimes_before

    def test_sentinel_dates_get_separate_month_partitions(self, spark, tmp_path):
        sentinel_rows = (
            {"fl_date": timestamp, "dep_delay": 5.0}
            for timestamp in (datetime.min, datetime.max)
        )
        ranking = MonthlyRanking(spark, str(tmp_path))
        flights_df = make_flights_df(spark, *sentinel_rows)
        assert ranking.backfill(flights_df) == [date(1, 1, 1), date(9999, 12, 1)]
        assert ranking.backfill(flights_df) == [] and ranking.read().count() == 2

    def test_rerun_prunes_input_partitions_to_requested_months(self, spark, tmp_path):
        history_df = self.history(spark, 5.0).withColumn("month_start", month_start())
        partitioned_df = publish_table(
            history_df, str(tmp_path), "flights", ["month_start"]
        )
        for part_file in (tmp_path / "flights/month_start=2024-01-01").glob("part-*"):
            part_file.write_text("unreadable")
        ranking = MonthlyRanking(spark, str(tmp_path))
        ranking.rerun(partitioned_df, [self.APRIL])
        assert ranking.complete_months() == [self.APRIL]
