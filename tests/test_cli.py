"""Tests that every job can be run from the command line."""

import shlex
import shutil
from contextlib import nullcontext
from pathlib import Path

import pytest

from ontime import cli
from ontime.catalog import get_all_queries
from ontime.jobs.backfill import MonthlyRanking
from ontime.jobs.corrections import FlightTable
from ontime.jobs.origin_figures import OriginMetrics
from ontime.sources.flight_csv import write_lines
from ontime.sources.tables import read_table


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    write_lines(read_table(spark, awkward_dir, "flight_csv_lines"), f"{tmp_path}/csv")
    paths = {"data": awkward_dir, "csv": tmp_path / "csv", "out": tmp_path / "out"}
    for table in (
        "flights",
        "flight_corrections",
        "flight_events",
        "flight_schedule",
        "airports",
        "carriers",
    ):
        paths[table] = tmp_path / table
        paths[table].mkdir()
        shutil.copy(f"{awkward_dir}/{table}.parquet", paths[table])
    return lambda command: cli.run(
        spark,
        cli.parse_arguments([arg.format(**paths) for arg in shlex.split(command)]),
    )


@pytest.mark.parametrize("records", ["{csv}", "{flights}"])
def test_reports_can_be_published_and_charted(run, capsys, records):
    run("reports --output {out} --input " + records)
    run("chart-data --reports {out}")
    assert "Medium Haul (500-2000 mi)" in capsys.readouterr().out


def test_models_can_be_trained_scored_and_exported(run, spark, tmp_path, capsys):
    run("smoke-train --input {csv} --limit 500")
    assert "|random_forest      |500 " in capsys.readouterr().out
    run("train --input {csv} --output {out} --hour-from crs_dep_time --strict-holdout")
    run("score --model {out}/random_forest --schedule {flight_schedule} --output {out}")
    run(
        "stream-score --model {out}/random_forest --landing {flight_schedule} --output {out}"
    )
    run("export-model --model {out}/random_forest --output {out}")
    batch_scores, stream_scores = (
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name in ("predictions", "schedule_scores")
    )
    assert (
        batch_scores.count() == 150
        and batch_scores.exceptAll(stream_scores.select(batch_scores.columns)).isEmpty()
    )


def test_incremental_jobs_update_stored_tables(run, spark, tmp_path):
    for job in ("merge-corrections --compact", "refresh-origins"):
        run(
            job
            + " --flights {flights} --corrections {flight_corrections} --output {out}"
        )
    run("backfill --flights {flights} --output {out} --months 2024-06-15")
    assert len(MonthlyRanking(spark, f"{tmp_path}/out").complete_months()) == 1
    run("backfill --flights {flights} --output {out}")
    for table_cls in (FlightTable, OriginMetrics, MonthlyRanking):
        assert table_cls(spark, f"{tmp_path}/out").read().count() > 10


@pytest.mark.parametrize(
    ("line", "table"),
    [
        ("load --csv {csv}", "flight_records"),
        ("audit --csv {csv}", "csv_load_audit"),
        ("clean --flights {flights}", "clean_flights"),
        (
            "repair --flights {flights} --airports {airports} --carriers {carriers}",
            "repair_log",
        ),
        ("year-over-year --before {csv} --input {flights}", "year_over_year"),
        ("train-portable --flights {flights}", "random_forest"),
        ("export-routes --flights {flights}", "route_report"),
        ("query top_carriers --data {data}", "top_carriers"),
        ("stream-load --landing {csv}", "flight_records"),
        ("stream-reports --landing {flights}", "hourly_delays"),
        (
            "restate-reports --flights {flights} --corrections {flight_corrections}",
            "distance_rate",
        ),
        (
            "stream-corrections --landing {flight_corrections} --flights {flights}",
            "current_flights/changes",
        ),
        ("stream-status --landing {flight_events}", "flight_status"),
        ("stream-congestion --landing {flight_events}", "origin_congestion"),
        ("stream-matches --landing {flight_events}", "departure_arrival_matches"),
        ("stream-episodes --landing {flight_events}", "delay_episodes"),
        ("stream-alerts --landing {flight_events} --flights {flights}", "delay_alerts"),
    ],
)
def test_job_writes_output_table(run, tmp_path, line, table):
    run(line + " --output {out}")
    assert list((tmp_path / "out" / table).rglob("part-*"))


def test_unknown_query_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "nonsense", "--data", "in", "--output", "out"])
    assert "top_carriers" in capsys.readouterr().err


def test_user_error_exits_with_message(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _name: nullcontext(spark))
    with pytest.raises(
        SystemExit, match="ontime chart-data: Report folder .*top_carriers is missing"
    ):
        cli.main(["chart-data", "--reports", str(tmp_path)])


def test_every_query_is_documented():
    query_docs = (Path(__file__).parent.parent / "docs/queries.md").read_text()
    assert [
        name for name in get_all_queries() if f"| `{name}` |" not in query_docs
    ] == []
