"""Reruns overwrite previous output, but never the job's input or unrelated files."""

import pytest

from ontime.errors import OutputInUseError
from ontime.jobs.backfill import MonthlyRanking
from ontime.jobs.exports import export_route_report, publish_clean_flights
from ontime.ml.models import fit_logistic_baseline
from ontime.sources.tables import publish_table
from tests.support import make_flights_df, collect_sorted_rows

WRITERS = {
    "clean_flights": publish_clean_flights,
    "route_report": export_route_report,
    "by_origin": lambda flights, output: publish_table(
        flights, output, "by_origin", ["origin"]
    ),
    "predictor": lambda flights, output: fit_logistic_baseline(flights).save(output),
    "monthly_top_carriers/month_start=2024-05-01": (
        lambda flights, output: MonthlyRanking(flights.sparkSession, output).backfill(
            flights
        )
    ),
}


@pytest.fixture
def flights(spark):
    return make_flights_df(spark, {}, {"dep_delay": 30.0})


@pytest.mark.parametrize("folder", WRITERS)
def test_refuses_to_overwrite_folder_with_unrelated_files(flights, tmp_path, folder):
    (tmp_path / folder).mkdir(parents=True)
    (tmp_path / folder / "data.txt").write_text("kept")
    with pytest.raises(OutputInUseError, match="data.txt"):
        WRITERS[folder](flights, str(tmp_path))
    assert [file.read_text() for file in (tmp_path / folder).iterdir()] == ["kept"]


def test_refuses_to_overwrite_file_at_table_path(flights, tmp_path):
    (tmp_path / "clean_flights").write_text("kept")
    with pytest.raises(OutputInUseError):
        publish_clean_flights(flights, str(tmp_path))
    assert (tmp_path / "clean_flights").read_text() == "kept"


@pytest.mark.parametrize("spelling", ["{}", "file:{}", "{}/elsewhere/.."])
def test_refuses_to_overwrite_input_table(flights, tmp_path, spelling):
    output = f"{tmp_path}/résultats 100%"
    published_df = publish_table(flights, output, "table")
    with pytest.raises(OutputInUseError, match="input"):
        publish_table(
            published_df.where("dep_delay > 0"), spelling.format(output), "table"
        )
    assert collect_sorted_rows(published_df, "flight_id") == [(1,), (2,)]


@pytest.mark.parametrize("divided_by", [(), ("flight_id",)])
def test_overwrites_previous_output_when_input_is_in_sibling_folder(
    flights, tmp_path, divided_by
):
    source_df = publish_table(flights, str(tmp_path), "table_source")
    for df in (source_df.limit(0), source_df, source_df.where("flight_id = 2")):
        published_df = publish_table(df, str(tmp_path), "table", divided_by)
    assert collect_sorted_rows(published_df, "flight_id") == [(2,)]
