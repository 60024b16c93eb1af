"""Tests for the physical plan properties that determine how the analysis queries scale."""

import re

import pytest

from ontime.catalog import get_all_queries
from ontime.jobs.csv_load import classify_records
from ontime.ml import queries as ml
from ontime.plans import queries as plans
from ontime.sources.flight_csv import read_numbered_lines
from tests.support import make_csv_record, physical_plan, settings

JIT_METHOD_LIMIT = 8000

ANALYSIS_QUERIES = [
    query for query in get_all_queries().values() if query.__module__ == plans.__name__
]


@pytest.mark.parametrize("query", ANALYSIS_QUERIES)
def test_final_plans_have_no_python_udfs_cross_joins_or_repeated_scans(
    spark, awkward_dir, query
):
    """Check the final plan only; jobs triggered while building the query, such as skew detection, are not covered."""
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(query(spark, awkward_dir))
    assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoop", plan)
    scanned_tables = re.findall(r"FileScan parquet .*?/(flight\w*)\.parquet", plan)
    assert len(scanned_tables) == len(set(scanned_tables))


def test_top_carriers_uses_column_pruning_and_predicate_pushdown(spark, awkward_dir):
    plan = physical_plan(plans.top_carriers(spark, awkward_dir))
    assert "ReadSchema: struct<op_unique_carrier:string,dep_delay:double>" in plan
    assert "GreaterThan(dep_delay,0.0)" in plan and "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "query", [ml.attach_origin_avg, ml.feature_vectors, plans.primary_delay_cause]
)
def test_row_level_queries_do_not_shuffle_flights(spark, awkward_dir, query):
    assert "Exchange hashpartitioning" not in physical_plan(query(spark, awkward_dir))


@pytest.mark.parametrize("query", [plans.inbound_delay_carryover, plans.delay_chains])
def test_rotation_queries_shuffle_legs_once(spark, awkward_dir, query):
    assert physical_plan(query(spark, awkward_dir)).count("Exchange") == 1


def test_csv_validation_codegen_stays_below_jit_method_limit(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text(make_csv_record())
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        classify_records(read_numbered_lines(spark, str(tmp_path))).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_METHOD_LIMIT
    )


def test_worst_routes_applies_window_group_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        physical_plan(plans.worst_routes_per_carrier(spark, awkward_dir)),
    )


@pytest.mark.parametrize(
    ("query", "column", "falling"),
    [
        (plans.top_carriers, "avg_dep_delay_min", True),
        (plans.hourly_delays, "dep_hour", False),
        (plans.distance_rate, "delay_rate", True),
        (plans.delay_cause_breakdown, "total_delay_minutes", True),
    ],
)
def test_reports_have_expected_sort_order(spark, awkward_dir, query, column, falling):
    values = [row[column] for row in query(spark, awkward_dir).collect()]
    assert values == sorted(
        values, key=lambda value: (value is not None, value), reverse=falling
    )
