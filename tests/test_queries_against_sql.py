"""Verify that every query with a reference SQL statement returns the same rows as that statement."""

import pytest

from ontime.catalog import get_all_queries, get_query_sql
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_SQL = [
    query for query in get_all_queries().values() if get_query_sql(query)
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), run_sql(get_query_sql(query), data_dir))


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_with_skew_handling_and_no_broadcasts(
    spark, awkward_dir, query
):
    assert_same_rows(
        query(spark, awkward_dir), run_sql(get_query_sql(query), awkward_dir)
    )
