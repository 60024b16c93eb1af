"""Tests that semi and anti joins are exact, whether they broadcast the keys or only a filter built from them."""

import pytest

from ontime.operators.joins import semi_join_keys, anti_join_keys
from ontime.operators.materialize import measure
from ontime.settings import MAX_BROADCAST_BYTES
from tests.support import make_df, collect_sorted_rows, settings

FACT_ROWS = [(code, id_) for code in (None, "a") for id_ in (None, *range(-300, 300))]
LOOKUP_KEYS = FACT_ROWS[::7]


@pytest.fixture(params=["0", "640", "6400", "1000000"])
def facts_and_keys(spark, request):
    """Yield facts and lookup keys under size limits ranging from a saturated filter to a full key broadcast.

    The keys include nulls, duplicates and an unmatched key, and use a narrower ID type than the facts.
    """

    def make_keys_df(pairs, id_type):
        return make_df(
            spark,
            ({"code": code, "id": id_} for code, id_ in pairs),
            f"code string, id {id_type}",
        )

    with settings(spark, {MAX_BROADCAST_BYTES: request.param}):
        yield make_keys_df(FACT_ROWS, "bigint"), measure(
            make_keys_df([*LOOKUP_KEYS, *LOOKUP_KEYS, ("b", 1)], "int")
        )


def test_anti_join_returns_exactly_the_unmatched_rows(facts_and_keys):
    assert collect_sorted_rows(anti_join_keys(*facts_and_keys)) == [
        fact for fact in FACT_ROWS if fact not in LOOKUP_KEYS
    ]


def test_semi_join_returns_exactly_the_matched_rows(facts_and_keys):
    assert collect_sorted_rows(semi_join_keys(*facts_and_keys)) == LOOKUP_KEYS
