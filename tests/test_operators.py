"""Verify the generic operators against brute-force results on both their small-data and large-data code paths."""

import re
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from ontime.operators.batches import batch_by_time
from ontime.operators.conform import conform_to_schema
from ontime.operators.joins import join_distinct, join_lookup
from ontime.operators.materialize import materialize, measure
from ontime.operators.ordering import (
    distinct_in_order,
    in_order,
    max_of,
    min_of,
    row_count,
    sum_of,
)
from ontime.operators.pagerank import pagerank
from ontime.operators.quantiles import (
    split_into_quantile_bins,
    quantile,
    with_cumulative_counts,
)
from ontime.operators.range_counts import count_in_ranges
from ontime.operators.roc import auc_by_group, downsample_roc_steps, roc_steps
from ontime.operators.selection import filter_lowest_keys, deduplicate_by_key
from ontime.schema import FLIGHTS
from ontime.settings import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from tests.support import make_df, physical_plan, collect_sorted_rows, settings


@pytest.fixture(params=[False, True], ids=["small", "large"])
def is_large(request):
    if request.param:
        request.getfixturevalue("tight_limits")
    return request.param


def table(spark, schema, rows):
    column_names = [column.split()[0] for column in schema.split(", ")]
    return make_df(spark, (dict(zip(column_names, row)) for row in rows), schema)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized = materialize(
        spark.range(10).withColumn("text", F.repeat(F.lit("x"), 1000))
    )
    assert materialized.rows == 10 and 10_000 < materialized.bytes < 11_000
    leaf_node = (
        materialized.frame._jdf.queryExecution().analyzed().collectLeaves().head()
    )
    checkpoint_file = leaf_node.rdd().getCheckpointFile().get()
    assert spark.conf.get("spark.checkpoint.dir") in checkpoint_file


def test_join_lookup_is_null_safe_left_join(spark, is_large):
    facts_df = table(spark, "code string", [("hot",)] * 50 + [(None,), ("unlisted",)])
    lookup = measure(
        table(spark, "code string, size int", [("hot", 1), (None, 2), ("unused", 3)])
    )
    joined_df = join_lookup(facts_df, lookup, ["code"])
    assert ("BroadcastHashJoin" in physical_plan(joined_df)) != is_large
    assert collect_sorted_rows(joined_df) == [(None, 2)] + [("hot", 1)] * 50 + [
        ("unlisted", None)
    ]


def test_large_lookup_join_spreads_skewed_key_across_partitions(spark):
    facts_df = spark.range(1600, numPartitions=16).select(
        (F.col("id") * 0).alias("code")
    )
    with settings(
        spark,
        {
            MAX_BROADCAST_BYTES: "0",
            MAX_GROUP_ROWS: "500",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_df = join_lookup(
            facts_df, measure(spark.range(3).toDF("code")), ["code"]
        )
        partition_sizes = collect_sorted_rows(
            joined_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count(),
            "count",
        )
    assert max(partition_sizes) <= (800,)


@pytest.mark.parametrize("keys", [[], [2, 3, 8]])
def test_join_distinct_deduplicates_matches(spark, is_large, keys):
    facts_df = table(
        spark,
        "id int, name string",
        [(1, "a"), *[(2, None)] * 40, (3, "c"), (5, "e"), (9, "i")],
    )
    lookup = measure(
        table(spark, "id int, size int", [(key, 10 * key) for key in keys])
    )
    assert collect_sorted_rows(join_distinct(facts_df, lookup, "id")) == (
        [(2, None, 20), (3, "c", 30)] if keys else []
    )


def test_deduplicate_by_key_drops_duplicates_before_shuffle(spark):
    result = deduplicate_by_key(
        spark.range(900, numPartitions=3).select((F.col("id") % 2).alias("key")), "key"
    )
    assert collect_sorted_rows(result) == [(0,), (1,)]
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit .* Partial", physical_plan(result)
    )


@pytest.mark.parametrize("arrange", [in_order, distinct_in_order])
def test_running_aggregates_match_brute_force(spark, is_large, arrange):
    rng = Random(3)
    group_sizes = {"hot": 200, None: 40, "pair": 2, "single": 1}
    rows = [
        (name, step, rng.randrange(-9, 10))
        for name, size in group_sizes.items()
        for step in range(size)
    ]
    input_rows = rows + [rows[7]] * 100 if arrange is distinct_in_order else rows
    unordered_df = table(
        spark,
        "name string, step int, value int",
        rng.sample(input_rows, len(input_rows)),
    )
    ordered = arrange(unordered_df, ["name"], ["step"])
    result = ordered.with_preceding(
        place=row_count(), before=sum_of("value"), peak=max_of("value")
    )
    result = result.with_totals(total=sum_of("value"), low=min_of("value"))

    expected = set()
    for name, group in groupby(rows, key=lambda row: row[0]):
        values = [value for _, _, value in group]
        running_aggs = zip(
            values, accumulate(values, initial=0), [None, *accumulate(values, max)]
        )
        expected |= {
            (
                name,
                step,
                value,
                step,
                preceding_sum,
                preceding_max,
                sum(values),
                min(values),
            )
            for step, (value, preceding_sum, preceding_max) in enumerate(running_aggs)
        }
    actual = result.frame.collect()
    assert ordered.is_sliced == is_large
    assert len(actual) == len(rows) and set(map(tuple, actual)) == expected


@pytest.mark.parametrize(
    ("share", "expected"),
    [("1/10", 1), ("1/2", 2), ("51/100", 7), ("9/10", 7), ("1", 8)],
)
def test_quantile_returns_observed_value_without_interpolation(spark, share, expected):
    counts_df = table(
        spark, "value int, copies bigint", [(1, 1), (2, 4), (7, 4), (8, 1)]
    )
    assert (
        with_cumulative_counts(counts_df, [], "value", "copies")
        .select(quantile("value", Fraction(share)))
        .first()[0]
        == expected
    )


@pytest.mark.parametrize("flights", [3, 97])
def test_quantile_binning_splits_ties_and_duplicates_across_bins(
    spark, is_large, flights
):
    rng = Random(flights)
    rows = [
        (rng.choice([0.5, 0.5, rng.random()]), row_id, rng.randrange(2))
        for row_id in range(flights)
    ]
    rows = sorted(rows + [(0.5, -1, 1)] * (flights // 2))
    df = table(spark, "score double, id int, label int", rows)
    counts_df = df.groupBy("score").agg(
        F.count("*").alias("rows"), F.sum("label").alias("positives")
    )
    result = (
        split_into_quantile_bins(counts_df, df, "score", "id", "label", 10)
        .groupBy("band")
        .sum("rows", "positives")
    )

    by_bin = groupby(
        enumerate(rows), key=lambda indexed_row: 10 * indexed_row[0] // len(rows)
    )
    labels_by_bin = {
        bin_id: [label for _, (_, _, label) in group] for bin_id, group in by_bin
    }
    assert collect_sorted_rows(result) == [
        (bin_id, len(labels), sum(labels)) for bin_id, labels in labels_by_bin.items()
    ]


def test_auc_gives_ties_half_credit_and_does_not_overflow(spark, is_large):
    large_count = 10**12
    counts_df = table(
        spark,
        "name string, score double, positives bigint, negatives bigint",
        [
            ("mixed", 3, 1, 0),
            ("mixed", 2, 1, 1),
            ("mixed", 1, 0, 1),
            ("huge", 1, large_count, large_count),
            ("one class", 1, 4, 0),
        ],
    )
    result = auc_by_group(roc_steps(counts_df, ["name"]), ["name"])
    assert collect_sorted_rows(result, "name", "auc") == [
        ("huge", 0.5),
        ("mixed", 0.875),
        ("one class", None),
    ]


def test_downsampled_roc_preserves_auc_under_class_imbalance(spark):
    is_positive = F.col("id").between(4900, 4909).cast("bigint")
    counts_df = spark.range(5000).select(
        F.col("id").alias("score"), is_positive.alias("positives")
    )
    downsampled_df = downsample_roc_steps(
        roc_steps(counts_df.withColumn("negatives", 1 - F.col("positives"))), [], 50
    )
    assert downsampled_df.count() <= 50
    assert auc_by_group(downsampled_df, []).first().auc == pytest.approx(
        4900 / 4990, abs=2 / 50
    )


@pytest.mark.parametrize("count", [0, 1, 37, 100, 500])
@pytest.mark.parametrize("estimate", [1, 100, 10_000])
def test_filter_lowest_keys_is_exact_regardless_of_estimate(spark, count, estimate):
    duplicated_df = spark.range(100).union(spark.range(100))
    result = filter_lowest_keys(
        duplicated_df,
        F.col("id"),
        count,
        estimate,
        lambda fraction: int(100 * fraction),
    )
    assert collect_sorted_rows(result) == sorted(
        [(key,) for key in range(min(count, 100))] * 2
    )


@pytest.mark.parametrize(
    ("edges", "expected"),
    [
        ([], {}),
        ([("a", "b", 1), ("b", "a", 9)], {"a": 0.5, "b": 0.5}),
        (
            [("a", "b", 3), ("a", "c", 1)],
            {"a": 1 / 3.85, "b": 1.6375 / 3.85, "c": 1.2125 / 3.85},
        ),
    ],
    ids=["empty", "cycle", "dead ends"],
)
def test_pagerank_of_small_graphs(spark, edges, expected):
    ranks_df = pagerank(
        table(spark, "source string, target string, weight bigint", edges)
    )
    assert dict(collect_sorted_rows(ranks_df)) == pytest.approx(expected, abs=1e-8)


def test_batches_are_chronological_and_keep_equal_timestamps_together(spark):
    timestamps = [
        (datetime(2024, 3, 10) + timedelta(minutes=10 * (i // 2)),) for i in range(120)
    ]
    df = table(spark, "time timestamp_ntz", timestamps)
    batch_assignments = collect_sorted_rows(
        df.select("time", batch_by_time(df, "time", 3)).distinct()
    )
    assert [batch for _, batch in batch_assignments] == [0] * 20 + [1] * 20 + [2] * 20


def test_conform_to_schema_is_case_insensitive_and_nulls_failed_casts(spark):
    raw_df = table(
        spark,
        "DISTANCE string, Dep_Delay int, Note string",
        [("812.9", 3, "a"), ("n/a", None, "b")],
    )
    result = conform_to_schema(raw_df, FLIGHTS)
    assert result.dtypes == [
        ("distance", "int"),
        ("dep_delay", "double"),
        ("Note", "string"),
    ]
    assert collect_sorted_rows(result) == [(None, None, "b"), (812, 3.0, "a")]


def test_range_counts_match_brute_force(spark, is_large):
    rng = Random(4)
    points = [
        (rng.choice("ab"), point_id, rng.randrange(40), rng.randrange(9))
        for point_id in range(150)
    ]
    starts = [
        (rng.choice("abc"), range_id, rng.randrange(-5, 45)) for range_id in range(80)
    ]
    ranges = [
        (*start, start[2] + rng.randrange(40), rng.randrange(10)) for start in starts
    ]
    below_limit_by_range = {
        range_id: [
            y < limit
            for point_group, _, x, y in points
            if point_group == range_group and low <= x <= high
        ]
        for range_group, range_id, low, high, limit in ranges
    }
    result = count_in_ranges(
        table(spark, "name string, id int, x int, y int", points),
        table(spark, "name string, id int, x_from int, x_to int, y int", ranges),
        ["name"],
    )
    assert collect_sorted_rows(result) == [
        (range_id, len(flags), sum(flags))
        for range_id, flags in below_limit_by_range.items()
        if flags
    ]


def test_range_counts_sum_across_skewed_and_unskewed_buckets(spark):
    rng = Random(5)
    xs = [*range(-100, 100, 4), *[0] * 300]
    points = [(None, point_id, x, rng.randrange(9)) for point_id, x in enumerate(xs)]
    ranges = [
        (None, low, low, low + 10, rng.randrange(10)) for low in range(-100, 90, 3)
    ]
    with settings(spark, {MAX_GROUP_ROWS: "250"}):
        result = count_in_ranges(
            table(spark, "name string, id int, x int, y int", points),
            table(spark, "name string, id int, x_from int, x_to int, y int", ranges),
            ["name"],
        )
    below_limit_by_range = {
        low: [y < limit for _, _, x, y in points if low <= x <= high]
        for _, _, low, high, limit in ranges
    }
    assert collect_sorted_rows(result) == [
        (range_id, len(flags), sum(flags))
        for range_id, flags in below_limit_by_range.items()
    ]
