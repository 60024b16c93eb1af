"""Train/test splits and cross-validation folds."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.functions.delays import is_delayed, minutes_or_zero
from ontime.functions.draws import SEED, seeded_uniform
from ontime.functions.measures import sum_columns
from ontime.ml.examples import DELAYED, INPUTS, MINUTES, WEIGHT
from ontime.plans.cleaning import filter_complete_routes

TRAIN = "train"
TEST = "test"
TRAIN_SHARE = 0.8
FOLDS = 3

# Last calendar month included in the training set of a time-based split.
LAST_HISTORY_MONTH = 9


def flight_split_random(seed: int = SEED) -> Column:
    """Return a flight's uniform random value for splitting, identical across duplicates and clusters."""
    return seeded_uniform("flight_id", "split", seed)


def assign_split(random_value: Column) -> Column:
    """Map a uniform random value to the ``side`` column (train or test)."""
    return F.when(random_value < TRAIN_SHARE, TRAIN).otherwise(TEST).alias("side")


def assign_fold(random_value: Column) -> Column:
    """Map a uniform random value to the zero-based ``fold`` column."""
    return F.floor(random_value * FOLDS).cast("int").alias("fold")


def assign_training_fold(random_value: Column) -> Column:
    """Return the ``fold`` column for rows that :func:`assign_split` assigns to training; null for test rows."""
    return F.when(
        random_value < TRAIN_SHARE, assign_fold(random_value / TRAIN_SHARE)
    ).alias("fold")


def aggregate_by_split(df: DataFrame, *group_cols: str, seed: int = SEED) -> DataFrame:
    """Aggregate by ``group_cols``, ``side``, ``fold`` and model inputs, for records with no ID to hash.

    Records with the same inputs and delay are interchangeable to the models, so only their counts are
    allocated to splits. Allocation uses systematic sampling, with an offset from a seeded hash of the shared
    values. Every record keeps the usual split probabilities, regardless of input order or partitioning.
    """
    counts = df.groupBy(
        *group_cols, *INPUTS, minutes_or_zero("dep_delay").alias("dep_delay")
    ).count()
    offset = seeded_uniform("likeness", "split", seed)
    bounds = [TRAIN_SHARE * fold / FOLDS for fold in range(FOLDS)] + [TRAIN_SHARE, 1.0]
    cumulative_counts = [
        F.ceil(bound * F.col("count") - offset) for bound in bounds[:-1]
    ] + [F.col("count")]
    allocations = (
        F.struct(F.lit((low + high) / 2).alias("draw"), (end - start).alias(WEIGHT))
        for (low, high), (start, end) in zip(
            pairwise(bounds), pairwise(cumulative_counts)
        )
    )
    weight = F.col(WEIGHT)
    random_value = F.col("draw")
    return (
        counts.withColumn("likeness", F.xxhash64(*INPUTS, "dep_delay"))
        .select("*", F.inline(F.array(*allocations)))
        .where(weight > 0)
        .withColumns(
            {
                DELAYED: weight * is_delayed().cast("int"),
                MINUTES: weight * F.col("dep_delay"),
            }
        )
        .groupBy(
            *group_cols,
            assign_split(random_value),
            assign_training_fold(random_value),
            *INPUTS
        )
        .agg(*sum_columns(WEIGHT, DELAYED, MINUTES))
    )


def assign_split_by_month() -> Column:
    """Return the ``side`` column: train for the earlier calendar months, test for the later ones."""
    return (
        F.when(F.month("fl_date") <= LAST_HISTORY_MONTH, TRAIN)
        .otherwise(TEST)
        .alias("side")
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.where(F.col("side") == split)


def train_test_split(flights: DataFrame, seed: int = SEED) -> DataFrame:
    """Return the row count, split and fold (training only) for each flight with complete route codes."""
    random_value = flight_split_random(seed)
    return (
        filter_complete_routes(flights)
        .groupBy("flight_id")
        .agg(F.count("*").alias("copies"))
        .select("*", assign_split(random_value), assign_training_fold(random_value))
    )
