"""Size thresholds that select an operator's execution strategy. They never affect results."""

from pyspark.sql import SparkSession

MAX_BROADCAST_BYTES = "spark.ontime.maxBroadcastBytes"
MAX_GROUP_ROWS = "spark.ontime.maxGroupRows"
MAX_HEAP_STATE_ROWS_PER_CORE = "spark.ontime.maxHeapStateRowsPerCore"
MAX_MODEL_TERMS = "spark.ontime.maxModelTerms"


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size at which a join side is broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 * 1024 * 1024)))


def max_step_broadcast_bytes(spark: SparkSession) -> int:
    """Return the memory limit per broadcast in a multi-step job, where several broadcasts are live at once."""
    return max_broadcast_bytes(spark) // 8


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows in a group that is sorted by a single task."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "250000"))


def max_heap_state_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows for which a replayed stream keeps its state on the executor heap."""
    return active_shuffle_cores(spark) * int(
        spark.conf.get(MAX_HEAP_STATE_ROWS_PER_CORE, "400000")
    )


def max_model_terms(spark: SparkSession) -> int:
    """Return the maximum number of terms for solving a regression directly rather than iteratively on the cluster."""
    return int(spark.conf.get(MAX_MODEL_TERMS, "2000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def active_shuffle_cores(spark: SparkSession) -> int:
    """Return the number of cores that a shuffle uses concurrently."""
    return min(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
