"""Materialize DataFrames to storage that survives executor loss, and measure their size."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from ontime.settings import shuffle_partitions
from ontime.sources.workspace import new_scratch_path, get_shared_folder

_SIZE = "materialized_size"
_WORD_BYTES = 8
_MIN_BYTES_PER_TASK = 1024 * 1024


@dataclass(frozen=True)
class Sized:
    """A DataFrame with measured upper bounds on its row count and size in bytes."""

    frame: DataFrame
    rows: int
    bytes: int

    def select(self, *columns: Column | str) -> "Sized":
        """Select or rename existing columns. The size bounds remain valid."""
        return replace(self, frame=self.frame.select(*columns))

    def where(self, condition: Column) -> "Sized":
        """Filter rows. The size bounds remain valid."""
        return replace(self, frame=self.frame.where(condition))


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared folder and return it with its lineage truncated."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_parquet(frame: DataFrame, label: str) -> DataFrame:
    """Materialize ``frame`` as Parquet, which is smaller than a :func:`checkpoint` and allows column pruning."""
    path = new_scratch_path(frame.sparkSession, label)
    frame.write.parquet(path, compression="zstd")
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def measure(frame: DataFrame) -> Sized:
    """Measure the size of a DataFrame that is cheap to rescan, such as a stored lookup table."""
    return Sized(frame, *frame.select(*_size_metrics(frame)).first())


def materialize(frame: DataFrame) -> Sized:
    """Checkpoint a DataFrame and measure its size during the write.

    A small result is coalesced to a partition count that suits its size, which avoids downstream shuffles.
    """
    observed = frame.observe(_SIZE, *_size_metrics(frame))
    checkpointed = checkpoint(observed)
    # An ``Observation`` would leave the session unserialisable, which breaks newly fitted MLlib models.
    metrics = observed._jdf.queryExecution().observedMetrics().apply(_SIZE)
    sized = Sized(checkpointed, rows=metrics.getLong(0), bytes=metrics.getLong(1))
    num_partitions = sized.bytes // _MIN_BYTES_PER_TASK + 1
    is_small = num_partitions < shuffle_partitions(frame.sparkSession)
    return (
        replace(sized, frame=sized.frame.coalesce(num_partitions))
        if is_small
        else sized
    )


def _size_metrics(frame: DataFrame) -> list[Column]:
    size_exprs = [
        expr
        for field in frame.schema
        for expr in _column_size_exprs(f"`{field.name}`", field.dataType)
    ]
    return [
        F.expr("count(*) AS rows"),
        F.expr(f"coalesce(sum(0L + {' + '.join(size_exprs)}), 0) AS bytes"),
    ]


def _column_size_exprs(name: str, data_type: DataType) -> list[str]:
    """Return SQL expressions that sum to a column's per-row size in bytes."""
    if isinstance(data_type, StructType):
        return [
            expr
            for field in data_type
            for expr in _column_size_exprs(f"{name}.`{field.name}`", field.dataType)
        ]
    if isinstance(data_type, ArrayType):
        item_size = " + ".join(_column_size_exprs("item", data_type.elementType))
        return [
            str(3 * _WORD_BYTES),
            f"coalesce(aggregate({name}, 0L, (total, item) -> total + {item_size}), 0)",
        ]
    if isinstance(data_type, (StringType, BinaryType)):
        return [str(2 * _WORD_BYTES), f"coalesce(octet_length({name}), 0)"]
    return [str(_WORD_BYTES)]
