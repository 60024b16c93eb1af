"""Apply vectorised functions to a DataFrame's text column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ontime.llm.corpus import text_or_empty
from ontime.session import _add_package_to_worker_path

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 3 << 20
_BATCH_BYTES = 1 << 20

# Per-row overhead added to the text size, so that batches of empty strings are also bounded.
_ROW_BYTES = 256


class Ragged(NamedTuple):
    """Variable-length rows stored in a flat array: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split ``values`` into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def row_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each given position in ``values``."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def to_arrow(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), self.values)


def ragged_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> Ragged:
    """Build a ragged array whose row ``i`` has ``lengths[i]`` values from ``starts[i]`` in increments of ``step``."""
    sequence = Ragged.of_lengths(np.arange(lengths.sum()) * step, lengths)
    return Ragged(
        sequence.values + np.repeat(starts - sequence.offsets[:-1] * step, lengths),
        sequence.offsets,
    )


def as_ragged_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy byte view of a string or binary array, which must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def find_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Return ``(index, text)`` for each text containing an RE2 match. Matching runs in native code in linear time."""
    indices = pc.indices_nonzero(pc.match_substring_regex(texts, pattern))
    return zip(indices.to_pylist(), texts.take(indices).to_pylist())


def map_texts(
    df: DataFrame,
    batch_fn: Callable[..., Sequence],
    added_ddl: str,
    inputs: Sequence[str] = (),
    batch_bytes: int = _BATCH_BYTES,
) -> DataFrame:
    """Replace the ``text`` column with the columns returned by ``batch_fn(texts, *inputs)``, one row per input row.

    ``added_ddl`` is their DDL schema. Each call receives about ``batch_bytes`` of complete, non-null texts.
    """
    df = df.withColumn("text", text_or_empty())
    added_schema = StructType.fromDDL(added_ddl)
    arrow_types = to_arrow_schema(added_schema).types
    output_schema = StructType([*df.drop("text").schema, *added_schema])

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[row_slice]
                for row_slice in _batch_slices(batch["text"], batch_bytes)
            ):
                outputs = batch_fn(chunk["text"], *(chunk[name] for name in inputs))
                columns = [
                    pa.array(column, arrow_type)
                    for column, arrow_type in zip(outputs, arrow_types, strict=True)
                ]
                yield pa.record_batch(
                    [*chunk.drop_columns("text").columns, *columns],
                    names=output_schema.names,
                )

    return map_batches(df, process_partition, output_schema)


def map_text_to_score(
    spark: SparkSession, score_fn: Callable[[pa.Array], np.ndarray]
) -> Column:
    """Return a column with one score per text, batched as in :func:`map_texts`. Only the text is sent to Python."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    score_fn(texts[row_slice])
                    for row_slice in _batch_slices(texts, _BATCH_BYTES)
                ]
            )
        )

    configure_arrow_batch_size(spark)
    return F.arrow_udf(score_batch, "double")(text_or_empty())


def map_batches(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply a function from this package with ``mapInArrow``, after configuring the worker path and batch size."""
    configure_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(partition_fn, schema)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes unless the session already sets a size.

    Spark's default suits short rows. With documents, the JVM and Python buffers use hundreds of megabytes per task.
    """
    _add_package_to_worker_path(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, _ARROW_BATCH_BYTES)


def _batch_slices(texts: pa.Array, batch_bytes: int) -> Iterator[slice]:
    cumulative_bytes = np.cumsum(as_ragged_bytes(texts).lengths + _ROW_BYTES)
    starts = np.flatnonzero(
        np.diff(cumulative_bytes // batch_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])
