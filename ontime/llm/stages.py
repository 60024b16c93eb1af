"""Run a checkpointed pipeline over a corpus, so that an interrupted run resumes after its last completed stage."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.llm.corpus import read_documents
from ontime.sources.folders import Folder
from ontime.sources.tables import table_location

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_INPUT_TABLES = ("documents", "labels", "benchmark")


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> dict[str, str]:
    """Write each stage's result as Parquet under ``output_dir`` and return the locations by stage name.

    The first stage reads the documents in ``data_dir``, and each later stage reads the previous stage's output.
    Each attempt writes to its own folder, which is only used once marked complete, so nothing is ever deleted.

    A completed stage is reused as long as the input files' paths, sizes and modification times are unchanged.
    Changes to the stages themselves are not detected and require a new ``output_dir``.
    """
    run_dir = (
        Folder(spark, output_dir) / f"input-{_fingerprint_inputs(spark, data_dir)}"
    )
    docs = read_documents(spark, data_dir)
    locations = {}
    for stage_number, (name, stage) in enumerate(stages, start=1):
        stage_dir = run_dir / f"{stage_number}-{name}"
        if not stage_dir.complete_subfolders():
            attempt_dir = stage_dir / f"attempt-{uuid.uuid4().hex[:12]}"
            stage(spark, docs, data_dir).write.parquet(
                attempt_dir.location, compression="zstd"
            )
            attempt_dir.mark_complete()
        locations[name] = (stage_dir / stage_dir.complete_subfolders()[0]).location
        docs = spark.read.parquet(locations[name])
    return locations


def _fingerprint_inputs(spark: SparkSession, data_dir: str) -> str:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    table_paths = [table_location(data_dir, name) for name in _INPUT_TABLES]
    files = spark.read.format("binaryFile").load(table_paths, recursiveFileLookup=True)
    return files.select(
        F.lower(F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))))
    ).first()[0]
