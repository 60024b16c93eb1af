"""Overwrite previous output without deleting input or unrelated data.

Spark clears a directory before overwriting it, regardless of its contents and even if the DataFrame being
written still reads from it. Every overwrite is validated here first.
"""

from collections.abc import Sequence
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, DataFrameWriter

from ontime.errors import OutputInUseError
from ontime.sources.folders import Folder

# Glob pattern for the data files that Spark writes.
DATA_FILE_PATTERN = "part-*"


def replacing_writer(
    frame: DataFrame, location: str, divided_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that overwrites ``location`` with ``frame``. An existing table must have the same layout."""
    folder = Folder(frame.sparkSession, location)
    if folder.exists():
        validate_folder_contents(
            folder, f"{divided_by[0]}=*" if divided_by else DATA_FILE_PATTERN
        )
        if folder.contains_any(frame.inputFiles()):
            raise OutputInUseError(
                f"{location} holds this job's input and was left as it is. Choose another output."
            )
    writer = frame.write.mode("overwrite").partitionBy(*divided_by)
    return writer.options(path=location, partitionOverwriteMode="static")


def validate_folder_contents(folder: Folder, *patterns: str) -> None:
    """Raise ``OutputInUseError`` if the directory contains an entry that matches none of the patterns."""
    unexpected = [
        name
        for name in folder.entries()
        if not any(fnmatchcase(name, pattern) for pattern in patterns)
    ]
    if unexpected:
        raise OutputInUseError(
            f"{folder.location} holds {unexpected[0]}, which is not part of an earlier result, and was left as it is."
        )
