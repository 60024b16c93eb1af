"""Read and write reports as folders of CSV files with headers, with lossless round trips."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ontime.errors import ReportFolderError
from ontime.sources.folders import Folder
from ontime.sources.replacing import replacing_writer

# RFC 4180 quoting, preserving leading and trailing whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable: a single task reads each file, so cap the file size.
_MAX_ROWS_PER_FILE = 1_000_000


def write_csv_folder(df: DataFrame, location: str) -> None:
    """Write ``df``, replacing any previous export. Nulls are written as empty fields, empty strings as ``""``."""
    replacing_writer(df, location).format("csv").options(
        **_CSV_OPTIONS, maxRecordsPerFile=_MAX_ROWS_PER_FILE
    ).save()


def read_csv_folder(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read all data files in a folder, each with its own header, ignoring marker and checksum files.

    A header or value that does not match ``schema`` fails the job that reads it.
    """
    folder = Folder(spark, location)
    if not folder.exists():
        raise ReportFolderError(f"Report folder {location} is missing.")
    if not folder.entries():
        raise ReportFolderError(f"Report folder {location} holds no data files.")
    # Spark reads "" as null unless nullValue is set to something else; unquoted empty fields remain null.
    null_sentinel = uuid.uuid4().hex
    strict_options = {
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "nullValue": null_sentinel,
    }
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **strict_options)
        .csv(location)
    )
