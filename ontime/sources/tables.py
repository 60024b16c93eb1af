"""Read and write Parquet tables, and create small DataFrames from local values."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ontime.schema import TABLES
from ontime.sources.replacing import replacing_writer


def table_location(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_location(data_dir, name))


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the flight history from ``data_dir``."""
    return read_table(spark, data_dir, "flights")


def publish_table(
    df: DataFrame, output_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write or overwrite the Parquet table ``<output_dir>/<name>`` and return a DataFrame that reads it back."""
    location = f"{output_dir}/{name}"
    replacing_writer(df, location, partition_by).format("parquet").save()
    return df.sparkSession.read.schema(df.schema).parquet(location).select(df.columns)


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model metrics, that can be read without Python workers."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
