"""Number rows by file name and position in the file, regardless of how Spark assigns input splits to tasks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ontime.operators.joins import join_lookup
from ontime.operators.materialize import materialize, materialize_parquet
from ontime.operators.ordering import in_order, max_of, sum_of

# A partition directory with this prefix contains the part files of one source file.
FILE_PARTITION_PREFIX = "file_name="


def source_uri() -> Column:
    """Return the URI of a row's source file, or of its partition directory if it is stored as part files."""
    path = F.col("_metadata.file_path")
    name = F.col("_metadata.file_name")
    is_part_file = F.substring_index(path, "/", -2).startswith(FILE_PARTITION_PREFIX)
    return F.when(
        is_part_file, F.left(path, F.length(path) - F.length(name) - 1)
    ).otherwise(path)


def with_line_numbers(scan: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` from a file scan and add a global ``line_id`` and a per-file ``line_number``.

    Both start at 1. The rows are materialized once, because Spark may split the files differently on each read.
    They are not shuffled: offsets come from a running total of the row counts per split.
    """
    path = F.col("_metadata.file_path")
    split = F.struct(
        source_uri().alias("source"),
        F.length(path).alias("digits"),
        path,
        "_metadata.file_block_start",
    )
    df = materialize_parquet(
        scan.select(
            *columns, split.alias("_cut"), F.monotonically_increasing_id().alias("_row")
        ),
        "lines",
    )

    split_stats = df.groupBy("_cut").agg(
        F.min("_row").alias("_first"), F.count("*").alias("rows")
    )
    is_file_start = ~F.equal_null("previous_source", "_cut.source")
    offsets = (
        in_order(split_stats, [], ["_cut"])
        .with_preceding(_before=sum_of("rows"), previous_source=max_of("_cut.source"))
        .with_columns(file_start=F.when(is_file_start, F.col("_before")))
        .with_preceding(last_file_start=max_of("file_start"))
        .frame.select(
            "_cut",
            "_first",
            "_before",
            F.coalesce("file_start", "last_file_start").alias("_before_file"),
        )
    )
    line_id = F.col("_before") + F.col("_row") - F.col("_first") + 1
    return (
        join_lookup(df, materialize(offsets), ["_cut"])
        .withColumns(
            {"line_id": line_id, "line_number": line_id - F.col("_before_file")}
        )
        .drop("_row", *offsets.columns)
    )
