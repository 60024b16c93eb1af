"""Corpus table readers and the keys used to join results back to document rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.operators.joins import join_lookup
from ontime.operators.materialize import materialize
from ontime.settings import active_shuffle_cores
from ontime.sources.folders import Folder
from ontime.sources.tables import table_location

DOCUMENT_KEY = ("doc_id", "text_hash")

_BYTES_PER_TASK = 32 * 1024 * 1024


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``benchmark`` from a data directory."""
    return spark.read.parquet(table_location(data_dir, table_name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning across all cores if the table is small and has fewer files than cores."""
    documents = read_corpus_table(spark, data_dir, "documents")
    cores = active_shuffle_cores(spark)
    folder = Folder(spark, table_location(data_dir, "documents"))
    needs_repartition = (
        len(documents.inputFiles()) < cores and folder.size() < cores * _BYTES_PER_TASK
    )
    return documents.repartition(cores) if needs_repartition else documents


def text_or_empty(text_col: str = "text") -> Column:
    """Cast the text column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def content_hash(text_col: str = "text") -> Column:
    """Return the text's 32-byte SHA-256 digest, which identifies exact duplicates."""
    return F.unhex(F.sha2(text_or_empty(text_col), 256))


def document_key() -> list[Column]:
    """Return the :data:`DOCUMENT_KEY` columns. The hash distinguishes different texts with the same ``doc_id``."""
    return [F.col("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")]


def nest_rows(documents: DataFrame, *keys: Column) -> DataFrame:
    """Select ``keys`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return documents.select(*keys, F.struct("*").alias("row"))


def unnest_with_text(nested: DataFrame, text: Column) -> DataFrame:
    """Reverse :func:`nest_rows` and replace the text. Update ``n_chars``, if present, where the text changed."""
    rewritten = nested.select("row", text.alias("text"))
    row = F.col("row").withField("text", F.col("text"))
    row_schema = nested.schema["row"].dataType
    if "n_chars" in row_schema.names:
        new_length = F.length("text").cast(row_schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col("text") != F.col("row.text"), new_length).otherwise(
                row.n_chars
            ),
        )
    return rewritten.select(row.alias("row")).select("row.*")


def exclude_documents(documents: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Return the rows whose :data:`DOCUMENT_KEY` does not occur in ``exclusions``."""
    keys = materialize(exclusions.select(*DOCUMENT_KEY).distinct())
    return join_lookup(
        nest_rows(documents, *document_key()), keys, DOCUMENT_KEY, "left_anti"
    ).select("row.*")


def is_held_out(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for a null id."""
    return F.equal_null(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds, F.lit(fold)
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``, avoiding per-element re-evaluation inside lambdas."""
    return F.transform(F.array(value), func)[0]
