"""Exact token statistics from a histogram of tokenized document lengths.

The corpus is tokenized once and only (length, count) pairs are shuffled. Totals, quantiles and truncation
statistics are then derived from suffix sums over the histogram, without rereading the texts.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.llm.batches import map_texts
from ontime.llm.tokenizer import BATCH_BYTES, make_text_encoder
from ontime.operators.ordering import in_order, min_of, sum_of

_LIMITS_PER_BLOCK = 4096


def length_histogram(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return one row per distinct ``length`` in tokens, with its ``n_docs`` and sums over longer documents.

    ``longer_docs`` and ``longer_tokens`` are those suffix sums, ``next_length`` is the next larger observed
    length (null for the longest), and ``total_docs`` and ``total_tokens`` are the corpus totals.

    Null and empty texts have length 0. Duplicate rows are each counted, and only ``text`` is read.
    Empty input returns no rows.
    """
    encode = make_text_encoder(documents.sparkSession, vocabulary)
    lengths = map_texts(
        documents.select("text"),
        lambda texts: [encode(texts).lengths],
        "length long",
        batch_bytes=BATCH_BYTES,
    )
    counts = lengths.groupBy("length").agg(F.count("*").alias("n_docs"))
    doc_sum = sum_of("n_docs")
    token_sum = sum_of(F.col("n_docs") * F.col("length"))
    return (
        in_order(counts, [], [F.desc("length")])
        .with_preceding(
            longer_docs=doc_sum, longer_tokens=token_sum, next_length=min_of("length")
        )
        .with_totals(total_docs=doc_sum, total_tokens=token_sum)
        .frame
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the nearest-rank quantile of ``length`` for each probability (``share``) between 0 and 1."""
    exploded = histogram.withColumn(
        "share", F.explode(F.array(*(F.lit(Decimal(str(p))) for p in probabilities)))
    )
    rank = F.greatest(F.ceil(F.col("share") * F.col("total_docs")), F.lit(1))
    cumulative_docs = F.col("total_docs") - F.col("longer_docs")
    quantiles = exploded.where(
        rank.between(cumulative_docs - F.col("n_docs") + 1, cumulative_docs)
    )
    return quantiles.select(F.col("share").cast("double"), "length")


def truncation_by_context_limit(histogram: DataFrame) -> DataFrame:
    """Return truncation statistics for every ``context_limit`` from 0 to the maximum document length.

    ``n_docs`` counts documents of exactly that length and ``truncated_docs`` counts longer ones. ``share_fitting``
    is the fraction of documents within the limit, and ``kept_tokens`` is the token count after truncation.
    """
    is_shortest = F.col("longer_docs") + F.col("n_docs") == F.col("total_docs")
    min_limit = F.when(is_shortest, 0).otherwise(F.col("length"))
    max_limit = F.coalesce(F.col("next_length") - 1, "length")
    block_start = F.col("block")
    limit = F.col("context_limit")
    blocks = histogram.withColumn(
        "block", F.explode(F.sequence(min_limit, max_limit, F.lit(_LIMITS_PER_BLOCK)))
    )
    block_end = F.least(block_start + _LIMITS_PER_BLOCK - 1, max_limit)
    limits = blocks.withColumn(
        "context_limit", F.explode(F.sequence(block_start, block_end))
    )

    all_truncated = limit < F.col("length")
    truncated_docs = F.when(all_truncated, F.col("total_docs")).otherwise(
        F.col("longer_docs")
    )
    untruncated_doc_tokens = F.when(all_truncated, 0).otherwise(
        F.col("total_tokens") - F.col("longer_tokens")
    )
    return limits.select(
        limit,
        F.when(limit == F.col("length"), F.col("n_docs")).otherwise(0).alias("n_docs"),
        truncated_docs.alias("truncated_docs"),
        ((F.col("total_docs") - truncated_docs) / F.col("total_docs")).alias(
            "share_fitting"
        ),
        (untruncated_doc_tokens + limit * truncated_docs).alias("kept_tokens"),
        "total_docs",
        "total_tokens",
    )
