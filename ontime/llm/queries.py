"""Queries that run each operator on the full corpus in a data directory. Text and token ids are output as digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.llm.byte_cnn import Network
from ontime.llm.corpus import is_held_out, read_corpus_table, read_documents
from ontime.llm.decontamination import find_benchmark_overlaps
from ontime.llm.language import fit_language_model, identify_languages
from ontime.llm.minhash import Similarity
from ontime.llm.near_duplicates import find_near_duplicate_groups
from ontime.llm.packing import pack_documents
from ontime.llm.pii import find_personal_data
from ontime.llm.pii_labelers import BASE_KINDS
from ontime.llm.quality_classifier import (
    KEEP_THRESHOLD,
    fit_quality_network,
    score_quality,
)
from ontime.llm.quality_rules import BASE_POLICY, apply_policy, write_rule_ledger
from ontime.llm.repeats import remove_repeats
from ontime.llm.secret_rules import BASE_RULES
from ontime.llm.secret_scan import SecretLedger
from ontime.llm.spans import count_spans, format_spans
from ontime.llm.token_counts import truncation_by_context_limit, length_histogram

# (number of folds, held-out fold) for each model.
_LANGUAGE_HOLDOUT = (3, 1)
_QUALITY_HOLDOUT = (4, 2)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the length histogram, quantile and truncated token total for each context limit."""
    return truncation_by_context_limit(
        length_histogram(read_documents(spark, data_dir))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicate_groups(
        read_documents(spark, data_dir), Similarity(shingle_words=4, threshold=0.8)
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with one of three folds held out."""
    documents = read_documents(spark, data_dir)
    held_out = is_held_out(*_LANGUAGE_HOLDOUT)
    predictions = identify_languages(
        documents, fit_language_model(documents.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each piece."""
    pieces = pack_documents(read_documents(spark, data_dir), 2048)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base pattern matches."""
    base_spans = F.filter("spans", lambda span: span.is_base)
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(base_spans, kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected secrets, with counts and a digest of the base rule findings."""
    kinds = [rule.kind for rule in BASE_RULES]
    base_findings = F.filter("findings", lambda finding: finding.kind.isin(kinds))
    scanned = SecretLedger(spark).scan(read_documents(spark, data_dir))
    return scanned.select(
        "path.doc_id",
        *(count_spans(base_findings, kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(base_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document passage that overlaps a benchmark item."""
    return find_benchmark_overlaps(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 400-byte substrings that occur more than once.

    ``n_passage_words`` counts words in repeated passages longer than 50 words, whether or not they are removed.
    """

    def sum_span_lengths(spans_col: str) -> Column:
        return F.aggregate(
            spans_col,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        )

    return remove_repeats(
        read_documents(spark, data_dir), 400, passage_words=51
    ).select(
        "doc_id",
        "n_bytes",
        sum_span_lengths("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        sum_span_lengths("passages").alias("n_passage_words"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main text metrics, its failure bitmask and whether the standard policy keeps it."""
    return apply_policy(write_rule_ledger(read_documents(spark, data_dir))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        BASE_POLICY.rejects().alias("base_failed"),
        "kept",
        "failed_rules",
        "policy_version",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a network trained with one of four folds held out."""
    return score_quality(
        read_documents(spark, data_dir), quality_network(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out(*_QUALITY_HOLDOUT).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_THRESHOLD).cast("int").alias("predicted"),
    )


def quality_network(spark: SparkSession, data_dir: str) -> Network:
    """Train the quality network on the labeled documents in ``data_dir``, excluding the held-out fold."""
    labels = read_corpus_table(spark, data_dir, "labels").where(
        ~is_held_out(*_QUALITY_HOLDOUT)
    )
    return fit_quality_network(read_corpus_table(spark, data_dir, "documents"), labels)
