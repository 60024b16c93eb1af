"""Detect benchmark passages in training documents, allowing for word substitutions.

Documents are joined to benchmark items on their spaced seeds. A map-side Bloom filter drops non-matching
seeds before the join. Each hit defines an alignment between an item and a document, which is then verified
word by word.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontime.llm.batches import map_texts
from ontime.llm.bloom import BloomFilter
from ontime.llm.corpus import DOCUMENT_KEY, document_key, exclude_documents
from ontime.llm.spaced_seeds import (
    SEED_COLUMNS,
    NgramOverlapConfig,
    extract_spaced_seeds,
)
from ontime.operators.joins import join_lookup
from ontime.operators.materialize import checkpoint, materialize, materialize_parquet
from ontime.operators.selection import top_per_group


def find_benchmark_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    config: NgramOverlapConfig = NgramOverlapConfig(),
) -> DataFrame:
    """Return one row per document, benchmark item (``item_id``, ``text``) and alignment at which they overlap.

    ``doc_word`` and ``item_word`` are the zero-based word offsets where the overlap starts. It spans
    ``n_words`` words, of which ``n_matching`` match. Every overlap that satisfies ``config`` is found.

    Null and empty texts never match, and clean documents are omitted. Duplicate rows in either table are
    reported once, null ids are preserved, and the result is empty if either input is empty.
    Long texts are not truncated, and other columns are not read.
    """
    return _find_overlaps(documents, benchmark, config).drop("text_hash")


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: NgramOverlapConfig = NgramOverlapConfig(),
) -> DataFrame:
    """Drop the documents that overlap any benchmark item."""
    return exclude_documents(documents, _find_overlaps(documents, benchmark, config))


def _find_overlaps(
    documents: DataFrame, benchmark: DataFrame, config: NgramOverlapConfig
) -> DataFrame:
    masks = config.masks()
    distinct_items = benchmark.select("item_id", "text").distinct()
    seeded_items = map_texts(
        distinct_items, lambda texts: extract_spaced_seeds(texts, masks), SEED_COLUMNS
    )
    items = checkpoint(seeded_items.withColumn("item", F.monotonically_increasing_id()))
    item_seeds = materialize(
        items.select("item", F.inline("seeds").alias("seed", "item_place"))
    )
    item_words = materialize(
        items.select("item", "item_id", F.col("words").alias("item_words"))
    )

    bloom = documents.sparkSession.sparkContext.broadcast(
        BloomFilter.of(item_seeds, "seed")
    )
    seeded_docs = map_texts(
        documents.select(*document_key(), "text"),
        lambda texts: extract_spaced_seeds(texts, masks, bloom.value.passing),
        SEED_COLUMNS,
        batch_bytes=1 << 18,
    )
    candidates = materialize_parquet(
        top_per_group(
            seeded_docs.where(F.size("seeds") > 0), DOCUMENT_KEY, DOCUMENT_KEY, 1
        ),
        "suspects",
    )

    seeds = candidates.withColumn("doc_length", F.size("words")).select(
        *DOCUMENT_KEY, "doc_length", F.inline("seeds")
    )
    hits = join_lookup(seeds, item_seeds, ["seed"], "inner").withColumn(
        "shift", F.col("place") - F.col("item_place")
    )
    alignments = hits.select(*DOCUMENT_KEY, "doc_length", "item", "shift").distinct()
    batches = materialize(
        _batch_alignments(join_lookup(alignments, item_words, ["item"]))
    )
    return _filter_dense_matches(
        _compare_aligned_words(
            join_lookup(candidates.drop("seeds"), batches, DOCUMENT_KEY, "inner")
        ),
        config,
    )


def _batch_alignments(alignments: DataFrame) -> DataFrame:
    """Group each document's ``alignments`` into batches whose item word count is about the document's length.

    The join duplicates the document's words once per batch. This costs no more than the comparisons, even if
    a long text quotes an entire benchmark. A batch exceeds the document's length by at most one item.
    """
    preceding = (
        Window.partitionBy(*DOCUMENT_KEY)
        .orderBy("item", "shift")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    batch_id = F.floor(
        F.zeroifnull(F.sum(F.size("item_words")).over(preceding)) / F.col("doc_length")
    )
    by_batch = alignments.withColumn("bundle", batch_id).groupBy(
        *DOCUMENT_KEY, "bundle"
    )
    return by_batch.agg(
        F.collect_list(F.struct("item_id", "shift", "item_words")).alias("alignments")
    )


def _compare_aligned_words(batches: DataFrame) -> DataFrame:
    """Return one row per alignment, listing each ``i`` where item word ``i`` equals document word ``i + shift``."""

    def compare(alignment: Column) -> Column:
        def position_if_match(word: Column, pos: Column) -> Column:
            return F.when(
                word == F.get("words", (pos + alignment.shift).cast("int")), pos
            )

        return alignment.withField(
            "agreeing",
            F.array_compact(F.transform(alignment.item_words, position_if_match)),
        )

    return batches.select(*DOCUMENT_KEY, F.inline(F.transform("alignments", compare)))


def _filter_dense_matches(
    alignments: DataFrame, config: NgramOverlapConfig
) -> DataFrame:
    """Keep alignments with enough closely spaced matches, reporting the span from the first such match to the last."""
    shift, matches = F.col("shift"), F.col("agreeing")
    required = F.least(F.size("item_words"), F.lit(config.min_matches))

    def find_boundaries(direction: int) -> Column:
        def is_boundary(pos: Column, idx: Column) -> Column:
            return (
                F.abs(F.get(matches, idx + direction * (required - 1)) - pos)
                < required + config.max_substitutions
            )

        return F.filter(matches, is_boundary)

    first, last = F.col("first"), F.col("last")
    spans = alignments.withColumns(
        {
            "first": F.array_min(find_boundaries(1)),
            "last": F.array_max(find_boundaries(-1)),
        }
    )
    return spans.where(first.isNotNull()).select(
        *DOCUMENT_KEY,
        "item_id",
        (first + shift).alias("doc_word"),
        first.cast("long").alias("item_word"),
        (last - first + 1).cast("long").alias("n_words"),
        F.size(F.filter(matches, lambda pos: pos.between(first, last)))
        .cast("long")
        .alias("n_matching"),
    )
