"""Deduplicate long exact substrings across a corpus using many small suffix arrays.

A suffix array of the whole corpus would not fit on one machine. Instead, texts are split into segments
keyed by an anchor (minimizer), so that identical windows share a key (see ``segments``):

1. Shuffle segments as hashes and offsets. Drop those with a unique anchor, which cannot contain a repeat.
2. Deduplicate identical segments into one *variant* with a count, so heavy duplication adds no further work.
3. Suffix-sort the variants of each anchor together, which makes identical windows adjacent.
4. Split skewed anchors with too many variants into parts. Each part emits its distinct windows, and windows
   emitted by more than one part are also repeats.

Running the same steps on words instead of bytes finds repeated passages regardless of word length.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ontime.llm.batches import map_batches, map_texts
from ontime.llm.corpus import DOCUMENT_KEY, document_key, evaluate_once, text_or_empty
from ontime.llm.segments import SEGMENT_FIELDS, ByteWindows, WordWindows, hash_slices
from ontime.operators.joins import join_lookup
from ontime.operators.materialize import materialize, materialize_parquet
from ontime.session import trigger_context_cleanup
from ontime.settings import shuffle_partitions

_VARIANT_KEY = ("anchor", "digest")
_SORT_BATCH_BYTES = 1 << 15
_FINDING_COLUMNS = ("anchor", "digest", "offset", "covered", "window")


class _Variant(NamedTuple):
    anchor: int
    digest: int
    part: int
    parts: int
    anchor_at: int
    content: bytes


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    *,
    passage_words: int | None = None,
    variants_per_part: int = 2_000,
) -> DataFrame:
    """Remove every byte covered by a substring of length ``min_bytes`` that occurs more than once in the input.

    Occurrences may be in the same document and may overlap, but never cross document boundaries. Returns one
    row per document: ``doc_id``, the UTF-8 size ``n_bytes``, the merged ``spans`` that were removed (``start``,
    exclusive ``end``) and the ``kept`` bytes, which may begin or end mid-character. ``variants_per_part`` limits
    the size of each suffix array and does not affect the result.

    A repeated passage of many short words can fall below ``min_bytes``. Setting ``passage_words`` runs a second
    search that reports such passages without removing them. It adds a ``passages`` column with the merged spans,
    in word offsets, covered by repeated n-grams of that many words. Words are split on whitespace and compared
    ignoring ASCII case.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Duplicate rows count as
    repeats, so bytes are removed from every occurrence. Each row with a null id gets its own output row.
    Long texts are not truncated, other columns are not read, and empty input returns no rows.
    """
    windows = ByteWindows(min_bytes)
    word_windows = None if passage_words is None else WordWindows(passage_words)
    texts = documents.select(*document_key(), text_or_empty().alias("text"))
    with_spans = join_lookup(
        texts,
        materialize(_find_repeated_spans(texts, windows, variants_per_part)),
        DOCUMENT_KEY,
    )
    removed_spans = F.coalesce("spans", F.array())
    columns = [
        F.col("doc_id"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        removed_spans.alias("spans"),
        evaluate_once(
            F.col("text").cast("binary"),
            lambda data: _remove_spans(data, removed_spans),
        ).alias("kept"),
    ]
    if word_windows is not None:
        trigger_context_cleanup(documents.sparkSession)
        passages = _find_repeated_spans(
            texts, word_windows, variants_per_part
        ).withColumnRenamed("spans", "passages")
        with_spans = join_lookup(with_spans, materialize(passages), DOCUMENT_KEY)
        columns.append(F.coalesce("passages", F.array()).alias("passages"))
    return with_spans.select(*columns)


def _find_repeated_spans(
    texts: DataFrame, windows: ByteWindows, variants_per_part: int
) -> DataFrame:
    """Return the merged ``spans`` covered by repeated windows, for each document that has any."""
    candidates = _segments_with_shared_anchor(texts, windows)
    example = F.min(F.struct(*DOCUMENT_KEY, "start", "length", "anchor_at")).alias(
        "example"
    )
    variant_counts = candidates.groupBy(*_VARIANT_KEY, "has_rivals").agg(
        F.count("*").alias("copies"), example
    )
    variants = materialize_parquet(
        variant_counts.select(*_VARIANT_KEY, "has_rivals", "copies", "example.*"),
        "variants",
    )

    duplicates = variants.where(F.col("copies") > 1).select(
        *_VARIANT_KEY, F.lit(0).alias("offset"), F.col("length")
    )
    repeats = _find_repeats_by_suffix_sort(
        variants.where("has_rivals"), texts, windows, variants_per_part
    ).union(duplicates)
    start = F.col("start") + F.col("offset")
    matches = join_lookup(candidates, materialize(repeats), _VARIANT_KEY, "inner")
    return _merge_spans(
        matches.select(
            *DOCUMENT_KEY, start.alias("start"), (start + F.col("covered")).alias("end")
        )
    )


def _segments_with_shared_anchor(texts: DataFrame, windows: ByteWindows) -> DataFrame:
    """Return segments with a non-unique anchor. ``has_rivals`` flags anchors with multiple distinct digests."""
    fields = ", ".join(f"{name} long" for name in SEGMENT_FIELDS)
    segmented = map_texts(
        texts,
        lambda batch: [windows.segments(batch, thin=True)],
        f"segments array<struct<{fields}>>",
    )
    segments = materialize_parquet(
        segmented.select(*DOCUMENT_KEY, F.inline("segments")), "segments"
    )
    anchor_stats = segments.groupBy("anchor").agg(
        F.count("*").alias("uses"),
        (F.min("digest") != F.max("digest")).alias("has_rivals"),
    )
    shared_anchors = materialize(anchor_stats.where(F.col("uses") > 1).drop("uses"))
    return materialize_parquet(
        join_lookup(segments, shared_anchors, ["anchor"], "inner"), "shared-segments"
    )


def _find_repeats_by_suffix_sort(
    variants: DataFrame, texts: DataFrame, windows: ByteWindows, variants_per_part: int
) -> DataFrame:
    """Return the ``offset`` and ``covered`` length, in units, of the windows each variant shares with another."""
    part_counts = variants.groupBy("anchor").agg(
        F.ceil(F.count("*") / variants_per_part).alias("parts")
    )
    with_parts = join_lookup(
        variants, materialize(part_counts.where(F.col("parts") > 1)), ["anchor"]
    ).fillna({"parts": 1})
    request = F.struct(*_VARIANT_KEY, "parts", "start", "length", "anchor_at")
    requests = materialize(
        with_parts.groupBy(*DOCUMENT_KEY).agg(F.collect_list(request).alias("requests"))
    )

    def attach_content(units: Column) -> Column:
        return F.transform(
            "requests",
            lambda req: req.withField(
                "content", windows.stretch(units, req.start, req.length)
            ),
        )

    requested_texts = join_lookup(texts, requests, DOCUMENT_KEY, "inner")
    with_content = requested_texts.select(
        F.inline(evaluate_once(windows.split(F.col("text")), attach_content))
    )
    partitioned = (
        with_content.withColumn("part", F.pmod("digest", "parts"))
        .select(*_Variant._fields)
        .distinct()
        .repartition(shuffle_partitions(texts.sparkSession), "anchor", "part")
        .sortWithinPartitions("anchor", "part")
    )
    schema = ", ".join(f"{name} long" for name in _FINDING_COLUMNS)
    findings = materialize_parquet(
        map_batches(partitioned, partial(_suffix_sort_partitions, windows), schema),
        "sorted-windows",
    )

    report_count = F.count("*").over(Window.partitionBy("anchor", "window"))
    cross_part_repeats = (
        findings.where(F.isnotnull("window"))
        .withColumn("reports", report_count)
        .where(F.col("reports") > 1)
    )
    return (
        findings.where(F.isnull("window"))
        .union(cross_part_repeats.drop("reports"))
        .drop("window")
    )


def _suffix_sort_partitions(
    windows: ByteWindows, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort variants, batching small parts into one suffix array and never splitting a part."""
    variants = (
        _Variant(*row) for batch in batches for row in zip(*batch.to_pydict().values())
    )
    buffer, buffered_bytes = [], 0
    for _, part in groupby(variants, lambda variant: (variant.anchor, variant.part)):
        for variant in part:
            buffer.append(variant)
            buffered_bytes += len(variant.content)
        if buffered_bytes >= _SORT_BATCH_BYTES:
            yield from _findings(windows, buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield from _findings(windows, buffer)


def _findings(
    windows: ByteWindows, variants: list[_Variant]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of repeated windows, then the distinct windows of multi-part anchors, hashed in ``window``."""
    units = windows.units_of(
        pa.array([variant.content for variant in variants], pa.large_binary())
    )
    is_repeat, is_representative = windows.compare(
        units, [variant.anchor_at for variant in variants]
    )
    keys = np.array(
        [(variant.anchor, variant.digest) for variant in variants], np.int64
    )
    variant_idx = np.repeat(np.arange(len(variants)), is_repeat.lengths)
    offsets = np.arange(len(variant_idx)) - is_repeat.offsets[variant_idx]

    def build_batch(
        indices: np.ndarray, covered: np.ndarray, hashes: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [*keys[variant_idx[indices]].T, offsets[indices], covered, hashes],
            names=_FINDING_COLUMNS,
        )

    continues_run = is_repeat.values[1:] & is_repeat.values[:-1] & (offsets[1:] > 0)
    run_starts = np.flatnonzero(is_repeat.values & ~np.append(False, continues_run))
    run_ends = np.flatnonzero(is_repeat.values & ~np.append(continues_run, False))
    yield build_batch(
        run_starts,
        run_ends - run_starts + windows.length,
        pa.nulls(len(run_starts), pa.int64()),
    )

    distinct_idx = np.flatnonzero(
        is_representative.values
        & np.array([variant.parts > 1 for variant in variants])[variant_idx]
    )
    if len(distinct_idx):
        starts = distinct_idx + variant_idx[distinct_idx] * (windows.length - 1)
        hashes = hash_slices(memoryview(units.values), starts, starts + windows.length)
        yield build_batch(
            distinct_idx, np.full(len(distinct_idx), windows.length), hashes
        )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one sorted array per document."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = spans.distinct().withColumn(
        "after_gap", F.col("start") > prev_max_end
    )
    with_run_id = with_gap_flag.withColumn(
        "run", F.count_if("after_gap").over(window_spec)
    )
    runs = with_run_id.groupBy(*DOCUMENT_KEY, "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return runs.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    """Remove ``spans`` from binary ``data``.

    The remaining slices are concatenated as strings, which takes linear time. The round-trip cast preserves
    arbitrary bytes.
    """
    gap_starts = F.array_prepend(spans["end"], F.lit(0).cast("long"))
    gap_ends = F.array_append(spans["start"], F.octet_length(data).cast("long"))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
    )
    return F.concat_ws("", gaps).cast("binary")
