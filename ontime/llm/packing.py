"""Pack tokenized documents into fixed-length training sequences with little padding.

Documents are split into chunks no longer than one sequence. Planning uses only the chunk length histogram,
which has one row per possible length. Each chunk is then joined to the plan by its rank among chunks of
the same length. Texts are tokenized once and token ids are shuffled once.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ontime.llm.batches import Ragged, map_texts, ragged_ranges
from ontime.llm.pack_plan import Placement, plan_packs
from ontime.llm.tokenizer import BATCH_BYTES, ID_TYPE, make_text_encoder
from ontime.operators.joins import broadcast_if_small
from ontime.operators.materialize import measure, materialize_parquet
from ontime.sources.tables import create_local_dataframe

# Chunks of each length are ranked in independent salt buckets so that a common length does not become a hot key.
_NUM_SALT_BUCKETS = 4096
_SALTED_KEY = ("chunk_length", "lane")
_CHUNK_KEY = ("doc_id", "chunk_start", "doc_tokens", "chunk_hash")


def pack_documents(
    documents: DataFrame,
    sequence_length: int = 2048,
    *,
    end_id: int = 1,
    max_padding: float | None = 0.002,
    vocabulary: str | None = None,
) -> DataFrame:
    """Return one row per document piece with its sequence position. Each token belongs to exactly one piece.

    A document consists of its token ids followed by ``end_id``, ``doc_tokens`` in total. A piece stores
    ``length`` tokens beginning at ``start`` in ``ids`` (32-bit little-endian) and is placed at ``offset`` in
    sequence ``sequence_id``. Sequences are numbered and filled contiguously from 0.

    Documents are split at multiples of ``sequence_length``. Additional splits are made only to keep the
    padding ratio within ``max_padding``; ``None`` disables them.

    Null or empty text yields only ``end_id``. Duplicate rows are packed separately, and a null ``doc_id`` is
    passed through. Ties are broken by id and content, so the result is independent of partitioning.
    Long texts are not truncated, other columns are not read, and empty input returns no rows.
    """
    if sequence_length < 1 or not 0 <= (max_padding or 0) < 1:
        raise ValueError(
            "sequence_length must be positive, and max_padding at least 0 and below 1."
        )
    spark = documents.sparkSession
    chunks = materialize_parquet(
        _chunk_documents(
            documents, make_text_encoder(spark, vocabulary), sequence_length, end_id
        ),
        "chunks",
    )
    histogram = dict(chunks.groupBy("chunk_length").count().collect())
    placements = plan_packs(histogram, sequence_length, max_padding)
    plan = create_local_dataframe(
        spark, placements, ", ".join(f"{name} long" for name in Placement._fields)
    )

    bucket_window = Window.partitionBy(*_SALTED_KEY).orderBy(*_CHUNK_KEY)
    ranked = chunks.withColumn("lane_rank", F.row_number().over(bucket_window) - 1)
    relative_rank = F.col("lane_start") + F.col("lane_rank") - F.col("first_rank")
    joined = ranked.join(
        _plan_by_salt_bucket(chunks, plan).hint("merge"), list(_SALTED_KEY)
    )
    return joined.where(relative_rank.between(0, F.col("count") - 1)).select(
        "doc_id",
        (F.col("chunk_start") + F.col("skip")).alias("start"),
        "length",
        F.substring(
            "ids",
            F.col("skip") * ID_TYPE.itemsize + 1,
            F.col("length") * ID_TYPE.itemsize,
        ).alias("ids"),
        "doc_tokens",
        (F.col("first_sequence") + relative_rank).alias("sequence_id"),
        "offset",
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: padded ``ids``, plus per-piece ``doc_ids`` and ``lengths`` for attention masks."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, sequence_length * ID_TYPE.itemsize, padding).alias(
                "ids"
            ),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _chunk_documents(
    documents: DataFrame,
    encode: Callable[[pa.Array], Ragged],
    sequence_length: int,
    end_id: int,
) -> DataFrame:
    def encode_and_chunk(texts: pa.Array) -> list:
        tokens = encode(texts)
        ids = Ragged.of_lengths(
            np.insert(tokens.values, tokens.offsets[1:], end_id), tokens.lengths + 1
        )
        starts = ragged_ranges(
            ids.offsets[:-1], -(-ids.lengths // sequence_length), sequence_length
        )
        byte_offsets = np.append(starts.values, len(ids.values)) * ID_TYPE.itemsize
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids.values)]
        chunks = pa.Array.from_buffers(pa.large_binary(), len(starts.values), buffers)
        return [ids.lengths, Ragged(chunks, starts.offsets).to_arrow()]

    encoded = map_texts(
        documents.select("doc_id", "text"),
        encode_and_chunk,
        "doc_tokens long, chunks array<binary>",
        batch_bytes=BATCH_BYTES,
    )
    chunks = encoded.select(
        "doc_id", "doc_tokens", F.posexplode("chunks").alias("number", "ids")
    ).select(
        "doc_id",
        "doc_tokens",
        "ids",
        (F.col("number").cast("long") * sequence_length).alias("chunk_start"),
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("chunk_length"),
        F.xxhash64("ids").alias("chunk_hash"),
    )
    return chunks.withColumn(
        "lane", F.pmod(F.xxhash64(*_CHUNK_KEY), F.lit(_NUM_SALT_BUCKETS))
    )


def _plan_by_salt_bucket(chunks: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each salt bucket's starting rank and the placements that overlap its rank range."""
    size = F.col("lane_size")
    start = F.col("lane_start")
    buckets = chunks.groupBy(*_SALTED_KEY).agg(F.count("*").alias("lane_size"))
    buckets = buckets.withColumn(
        "lane_start",
        F.sum(size).over(Window.partitionBy("chunk_length").orderBy("lane")) - size,
    )
    overlaps = (F.col("first_rank") < start + size) & (
        start < F.col("first_rank") + F.col("count")
    )
    return buckets.join(broadcast_if_small(measure(plan)), "chunk_length").where(
        overlaps
    )
