"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *"row text_hash content node blob path score spans words length ids kept position count quality".split(),
    "_salt",
    "a.b",
)


def generate_text(
    num_words: int, seed: int, syllables: str = "ka lo mi ren tu sa ne vor pi ad el on"
) -> str:
    """Generate sentences of synthetic words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + rng.choices(["", ",", "."], [10, 1, 1])[0] for word in words)


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    words = text.split(" ")
    for pos in positions:
        words[pos] = f"other{tag}x{pos}"
    return " ".join(words)


def edge_case_documents() -> list[Document]:
    """Return null, empty, blank, non-ASCII and very long texts, duplicate rows, and null and reused IDs (from 1000)."""
    return [
        (1000, None),
        (1001, ""),
        (1002, " \t\n\v\f\r "),
        (1003, "Größe ÉTÉ 漢字   🙂 \x00 end"),
        (1004, generate_text(30_000, 1004)),
        (1005, "x" * 3_000),
        (1006, generate_text(90, 1006)),
        (1006, generate_text(90, 1006)),
        (1007, generate_text(90, 1007)),
        (1007, generate_text(90, 1008)),
        (None, generate_text(90, 1009)),
        (None, None),
    ]


def make_documents_df(spark: SparkSession, documents: Iterable[Document]) -> DataFrame:
    """Build a documents DataFrame with null ``lang`` and ``source``, plus extra columns to test name collisions."""
    rows = (
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in documents
    )
    df = make_df(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    ).coalesce(3)


def read_sample_documents(data_dir: str) -> list[Document]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
