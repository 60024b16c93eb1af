"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous stage. All stages except the last preserve the input
schema. See each operator for how it handles null texts, null ids, duplicate rows and empty
tables.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ontime.llm.corpus import read_corpus_table
from ontime.llm.decontamination import drop_contaminated
from ontime.llm.minhash import Similarity
from ontime.llm.near_duplicates import drop_near_duplicates
from ontime.llm.packing import assemble_sequences, pack_documents
from ontime.llm.quality_classifier import drop_low_quality
from ontime.llm.queries import quality_network
from ontime.llm.secret_scan import SecretLedger
from ontime.llm.stages import run_stages
from ontime.session import build_session
from ontime.sources.workspace import new_scratch_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.7 by a quality classifier trained on the labelled documents in ``sf_dir``."""
    return drop_low_quality(docs, quality_network(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder, without dropping any documents."""
    return SecretLedger(spark).redact(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with their token ids and checksum."""
    return pack_documents(docs, 2048).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is saved, so executor loss reruns only one stage."""
    return spark.read.parquet(
        run_stages(spark, STAGES, sf_dir, new_scratch_path(spark, "pipeline"))[
            "packing"
        ]
    )


def run_corpus_pipeline(
    spark: SparkSession, data_dir: str, output: str
) -> dict[str, str]:
    """Write each stage's result and the padded ``sequences`` under ``output``. A rerun resumes the previous run."""
    assembly_stage = (
        "sequences",
        lambda _spark, segments, _data_dir: assemble_sequences(segments, 2048),
    )
    return run_stages(spark, [*STAGES, assembly_stage], data_dir, output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline in its own Spark session and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder for the stages; name it again to finish a stopped run",
    )
    options = parser.parse_args(argv)
    with build_session("corpus-pipeline") as spark:
        for name, path in run_corpus_pipeline(
            spark, options.data, options.output
        ).items():
            print(f"{name:<20}{spark.read.parquet(path).count():>15,}  {path}")


if __name__ == "__main__":
    main()
