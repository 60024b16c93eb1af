"""These tests use synthetic documents and simulate a stage failure and a partially written file."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ontime.llm.stages import Stage, run_stages
from tests.support import collect_sorted_rows


def write_documents(data_dir, *doc_ids: int) -> None:
    pq.write_table(
        pa.table({"doc_id": doc_ids, "text": ["ka lo"] * len(doc_ids)}),
        data_dir / "documents.parquet",
    )


def make_drop_stage(doc_id: int, calls: list[int]) -> Stage:
    def drop_document(spark, documents_df, data_dir):
        calls.append(doc_id)
        return documents_df.where(F.col("doc_id") != doc_id)

    return f"without_{doc_id}", drop_document


@pytest.fixture
def corpus(tmp_path):
    write_documents(tmp_path, 1, 2, 3)
    pq.write_table(
        pa.table({"doc_id": [1], "quality": [1]}), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": ["mi ren"]}), tmp_path / "benchmark.parquet"
    )
    return tmp_path


def test_failed_run_resumes_after_last_completed_stage(spark, corpus):
    def failing_stage(spark, documents_df, data_dir):
        raise ConnectionError

    calls, output_dir = [], corpus / "output"
    with pytest.raises(ConnectionError):
        run_stages(
            spark,
            [make_drop_stage(1, calls), ("without_2", failing_stage)],
            str(corpus),
            str(output_dir),
        )
    partial_file = (
        next(output_dir.iterdir()) / "2-without_2" / "attempt-0" / "part-0.parquet"
    )
    partial_file.parent.mkdir(parents=True)
    partial_file.write_text("half written")

    locations = run_stages(
        spark,
        [make_drop_stage(1, calls), make_drop_stage(2, calls)],
        str(corpus),
        str(output_dir),
    )
    assert calls == [1, 2] and partial_file.exists()
    assert collect_sorted_rows(
        spark.read.parquet(locations["without_2"]), "doc_id"
    ) == [(3,)]


def test_stages_rerun_only_when_an_input_table_changes(spark, corpus):
    calls = []

    def run_and_collect_ids() -> list[tuple]:
        locations = run_stages(
            spark, [make_drop_stage(1, calls)], str(corpus), str(corpus / "output")
        )
        return collect_sorted_rows(spark.read.parquet(locations["without_1"]), "doc_id")

    assert (
        run_and_collect_ids() == run_and_collect_ids() == [(2,), (3,)]
        and len(calls) == 1
    )
    write_documents(corpus, 1)
    assert run_and_collect_ids() == [] and len(calls) == 2
    pq.write_table(
        pa.table({"item_id": [1, 2], "text": ["mi ren", "tu sa"]}),
        corpus / "benchmark.parquet",
    )
    assert run_and_collect_ids() == [] and len(calls) == 3
