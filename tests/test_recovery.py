"""Verify that results can be recomputed after an executor loses its shuffle files and cached blocks."""

import pytest
from pyspark.sql import SparkSession

from ontime.catalog import get_query_sql
from ontime.jobs import queries as jobs
from ontime.ml import queries as ml
from ontime.plans import queries as plans
from tests.support import assert_same_rows, run_sql


def simulate_executor_data_loss(spark: SparkSession) -> None:
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.usefixtures("tight_limits")
@pytest.mark.parametrize(
    "query", [jobs.report_restatement, plans.delay_chains, ml.baseline_roc_curve]
)
def test_result_is_recomputed_from_shared_storage_after_executor_data_loss(
    spark, awkward_dir, query
):
    result = query(spark, awkward_dir)
    result.toArrow()
    simulate_executor_data_loss(spark)
    assert_same_rows(result, run_sql(get_query_sql(query), awkward_dir))
