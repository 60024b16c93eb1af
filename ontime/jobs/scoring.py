"""Batch inference: score scheduled flights with a saved delay model."""

from pyspark.sql import DataFrame, SparkSession

from ontime.ml.models import DelayModel
from ontime.operators.selection import deduplicate_by_key
from ontime.schema import FLIGHT_SCHEDULE
from ontime.sources.tables import publish_table


def run_scoring(
    spark: SparkSession, model: str, schedule_path: str, output: str
) -> DataFrame:
    """Predict the departure delay probability for every flight in the Parquet table at ``schedule_path``.

    Uses only the model saved at ``model``. Unseen airports and carriers and missing numeric values use the
    model's fallbacks, so no flight is dropped. Overwrites and returns the table ``<output>/predictions``.
    """
    schedule_df = deduplicate_by_key(
        spark.read.schema(FLIGHT_SCHEDULE).parquet(schedule_path), "schedule_id"
    )
    scored_df = DelayModel.load(spark, model).score(schedule_df)
    return publish_table(
        scored_df.select("schedule_id", "probability", "prediction"),
        output,
        "predictions",
    )
