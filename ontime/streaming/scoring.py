"""Score scheduled flights as they are published."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ontime.functions.measures import sum_columns
from ontime.functions.schedule import flight_day
from ontime.ml.models import DelayModel
from ontime.streaming.output import StreamOutput
from ontime.streaming.seen_ids import SeenIds

_SCORES_TABLE = "schedule_scores"
_OUTLOOK_TABLE = "expected_delays"
_KEYS = ["origin", "fl_day"]
_SCORE_COLUMNS = ("schedule_id", *_KEYS, "probability", "prediction")


def start_schedule_scoring(
    schedule: DataFrame, output: StreamOutput, model: DelayModel
) -> list[StreamingQuery]:
    """Append one score per scheduled flight, plus each batch's expected delay totals per airport and day."""
    seen_ids = SeenIds(output, "schedule_id")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scores_df = model.score(seen_ids.admit(batch_df, batch_id)).withColumn(
            "fl_day", flight_day()
        )
        written_df = output.write_batch(
            _SCORES_TABLE, scores_df.select(*_SCORE_COLUMNS), batch_id
        )
        aggregations = F.count("*").alias("flights"), F.sum("probability").alias(
            "expected_delayed"
        )
        output.write_batch(
            _OUTLOOK_TABLE, written_df.groupBy(*_KEYS).agg(*aggregations), batch_id
        )

    return [output.each_batch(_SCORES_TABLE, schedule, "append", process_batch)]


def schedule_scores(output: StreamOutput) -> DataFrame:
    """Read the scores of all scheduled flights processed so far."""
    return output.table(_SCORES_TABLE)


def read_expected_delays(output: StreamOutput) -> DataFrame:
    """Return the scheduled flight count and expected number of delayed flights per airport and day."""
    return (
        output.table(_OUTLOOK_TABLE)
        .groupBy(*_KEYS)
        .agg(*sum_columns("flights", "expected_delayed"))
    )
