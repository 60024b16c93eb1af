"""Publish the repaired flights and an audit log of every changed value."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.errors import OutputInUseError
from ontime.operators.materialize import materialize_parquet
from ontime.operators.selection import deduplicate_by_key
from ontime.plans.repairs import ORIGINAL_VALUES, changed_values, repair_flights
from ontime.sources.folders import Folder
from ontime.sources.tables import publish_table

FLIGHTS_TABLE = "repaired_flights"
REPAIR_LOG_TABLE = "repair_log"


def run_flight_repair(
    flights: DataFrame, airports: DataFrame, carriers: DataFrame, output: str
) -> DataFrame:
    """Overwrite ``repaired_flights`` and ``repair_log`` under ``output`` and return the stored flights table.

    The result has one row per flight, with all input columns plus a ``repairs`` count.
    """
    for table in (FLIGHTS_TABLE, REPAIR_LOG_TABLE):
        if Folder(flights.sparkSession, f"{output}/{table}").contains_any(
            flights.inputFiles()
        ):
            raise OutputInUseError(
                f"{output}/{table} holds this job's input and was left as it is."
            )
    repaired_df = repair_flights(
        materialize_parquet(deduplicate_by_key(flights, "flight_id"), "flights"),
        airports,
        carriers,
    )
    publish_table(
        repaired_df.select("flight_id", F.inline(changed_values())),
        output,
        REPAIR_LOG_TABLE,
    )
    return publish_table(
        repaired_df.withColumn("repairs", F.size(changed_values())).drop(
            ORIGINAL_VALUES
        ),
        output,
        FLIGHTS_TABLE,
    )
