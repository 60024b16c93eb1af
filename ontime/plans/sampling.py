"""Random samples of the flight history, for trial runs and previews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.functions.delays import is_delayed
from ontime.functions.draws import SEED, seeded_hash, lottery_quantile
from ontime.functions.measures import percentage
from ontime.functions.schedule import distance_group
from ontime.operators.selection import filter_lowest_keys, deduplicate_by_key

DEFAULT_SAMPLE_SIZE = 200_000


def flight_sample(
    flights: DataFrame, size: int = DEFAULT_SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Return a uniform sample of exactly ``size`` distinct flights, or all of them if there are fewer.

    The flights with the lowest seeded hash of ``flight_id`` are selected, so the sample is deterministic and
    duplicate rows do not increase a flight's selection probability.
    """
    approx_flight_count = flights.select(F.approx_count_distinct("flight_id")).first()[
        0
    ]
    sample_key = seeded_hash("flight_id", "sample", seed)
    return deduplicate_by_key(
        filter_lowest_keys(
            flights, sample_key, size, approx_flight_count, lottery_quantile
        ),
        "flight_id",
    )


def sampled_distance_rate(
    flights: DataFrame, fraction: float = 0.1, seed: int = SEED
) -> DataFrame:
    """Estimate the distance report from a random ``fraction`` of rows, with standard errors and exact group sizes."""
    rate = F.col("delay_rate")
    return (
        flights.withColumn("is_drawn", F.rand(seed) < fraction)
        .groupBy(distance_group().alias("distance_group"))
        .agg(
            F.count("*").alias("total_flights"),
            F.count_if("is_drawn").alias("sampled_flights"),
            F.count_if(F.col("is_drawn") & is_delayed()).alias("sampled_delayed"),
        )
        .withColumn("delay_rate", percentage("sampled_delayed", "sampled_flights"))
        .withColumn(
            "standard_error",
            F.sqrt(F.try_divide(rate * (100 - rate), "sampled_flights")),
        )
    )
