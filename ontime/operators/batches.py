"""Split a stored table into batches for a job that processes its input incrementally."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def batch_by_time(df: DataFrame, time_col: str, num_batches: int) -> Column:
    """Return a zero-based batch index that is non-decreasing in ``time_col``; batches are roughly equal in size."""
    quantiles = [batch / num_batches for batch in range(1, num_batches + 1)]
    bounds = (
        df.select(
            F.percentile_approx(time_col, quantiles, 100 * num_batches).cast(
                "array<string>"
            )
        ).first()[0]
        or []
    )
    split_points = F.lit(bounds[:-1]).cast("array<timestamp_ntz>")
    return F.size(F.filter(split_points, lambda bound: bound < F.col(time_col)))
