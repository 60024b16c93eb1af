"""Column expressions for flight schedules and distances. None depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 24 * 60

# Distance group labels and their inclusive lower bounds in miles.
SHORT_HAUL = "Short Haul (< 500 mi)"
MEDIUM_HAUL = "Medium Haul (500-2000 mi)"
LONG_HAUL = "Long Haul (> 2000 mi)"
MEDIUM_HAUL_MIN_MILES = 500
LONG_HAUL_MIN_MILES = 2000


def dep_hour(column: str = "crs_dep_time") -> Column:
    """Extract the hour from an HHMM time without a range check: 59 gives 0, 2400 gives 24 and -5 gives -1."""
    return F.floor(F.col(column) / 100).cast("int")


def is_valid_hhmm(column: str = "crs_dep_time") -> Column:
    """Return whether an HHMM value is a valid time of day, including 2400. Never null."""
    hhmm = F.col(column)
    return hhmm.isNotNull() & hhmm.between(0, 2400) & (hhmm % 100 < 60)


def scheduled_minute() -> Column:
    """Return the scheduled departure in minutes since the Unix epoch. 2400 rolls over to 00:00 the next day."""
    epoch_day = F.unix_date(flight_day()).cast("long")
    return epoch_day * MINUTES_PER_DAY + dep_hour() * 60 + F.col("crs_dep_time") % 100


def flight_day() -> Column:
    """Return the calendar date of the flight."""
    return F.to_date("fl_date")


def month_start() -> Column:
    """Return the first day of the flight's month."""
    return F.trunc(flight_day(), "month")


def distance_group(column: str = "distance", missing: str = LONG_HAUL) -> Column:
    """Bucket a distance into short, medium or long haul. Null distances get the ``missing`` label."""
    miles = F.col(column)
    return (
        F.when(miles.isNull(), missing)
        .when(miles < MEDIUM_HAUL_MIN_MILES, SHORT_HAUL)
        .when(miles < LONG_HAUL_MIN_MILES, MEDIUM_HAUL)
        .otherwise(LONG_HAUL)
    )
