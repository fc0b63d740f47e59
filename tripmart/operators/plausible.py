"""Plausibility filters for trips. Statistics and models apply them; reports count every trip."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripmart.functions.calendar import duration_seconds
from tripmart.periods import HOUR_SECONDS

# Durations outside these bounds indicate a clock error or a meter left running.
SHORTEST_SECONDS = 60
LONGEST_SECONDS = 3 * HOUR_SECONDS
PLAUSIBLE_DISTANCE = "trip_distance > 0 AND trip_distance <= 100"
PLAUSIBLE_FARE = "fare_amount > 0 AND fare_amount <= 500"


def filter_plausible_durations(trips: DataFrame) -> DataFrame:
    """Add ``duration_seconds`` and keep only trips whose duration is within the plausible range."""
    trips_with_duration = trips.withColumn("duration_seconds", duration_seconds())
    return trips_with_duration.filter(
        col("duration_seconds").between(SHORTEST_SECONDS, LONGEST_SECONDS)
    )
