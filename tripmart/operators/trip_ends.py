"""Explode trips into pickup and dropoff events in a single pass."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from tripmart.functions.calendar import to_wall_seconds, in_date_range
from tripmart.periods import DateRange
from tripmart.schemas import DROPOFF, PICKUP


def trip_ends(trips: DataFrame) -> DataFrame:
    """Explode each trip into a pickup and a dropoff row, with ``is_pickup`` and ``locationid``."""
    exploded_df = trips.withColumn("is_pickup", expr("explode(array(true, false))"))
    return exploded_df.withColumn(
        "locationid", expr("IF(is_pickup, pulocationid, dolocationid)")
    )


def location_events(trips: DataFrame, date_range: DateRange) -> DataFrame:
    """Return the events in ``date_range``: ``locationid``, wall-clock ``second``, ``is_pickup``.

    Pickups and dropoffs are filtered independently, each on its own location and timestamp.
    """
    exploded_df = trip_ends(
        trips.filter(
            in_date_range(PICKUP, date_range) | in_date_range(DROPOFF, date_range)
        )
    )
    event_second = to_wall_seconds(expr(f"IF(is_pickup, {PICKUP}, {DROPOFF})"))
    events = exploded_df.select("locationid", event_second.alias("second"), "is_pickup")
    is_in_range = col("second").between(
        date_range.start_second, date_range.end_second - 1
    )
    return events.filter(is_in_range & isnotnull("locationid"))


def pickup_dropoff_counts() -> list[Column]:
    """Return aggregate expressions that count pickup and dropoff events."""
    return [
        expr("count_if(is_pickup) AS pickups"),
        expr("count_if(NOT is_pickup) AS dropoffs"),
    ]
