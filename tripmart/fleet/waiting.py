"""Wait times between a dropoff and the next pickup at the same location."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from tripmart.operators.time_blocks import assign_overlapping_days
from tripmart.operators.trip_ends import location_events, pickup_dropoff_counts
from tripmart.periods import HOUR_SECONDS, REPORT_MONTH, DateRange, Month
from tripmart.sources.tables import read_trips

MAX_WAIT_SECONDS = 3600


def waits_after_dropoff(trips: DataFrame, date_range: DateRange) -> DataFrame:
    """Aggregate dropoffs in ``date_range`` and their mean wait by location and hour of day.

    A dropoff is ``served`` if a pickup follows at the same location within one hour.
    """
    counts_per_second = (
        location_events(trips, date_range.widened(after=1))
        .groupBy("locationid", "second")
        .agg(*pickup_dropoff_counts())
    )
    lookahead_window = (
        Window.partitionBy("locationid", "midnight")
        .orderBy(desc("second"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_pickup = F.min(expr("IF(pickups > 0, second, NULL)")).over(lookahead_window)
    waits = (
        assign_overlapping_days(counts_per_second, seconds_after=MAX_WAIT_SECONDS)
        .filter(col("midnight") < date_range.end_second)
        .withColumn("wait", next_pickup - col("second"))
        .filter("is_own_day AND dropoffs > 0")
        .withColumn("served", expr(f"IF(wait <= {MAX_WAIT_SECONDS}, dropoffs, 0)"))
    )
    hour = expr(f"int((second - midnight) DIV {HOUR_SECONDS}) AS hour")
    return waits.groupBy("locationid", hour).agg(
        F.sum("dropoffs").alias("dropoffs"),
        F.sum("served").alias("served"),
        expr("try_divide(sum(served * wait), sum(served)) AS avg_wait_seconds"),
    )


def next_pickup_wait(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return the mean wait from a month's dropoffs to the next pickup at the same location."""
    return waits_after_dropoff(read_trips(spark, data_dir), month.days)
