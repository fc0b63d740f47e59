"""Concurrent trip counts over time."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, when

from tripmart.functions.calendar import (
    duration_seconds,
    from_wall_seconds,
    slot_start,
    to_wall_seconds,
    in_date_range,
)
from tripmart.periods import DAY_SECONDS, HOUR_SECONDS, REPORT_MONTH, DateRange, Month
from tripmart.schemas import DROPOFF, PICKUP
from tripmart.sources.tables import read_trips


def _occupancy_deltas(trips: DataFrame, date_range: DateRange) -> DataFrame:
    """Return each ``change`` in the active trip count with its ``second``; days start from zero.

    Trips last at most one day. A trip that crosses midnight gets another start event at midnight,
    so each day's running sum can be computed independently.
    """
    valid_trips = trips.filter(
        in_date_range(PICKUP, date_range.widened(before=1))
        & duration_seconds().between(1, DAY_SECONDS)
    )
    start = to_wall_seconds(PICKUP)
    end = to_wall_seconds(DROPOFF)
    event = col("event")
    midnight = slot_start(end, DAY_SECONDS)
    second = (
        when(event == 0, start).when(event == 1, end).when(midnight > start, midnight)
    )
    events = valid_trips.withColumn("event", expr("explode(array(0, 1, 2))")).select(
        second.alias("second"), expr("IF(event = 1, -1, 1) AS change")
    )
    return events.filter(
        col("second").between(date_range.start_second, date_range.end_second - 1)
    )


def hourly_concurrent_trips(trips: DataFrame, date_range: DateRange) -> DataFrame:
    """Return the peak and mean number of concurrent trips for every hour in ``date_range``.

    A trip is active from pickup (inclusive) to dropoff (exclusive). Trips longer than a day are
    treated as timestamp errors and excluded.
    """
    hours = trips.sparkSession.range(
        date_range.start_second, date_range.end_second, HOUR_SECONDS, 1
    )
    deltas = (
        _occupancy_deltas(trips, date_range)
        .union(hours.selectExpr("id", "0"))
        .groupBy("second")
        .agg(F.sum("change").alias("change"))
    )
    second = col("second")
    hour_start = slot_start(second, HOUR_SECONDS)
    day_window = Window.partitionBy(slot_start(second, DAY_SECONDS)).orderBy(second)
    concurrency = deltas.select(
        hour_start.alias("start"),
        F.sum("change")
        .over(day_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("rides"),
        (
            coalesce(lead(second).over(day_window), hour_start + HOUR_SECONDS) - second
        ).alias("seconds"),
    )
    hourly = concurrency.groupBy("start").agg(
        from_wall_seconds("start").alias("hour_start"),
        F.max("rides").alias("peak_trips"),
        expr(f"sum(rides * seconds) / {HOUR_SECONDS} AS mean_trips"),
    )
    return hourly.drop("start")


def peak_trips_in_progress(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return the peak and mean number of concurrent trips for each hour of a month."""
    return hourly_concurrent_trips(read_trips(spark, data_dir), month.days)
