"""Net vehicle flow and vehicle deficits per location."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, to_date

from tripmart.functions.calendar import from_wall_seconds, slot_start
from tripmart.operators.trip_ends import location_events, pickup_dropoff_counts
from tripmart.periods import DAY_SECONDS, HOUR_SECONDS, REPORT_MONTH, DateRange, Month
from tripmart.schemas import DROPOFF, PICKUP, ROUTE
from tripmart.sources.tables import read_trips


def _running_balance(
    trips: DataFrame, date_range: DateRange, slot_seconds: int
) -> DataFrame:
    """Count events per location and time slot; ``day_balance`` is the net inflow since midnight."""
    slot_counts = (
        location_events(trips, date_range)
        .groupBy("locationid", slot_start(col("second"), slot_seconds).alias("start"))
        .agg(*pickup_dropoff_counts())
        .withColumn("midnight", slot_start(col("start"), DAY_SECONDS))
        .withColumn("net_inflow", expr("dropoffs - pickups"))
    )
    day_window = Window.partitionBy("locationid", "midnight").orderBy("start")
    cumulative_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return slot_counts.withColumn(
        "day_balance", F.sum("net_inflow").over(cumulative_window)
    )


def hourly_net_flow(trips: DataFrame, date_range: DateRange) -> DataFrame:
    """Return pickups, dropoffs and the running daily balance per location and hour with events."""
    return _running_balance(trips, date_range, HOUR_SECONDS).select(
        "locationid",
        from_wall_seconds("start").alias("hour_start"),
        "pickups",
        "dropoffs",
        "net_inflow",
        "day_balance",
    )


def cars_needed(trips: DataFrame, date_range: DateRange) -> DataFrame:
    """Return the peak vehicle deficit per location and day, relative to the count at midnight.

    Events in the same second are treated as simultaneous.
    """
    completed_trips = trips.dropna(subset=ROUTE).filter(col(DROPOFF) > col(PICKUP))
    return (
        _running_balance(completed_trips, date_range, 1)
        .groupBy("locationid", "midnight")
        .agg(
            to_date(from_wall_seconds("midnight")).alias("trip_date"),
            F.sum("pickups").alias("pickups"),
            F.sum("dropoffs").alias("dropoffs"),
            expr("greatest(-min(day_balance), 0) AS cars_needed"),
        )
        .drop("midnight")
    )


def zone_hourly_net_flow(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return the hourly net vehicle flow per location for a month."""
    return hourly_net_flow(read_trips(spark, data_dir), month.days)


def zone_car_deficit(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return the vehicles each location needs at midnight to serve a day without repositioning."""
    return cars_needed(read_trips(spark, data_dir), month.days)
