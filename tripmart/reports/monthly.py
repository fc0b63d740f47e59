"""The five metrics of the monthly report.

Each metric has a transformation that accepts individual trips or finer-grained aggregates, and a
query function that applies it to one month read from a data directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.ranking import TOP_ZONES, top_n
from tripmart.operators.tally import (
    FARE_MEASURES,
    avg_fare,
    aggregate_trips,
    aggregate_by_zone,
    total_revenue,
)
from tripmart.periods import REPORT_MONTH, Month
from tripmart.sources.tables import read_trips, read_zones


def trips_per_day(trips: DataFrame) -> DataFrame:
    return aggregate_trips(trips, ["trip_date"], "trip_count")


def revenue_per_day(trips: DataFrame) -> DataFrame:
    return aggregate_trips(trips, ["trip_date"], "revenue_cents").select(
        "trip_date", total_revenue()
    )


def trips_per_hour(trips: DataFrame) -> DataFrame:
    return aggregate_trips(trips, ["hour"], "trip_count")


def mean_fare_per_payment_type(trips: DataFrame) -> DataFrame:
    """Average fares per payment type, including the null type and zero or negative fares."""
    return aggregate_trips(trips, ["payment_type"], *FARE_MEASURES).select(
        "payment_type", avg_fare()
    )


def busiest_zones(trips: DataFrame, zones: DataFrame, n: int = TOP_ZONES) -> DataFrame:
    """Return the top ``n`` zone names by pickups, excluding locations missing from the lookup."""
    counts = aggregate_by_zone(
        trips, zones, ["pu_zone"], "trip_count", listed_only=True
    )
    return top_n(
        counts.toDF("pickup_zone", "trip_count"), "trip_count", "pickup_zone", n
    )


def daily_trips(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return daily trip counts for ``month``, sorted by date."""
    return trips_per_day(read_trips(spark, data_dir, month.days)).orderBy("trip_date")


def daily_revenue(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return daily revenue for ``month``, net of refunds and sorted by date."""
    return revenue_per_day(read_trips(spark, data_dir, month.days)).orderBy("trip_date")


def hourly_trips(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return trip counts per hour of the day for ``month``, sorted by hour."""
    return trips_per_hour(read_trips(spark, data_dir, month.days)).orderBy("hour")


def avg_fare_by_payment(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return the average fare per payment type for ``month``."""
    return mean_fare_per_payment_type(read_trips(spark, data_dir, month.days))


def busiest_pickup_zones(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return the top ten pickup zones by trip count for ``month``."""
    return busiest_zones(
        read_trips(spark, data_dir, month.days), read_zones(spark, data_dir)
    )
