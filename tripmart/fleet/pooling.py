"""Ride-pooling potential per pickup location."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, zeroifnull

from tripmart.functions.calendar import to_wall_seconds
from tripmart.operators.time_blocks import assign_overlapping_days
from tripmart.periods import REPORT_MONTH, Month
from tripmart.schemas import PICKUP, RIDE_KEY, ROUTE
from tripmart.sources.tables import read_trips

POOLING_SECONDS = 300


def poolable_rides(
    trips: DataFrame, max_gap_seconds: int = POOLING_SECONDS
) -> DataFrame:
    """Count paid rides, rides with a pooling partner and partner pairs per pickup location.

    Two rides are partners if they start on the same route within ``max_gap_seconds`` of each other.
    Partners are counted as the difference of two running counts, which avoids a self-join.
    """
    paid_trips = trips.filter("total_amount > 0").dropna(subset=[PICKUP, *ROUTE])
    distinct_rides = paid_trips.select(*RIDE_KEY).distinct()
    counts_per_second = distinct_rides.groupBy(
        *ROUTE, to_wall_seconds(PICKUP).alias("second")
    ).count()
    day_window = Window.partitionBy(*ROUTE, "midnight").orderBy("second")

    def running_count(offset: int) -> Column:
        cumulative_window = day_window.rangeBetween(Window.unboundedPreceding, offset)
        return zeroifnull(F.sum("count").over(cumulative_window))

    partner_count = (
        running_count(max_gap_seconds) - running_count(-max_gap_seconds - 1) - 1
    )
    return (
        assign_overlapping_days(counts_per_second, max_gap_seconds, max_gap_seconds)
        .withColumn("partners", partner_count)
        .filter("is_own_day")
        .groupBy("pulocationid")
        .agg(
            expr("sum(count) AS rides"),
            expr("sum(IF(partners > 0, count, 0)) AS poolable_rides"),
            expr("sum(count * partners) DIV 2 AS partner_pairs"),
        )
    )


def pooling_potential(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Count the rides in a month that could have been pooled, per pickup location."""
    return poolable_rides(read_trips(spark, data_dir, month.days))
