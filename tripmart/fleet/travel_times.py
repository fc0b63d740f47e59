"""Travel time statistics per route."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripmart.functions.amounts import from_hundredths, to_hundredths
from tripmart.functions.calendar import is_rush_hour
from tripmart.operators.plausible import filter_plausible_durations
from tripmart.operators.quantiles import MEDIAN, exact_quantiles
from tripmart.periods import HOUR_SECONDS
from tripmart.schemas import PICKUP, ROUTE
from tripmart.sources.tables import read_trips


def duration_percentiles(trips: DataFrame) -> DataFrame:
    """Compute exact median and p90 durations and average speed per route and rush-hour flag."""
    valid_trips = filter_plausible_durations(
        trips.dropna(subset=ROUTE).filter("trip_distance > 0")
    )
    valid_trips = valid_trips.withColumn("rush_hour", is_rush_hour(PICKUP))
    group_keys = (*ROUTE, "rush_hour")
    quantiles = {"median_seconds": MEDIAN, "p90_seconds": Fraction(9, 10)}
    sum_cols = {
        "distance": to_hundredths("trip_distance"),
        "seconds": col("duration_seconds"),
    }
    route_stats = exact_quantiles(
        valid_trips, group_keys, "duration_seconds", quantiles, sum_cols
    )
    avg_mph = from_hundredths("distance") / (col("seconds") / HOUR_SECONDS)
    return route_stats.select(
        *group_keys,
        col("row_count").alias("trip_count"),
        *quantiles,
        avg_mph.alias("avg_mph")
    )


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median and p90 travel times and average speed per route over all trips."""
    return duration_percentiles(read_trips(spark, data_dir))
