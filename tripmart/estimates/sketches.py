"""Sketches and summaries of the full history whose size is independent of the trip count."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    xxhash64,
)

from tripmart.operators.enrich import with_calendar
from tripmart.operators.tally import aggregate_trips
from tripmart.runtime.scratch import scratch_path
from tripmart.schemas import MONTH, PICKUP, ROUTE
from tripmart.sources.tables import read_trips

FARE_PERCENTILES = (50, 90, 99)
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000
# 2 ** 14 registers give a standard error below 1%, in at most 16 KiB per day.
ROUTE_SKETCH_BITS = 14
TOP_SLOTS = 20


def fare_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate fare percentiles per month and payment type; each result is an observed fare."""
    group_keys = (*MONTH, "payment_type")
    probabilities = [percentile / 100 for percentile in FARE_PERCENTILES]
    fare_stats = (
        with_calendar(trips.dropna(subset=[PICKUP, "fare_amount"]), *MONTH)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("fare_count"),
            percentile_approx("fare_amount", probabilities, QUANTILE_ACCURACY).alias(
                "fares"
            ),
        )
    )
    fare_by_percentile = explode(map_from_arrays(lit(list(FARE_PERCENTILES)), "fares"))
    exploded = fare_stats.select("*", fare_by_percentile.alias("percent", "fare"))
    return exploded.select(*group_keys, "percent", "fare_count", "fare")


def store_daily_route_sketches(trips: DataFrame, path: str) -> DataFrame:
    """Write daily trip counts and HyperLogLog route sketches as a new table, and read it back."""
    valid_trips = with_calendar(trips.dropna(subset=[PICKUP, *ROUTE]), "trip_date")
    daily_sketches = valid_trips.groupBy("trip_date").agg(
        count("*").alias("trip_count"),
        hll_sketch_agg(xxhash64(*ROUTE), ROUTE_SKETCH_BITS).alias("sketch"),
    )
    daily_sketches.write.parquet(path)
    return trips.sparkSession.read.schema(daily_sketches.schema).parquet(path)


def estimate_distinct_routes(daily_sketches: DataFrame) -> DataFrame:
    """Estimate the distinct route count per day, month and year by merging daily sketches."""
    periods = expr(
        "explode(array(daily_date, left(daily_date, 7), left(daily_date, 4)))"
    )
    return (
        with_calendar(daily_sketches, "daily_date")
        .withColumn("period", periods)
        .groupBy("period")
        .agg(
            F.sum("trip_count").alias("trip_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("routes"),
        )
    )


def busiest_slots(trips: DataFrame, top_n: int = TOP_SLOTS) -> DataFrame:
    """Return the ``top_n`` (route, hour of week) combinations by trip count.

    Counts are exact. A frequent-items sketch with an error below one trip in 100,000 needs about
    as many counters per task as the exact aggregation, and all of them merge in a single task.
    """
    slot_keys = (*ROUTE, "week_hour")
    sort_cols = [desc("trip_count"), *slot_keys]
    slot_counts = aggregate_trips(
        trips.dropna(subset=[PICKUP, *ROUTE]), slot_keys, "trip_count"
    )
    rank = row_number().over(Window.orderBy(*sort_cols)).alias("slot_rank")
    top_slots = slot_counts.orderBy(*sort_cols).limit(top_n)
    return top_slots.select(
        rank, *slot_keys, col("trip_count").alias("estimated_trips")
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly fare quantiles, which are more robust to outliers than the mean fare."""
    return fare_quantiles(read_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct route count per period using only stored daily sketches."""
    path = scratch_path(spark, "route_sketches")
    return estimate_distinct_routes(
        store_daily_route_sketches(read_trips(spark, data_dir), path)
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 (route, hour of week) combinations by trip count over the full history."""
    return busiest_slots(read_trips(spark, data_dir))
