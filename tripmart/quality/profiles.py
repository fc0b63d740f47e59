"""Profiling of typed trips: column statistics, counts, unmatched locations and fare outliers."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    isnotnull,
    lit,
    posexplode,
    when,
)

from tripmart.functions.amounts import (
    from_hundredths,
    to_hundredths,
    mean_of_hundredths,
)
from tripmart.functions.calendar import file_key
from tripmart.operators.joins import materialize_for_join
from tripmart.operators.quantiles import exact_quantiles
from tripmart.operators.tally import aggregate_trips
from tripmart.operators.trip_ends import trip_ends
from tripmart.periods import REPORT_MONTH, Month
from tripmart.schemas import MONTH, PICKUP, ROUTE
from tripmart.sources.tables import read_trips, read_zones
from tripmart.sources.zone_csv import PLACEHOLDERS

PROFILED_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "tip_amount",
    "tolls_amount",
    "total_amount",
)
MIN_BAND_ROWS = 20
IQR_MULTIPLIER = 3


def profile_measures(trips: DataFrame) -> DataFrame:
    """Compute null, zero, negative and distinct counts, min, max and mean per file and measure.

    All statistics come from each column's histogram, so exact distinct counts need no extra pass.
    """
    values = posexplode(array(*PROFILED_COLUMNS)).alias("position", "value")
    histogram = (
        trips.select("source_file", values)
        .groupBy("source_file", "position", "value")
        .count()
        .withColumn("column_name", lit(list(PROFILED_COLUMNS))[col("position")])
    )
    exact_sum = F.sum(to_hundredths("value") * col("count"))

    def count_where(condition: str) -> Column:
        return expr(f"sum(IF({condition}, count, 0))")

    return histogram.groupBy("source_file", "column_name").agg(
        F.sum("count").alias("row_count"),
        count_where("value IS NULL").alias("null_count"),
        count_where("value = 0").alias("zero_count"),
        count_where("value < 0").alias("negative_count"),
        count("value").alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        mean_of_hundredths(exact_sum, count_where("value IS NOT NULL")).alias(
            "mean_value"
        ),
    )


def reconcile_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips per pickup month under each definition used by the jobs and reports."""
    counts = aggregate_trips(
        trips, [*MONTH, "source_file", "pulocationid"], "trip_count", "vendor_trips"
    )
    counts_with_zones = counts.join(zones, expr("pulocationid = locationid"), "left")
    expected_file = file_key(expr("make_date(year, month, 1)"))

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("trip_count")).otherwise(0))

    return counts_with_zones.groupBy(*MONTH).agg(
        F.sum("trip_count").alias("all_rows"),
        F.sum("vendor_trips").alias("vendor_rows"),
        count_where(isnotnull("year")).alias("timed_rows"),
        count_where(isnotnull("locationid")).alias("listed_rows"),
        count_where(~col("zone").isin("", *PLACEHOLDERS)).alias("named_rows"),
        count_where(col("source_file") == expected_file).alias("own_file_rows"),
    )


def find_unmatched_locations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip totals per role for location IDs missing from the lookup, including null."""
    location_totals = (
        trip_ends(trips)
        .groupBy("is_pickup", "locationid")
        .agg(
            count("*").alias("trip_count"),
            from_hundredths(F.sum(to_hundredths("total_amount"))).alias(
                "total_revenue"
            ),
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
        )
    )
    role = expr("IF(is_pickup, 'pickup', 'dropoff') AS role")
    return (
        location_totals.join(zones, "locationid", "anti")
        .select(role, "*")
        .drop("is_pickup")
    )


def find_high_fare_outliers(trips: DataFrame) -> DataFrame:
    """Return trips whose fare is a high outlier within their one-mile distance band.

    Outliers exceed Q3 + 3 * IQR. Bands with fewer than ``MIN_BAND_ROWS`` trips are skipped.
    """
    banded_trips = trips.filter("trip_distance > 0 AND fare_amount > 0").withColumns(
        {"mile_band": floor("trip_distance"), "cents": to_hundredths("fare_amount")}
    )
    quartiles = {"q1": Fraction(1, 4), "q3": Fraction(3, 4)}
    thresholds = (
        exact_quantiles(banded_trips, ["mile_band"], "cents", quartiles)
        .filter(col("row_count") >= MIN_BAND_ROWS)
        .selectExpr("mile_band", f"q3 + {IQR_MULTIPLIER} * (q3 - q1) AS limit_cents")
    )
    outliers = banded_trips.join(
        materialize_for_join(thresholds, "fare_limits"), "mile_band"
    ).filter("cents > limit_cents")
    fare_limit = from_hundredths("limit_cents").alias("fare_limit")
    return outliers.select(
        PICKUP, *ROUTE, "trip_distance", "fare_amount", "mile_band", fare_limit
    )


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the measures of every monthly file to help detect bad deliveries."""
    return profile_measures(read_trips(spark, data_dir))


def trip_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the differing trip totals across reports, per month."""
    return reconcile_counts(read_trips(spark, data_dir), read_zones(spark, data_dir))


def unmatched_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips and revenue that cannot be mapped to a zone, by location ID."""
    return find_unmatched_locations(
        read_trips(spark, data_dir), read_zones(spark, data_dir)
    )


def fare_outliers(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return a month's high fare outliers by distance, which can distort means and revenue."""
    return find_high_fare_outliers(read_trips(spark, data_dir, month.days))
