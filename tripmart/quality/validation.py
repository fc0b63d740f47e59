"""Validate typed trips and quarantine invalid rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnotnull, lit, when

from tripmart.functions.calendar import duration_seconds, file_month, matches_file_month
from tripmart.operators.enrich import with_calendar
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.tally import aggregate_trips, total_revenue
from tripmart.periods import DAY_SECONDS
from tripmart.runtime.scratch import scratch_path
from tripmart.schemas import MONTH, PICKUP, ROUTE
from tripmart.sinks.partitions import overwrite_all_partitions
from tripmart.sources.tables import read_trips, read_zones

VALID = "valid"


def with_validation_status(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a ``verdict`` column with each trip's first validation failure, or ``valid``."""
    location_ids = broadcast_if_small(zones.select("locationid"))
    joined = trips
    for location_col in ROUTE:
        lookup_col = f"listed_{location_col}"
        joined = joined.join(
            location_ids.toDF(lookup_col),
            expr(f"{location_col} = {lookup_col}"),
            "left",
        )
    # Map each failure reason to the condition a valid trip must meet; a null result is a failure.
    rules = {
        "no_pickup": isnotnull(PICKUP),
        "other_month": matches_file_month(),
        "bad_duration": duration_seconds().between(1, DAY_SECONDS),
        "unknown_location": isnotnull("listed_pulocationid")
        & isnotnull("listed_dolocationid"),
        "bad_distance": expr("trip_distance > 0"),
        "bad_amount": expr("fare_amount >= 0 AND total_amount >= 0"),
    }
    failures = [
        when(condition, None).otherwise(reason) for reason, condition in rules.items()
    ]
    return joined.select(
        *trips.columns, coalesce(*failures, lit(VALID)).alias("verdict")
    )


def write_valid_and_quarantine(
    trips: DataFrame, zones: DataFrame, output_path: str
) -> DataFrame:
    """Write ``table=valid`` and ``table=quarantine`` under ``output_path`` in a single pass.

    Both are partitioned by the source file's year and month, which for a valid row is also its
    pickup month. Return the written row count and revenue per file and verdict.
    """
    validated = with_calendar(with_validation_status(trips, zones), *MONTH)
    is_valid = col("verdict") == VALID
    partition_cols = {
        name: when(is_valid, col(name)).otherwise(file_value)
        for name, file_value in file_month("source_file").items()
    }
    output_df = validated.withColumns(
        {"table": when(is_valid, VALID).otherwise("quarantine"), **partition_cols}
    )
    overwrite_all_partitions(output_df, output_path, ["table", *MONTH])
    written_df = trips.sparkSession.read.schema(output_df.schema).parquet(output_path)
    totals = aggregate_trips(
        written_df, ["source_file", "verdict"], "trip_count", "revenue_cents"
    )
    return totals.select(
        "source_file", "verdict", col("trip_count").alias("row_count"), total_revenue()
    )


def trip_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all trips and return the row count and revenue per file and verdict."""
    trips = read_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    return write_valid_and_quarantine(trips, zones, scratch_path(spark, "validated"))
