"""Change detection for resent files and new versions of the zone lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when, zeroifnull

from tripmart.functions.amounts import from_hundredths, to_hundredths
from tripmart.operators.deliveries import get_latest_deliveries
from tripmart.operators.enrich import ZONE_ATTRIBUTES
from tripmart.operators.trip_ends import pickup_dropoff_counts, trip_ends
from tripmart.schemas import RIDE_KEY, TRIPS
from tripmart.sources.tables import (
    read_resends,
    read_trips,
    read_zone_lines,
    read_zones,
)
from tripmart.sources.zone_csv import parse_zone_lines


def diff_rides(trips: DataFrame, resends: DataFrame) -> DataFrame:
    """Return rides inserted, deleted or updated by a file's latest delivery, with revenue deltas.

    A ride's rows are compared as a multiset: on all columns, including duplicate counts. Both
    versions are counted per distinct row rather than joined, so duplicates cause no join fan-out.
    """
    latest = get_latest_deliveries(resends)
    old_trips = trips.join(latest, "source_file", "semi").selectExpr(
        *TRIPS.names, "false AS is_new"
    )
    new_trips = resends.join(latest, latest.columns, "semi").selectExpr(
        *TRIPS.names, "true AS is_new"
    )
    row_counts = (
        old_trips.union(new_trips)
        .groupBy(*TRIPS.names)
        .agg(expr("count_if(NOT is_new) AS old"), expr("count_if(is_new) AS new"))
    )
    rides = row_counts.groupBy("source_file", *RIDE_KEY).agg(
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        F.sum(zeroifnull(to_hundredths("total_amount")) * expr("new - old")).alias(
            "cents"
        ),
        expr("any(old <> new) AS differs"),
    )
    change_type = (
        when(col("old_rows") == 0, "insert")
        .when(col("new_rows") == 0, "delete")
        .otherwise("update")
    )
    return rides.filter("differs").select(
        "source_file",
        *RIDE_KEY,
        change_type.alias("change_type"),
        "old_rows",
        "new_rows",
        from_hundredths("cents").alias("revenue_delta"),
    )


def diff_locations(old_zones: DataFrame, new_zones: DataFrame) -> DataFrame:
    """Return the locations added, removed or changed between two versions of the zone lookup."""
    attributes = struct(*ZONE_ATTRIBUTES)
    joined = old_zones.select("locationid", attributes.alias("old")).join(
        new_zones.select("locationid", attributes.alias("new")), "locationid", "full"
    )
    return joined.filter("old IS DISTINCT FROM new").selectExpr(
        "locationid",
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
        " AS change_type",
        "old.zone AS old_zone",
        "new.zone AS new_zone",
    )


def with_affected_trip_counts(locations: DataFrame, trips: DataFrame) -> DataFrame:
    """Add the number of ``pickups`` and ``dropoffs`` at each ``locationid``."""
    trip_counts = trip_ends(trips).groupBy("locationid").agg(*pickup_dropoff_counts())
    return locations.join(trip_counts, "locationid", "left").fillna(
        0, ["pickups", "dropoffs"]
    )


def resend_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes between the initial and latest delivery of each resent file."""
    return diff_rides(read_trips(spark, data_dir), read_resends(spark, data_dir))


def lookup_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the archived zone file against the current lookup and count the affected trips."""
    new_zones = parse_zone_lines(read_zone_lines(spark, data_dir))
    changes = diff_locations(read_zones(spark, data_dir), new_zones)
    return with_affected_trip_counts(changes, read_trips(spark, data_dir))
