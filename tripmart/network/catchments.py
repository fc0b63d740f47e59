"""Catchment areas: connected components of the graph linking locations to main destinations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr

from tripmart.operators.enrich import filter_airports
from tripmart.operators.tally import aggregate_trips
from tripmart.operators.trip_ends import trip_ends
from tripmart.runtime.scratch import IterationCheckpoint
from tripmart.schemas import ROUTE
from tripmart.sources.tables import read_trips, read_zones

HOPS_PER_PASS = 4


def find_main_destinations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each location's most frequent destination, excluding airports and self-loops."""
    routes = aggregate_trips(
        trips.filter("pulocationid <> dolocationid"), ROUTE, "trip_count"
    )
    for location_col in ROUTE:
        routes = routes.join(
            filter_airports(zones), expr(f"{location_col} = locationid"), "anti"
        )
    top_destination = (
        "min(IF(is_pickup, struct(-trip_count, dolocationid), NULL)).dolocationid"
    )
    return (
        trip_ends(routes)
        .groupBy("locationid")
        .agg(expr(top_destination).alias("main_destination"))
    )


def assign_catchments(locations: DataFrame) -> DataFrame:
    """Add ``catchment_id`` and ``catchment_size`` to the result of ``find_main_destinations``.

    Following main destinations always ends in a cycle, and locations that reach the same cycle form
    a catchment. Uses pointer jumping: each location tracks a pointer (``ahead``) and the minimum id
    on the path to it (``least``). Each pass multiplies the hops a pointer covers, so even long
    paths take only a few passes.
    """
    initial_pointers = locations.withColumn(
        "ahead", coalesce("main_destination", "locationid")
    )
    checkpoint = IterationCheckpoint("pointers")
    pointers, metrics = checkpoint.store_observing(
        initial_pointers.withColumn("least", col("ahead")),
        count("*").alias("locations"),
    )

    def join_successors(df: DataFrame) -> DataFrame:
        successors = pointers.select("locationid", "ahead", "least")
        return df.join(
            successors.toDF("via", "beyond", "least_beyond"), expr("ahead = via")
        )

    hops = 1
    while hops < metrics["locations"]:
        next_pointers = pointers
        for _ in range(HOPS_PER_PASS - 1):
            next_pointers = join_successors(next_pointers).selectExpr(
                *locations.columns,
                "beyond AS ahead",
                "least(least, least_beyond) AS least",
            )
        pointers, hops = checkpoint.store(next_pointers), hops * HOPS_PER_PASS

    members = join_successors(pointers).selectExpr(
        *locations.columns, "least_beyond AS loop"
    )
    catchments = members.groupBy("loop").agg(
        F.min("locationid").alias("catchment_id"), count("*").alias("catchment_size")
    )
    return members.join(catchments, "loop").drop("loop")


def zone_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's main destination and catchment area, using all trips."""
    return assign_catchments(
        find_main_destinations(read_trips(spark, data_dir), read_zones(spark, data_dir))
    )
