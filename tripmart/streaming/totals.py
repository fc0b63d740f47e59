"""Streaming aggregations for reports, held in Spark's state store and published every batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.enrich import with_zone
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.ranking import TOP_ZONES, ranking_order, top_n_per_group
from tripmart.operators.route_totals import ROUTE_MONTH, route_totals
from tripmart.operators.tally import aggregate_trips, aggregate_by_zone, total_revenue
from tripmart.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INT,
    MONTH,
    MONTH_FIELDS,
    ROUTE,
    ROUTE_TOTALS,
    STRING,
    schema,
)
from tripmart.sinks.month_merge import merge_once, replacing
from tripmart.sinks.month_tables import MonthTable
from tripmart.sinks.stream_tables import SnapshotTable
from tripmart.sources.tables import read_zones
from tripmart.streaming.job import StreamJob
from tripmart.streaming.replay import replay_trips

# Kept low: state is bounded by locations and dates, and each partition commits files every batch.
STATE_PARTITIONS = 8

DAILY_REPORT = schema(
    trip_date=DATE, do_borough=STRING, trip_count=BIGINT, total_revenue=DOUBLE
)
LEADERBOARD = schema(MONTH_FIELDS, zone_rank=INT, pickup_zone=STRING, trip_count=BIGINT)


def route_totals_job(
    trips: DataFrame, path: str, state_partitions: int = STATE_PARTITIONS
) -> StreamJob:
    """Build a job that upserts changed route totals into a table partitioned by year and month."""
    table = MonthTable(trips.sparkSession, f"{path}/route_totals", ROUTE_TOTALS)

    def upsert(updated_totals: DataFrame, batch_id: int) -> None:
        merge_once(table, f"batch-{batch_id}", updated_totals, replacing(ROUTE_MONTH))

    return StreamJob(
        path, route_totals(trips), upsert, table.read, "update", state_partitions
    )


def daily_report_job(
    trips: DataFrame,
    path: str,
    zones: DataFrame,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamJob:
    """Build a job that maintains a report of daily trips and revenue by drop-off borough."""
    table = SnapshotTable(trips.sparkSession, f"{path}/daily_report", DAILY_REPORT)
    enriched = with_zone(trips, broadcast_if_small(zones), "do")
    totals = aggregate_trips(
        enriched, ["trip_date", "do_borough"], "trip_count", "revenue_cents"
    )

    def publish(daily_totals: DataFrame, _: int) -> None:
        table.replace(daily_totals.select("*", total_revenue()))

    return StreamJob(path, totals, publish, table.read, "complete", state_partitions)


def leaderboard_job(
    trips: DataFrame,
    path: str,
    zones: DataFrame,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamJob:
    """Build a job that maintains a leaderboard of each month's top pickup zones by trip count.

    State covers every location, so a zone entering the leaderboard has its full trip count.
    """
    table = SnapshotTable(trips.sparkSession, f"{path}/leaderboard", LEADERBOARD)
    counts = aggregate_trips(trips, [*MONTH, "pulocationid"], "trip_count")

    def publish(batch_df: DataFrame, _: int) -> None:
        zone_counts = aggregate_by_zone(
            batch_df, zones, [*MONTH, "pu_zone"], "trip_count", listed_only=True
        )
        order = ranking_order("trip_count", "pu_zone")
        top_zones = top_n_per_group(zone_counts, MONTH, order, TOP_ZONES, "zone_rank")
        table.replace(top_zones.withColumnRenamed("pu_zone", "pickup_zone"))

    return StreamJob(path, counts, publish, table.read, "complete", state_partitions)


def stream_route_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all trips as a stream and return the stored route totals."""
    columns = (*ROUTE, "vendorid", "trip_distance", "total_amount")
    return replay_trips(spark, data_dir, columns, route_totals_job)


def stream_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all trips as a stream and return the stored daily report."""
    build_job = partial(daily_report_job, zones=read_zones(spark, data_dir))
    return replay_trips(spark, data_dir, ["dolocationid", "total_amount"], build_job)


def stream_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all trips as a stream and return the published leaderboard."""
    build_job = partial(leaderboard_job, zones=read_zones(spark, data_dir))
    return replay_trips(spark, data_dir, ["pulocationid"], build_job)
