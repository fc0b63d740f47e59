"""Streaming demand metrics for dispatchers: sliding windows and pickup sessions per location."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, month, when, year

from tripmart.functions.calendar import (
    date_of,
    from_wall_seconds,
    slot_start,
    to_wall_seconds,
)
from tripmart.operators.tally import aggregate_trips
from tripmart.periods import HOUR_SECONDS
from tripmart.schemas import BIGINT, MONTH, MONTH_FIELDS, PICKUP, TIME, schema
from tripmart.sinks.month_merge import adding, merge_once
from tripmart.sinks.month_tables import MonthTable
from tripmart.streaming.job import StreamJob
from tripmart.streaming.replay import replay_trips

WINDOW_SECONDS = HOUR_SECONDS
SLIDE_SECONDS = HOUR_SECONDS // 4
SESSION_GAP_SECONDS = 600

DEMAND_WINDOWS = schema(
    MONTH_FIELDS,
    pulocationid=BIGINT,
    window_start=TIME,
    window_end=TIME,
    trip_count=BIGINT,
    passengers=BIGINT,
)
# Stored sessions are split at month boundaries, so a batch only needs to read its own months.
SESSIONS_BY_MONTH = schema(
    MONTH_FIELDS,
    pulocationid=BIGINT,
    first_pickup=TIME,
    last_pickup=TIME,
    trip_count=BIGINT,
)


def _with_year_month(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumns(
        {"year": year(date_of(time_col)), "month": month(date_of(time_col))}
    )


def _with_time_bucket(trips: DataFrame, bucket_seconds: int) -> DataFrame:
    valid_df = trips.dropna(subset="pulocationid")
    return valid_df.withColumn(
        "slot", slot_start(to_wall_seconds(PICKUP), bucket_seconds)
    )


def demand_windows_job(trips: DataFrame, path: str) -> StreamJob:
    """Build a job that counts trips and passengers per location in sliding one-hour windows.

    Each batch is pre-aggregated into 15-minute buckets, so only totals are exploded into windows.
    """
    table = MonthTable(trips.sparkSession, f"{path}/demand_windows", DEMAND_WINDOWS)
    merge_keys = (*MONTH, "pulocationid", "window_start", "window_end")
    window_starts_expr = (
        f"sequence(slot - {WINDOW_SECONDS - SLIDE_SECONDS}, slot, {SLIDE_SECONDS})"
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        buckets_df = aggregate_trips(
            batch_df, ["pulocationid", "slot"], "trip_count", "passengers"
        )
        windows_df = buckets_df.withColumn(
            "start", explode(expr(window_starts_expr))
        ).select(
            "pulocationid",
            from_wall_seconds("start").alias("window_start"),
            from_wall_seconds(col("start") + WINDOW_SECONDS).alias("window_end"),
            "trip_count",
            "passengers",
        )
        changes_df = _with_year_month(windows_df, "window_start")
        merge_once(table, f"batch-{batch_id}", changes_df, adding(merge_keys))

    pickups_df = _with_time_bucket(trips, SLIDE_SECONDS).select(
        "pulocationid", "slot", "passenger_count"
    )
    return StreamJob(path, pickups_df, merge_batch, lambda: table.read().drop(*MONTH))


def merge_sessions(sessions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sessions in each group that overlap or are at most ``SESSION_GAP_SECONDS`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_pickup")
    max_prev_end = F.max("last_pickup").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = (
        to_wall_seconds("first_pickup") - to_wall_seconds(max_prev_end)
        <= SESSION_GAP_SECONDS
    )
    return (
        sessions_df.withColumn(
            "opening", when(within_gap, None).otherwise(col("first_pickup"))
        )
        .withColumn("first_pickup", F.max("opening").over(window))
        .groupBy(*keys, "first_pickup")
        .agg(
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trip_count").alias("trip_count"),
        )
    )


def busy_spells_job(trips: DataFrame, path: str) -> StreamJob:
    """Build a job that incrementally sessionizes pickups by location.

    Pickups in a time bucket as wide as the session gap always share a session. Pre-aggregating
    them leaves at most 144 rows to sort per location per day, regardless of trip volume.
    """
    table = MonthTable(trips.sparkSession, f"{path}/spells_by_month", SESSIONS_BY_MONTH)

    def combine_sessions(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return merge_sessions(
            existing_df.unionByName(changes_df), [*MONTH, "pulocationid"]
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        buckets_df = batch_df.groupBy("pulocationid", "slot").agg(
            F.min(PICKUP).alias("first_pickup"),
            F.max(PICKUP).alias("last_pickup"),
            count("*").alias("trip_count"),
        )
        changes_df = _with_year_month(buckets_df.drop("slot"), "first_pickup")
        merge_once(table, f"batch-{batch_id}", changes_df, combine_sessions)

    pickups_df = _with_time_bucket(trips, SESSION_GAP_SECONDS).select(
        "pulocationid", "slot", PICKUP
    )
    return StreamJob(
        path,
        pickups_df,
        merge_batch,
        lambda: merge_sessions(table.read(), ["pulocationid"]),
    )


def stream_zone_demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all trips and return demand per location in one-hour windows sliding by 15 minutes."""
    return replay_trips(
        spark, data_dir, ["pulocationid", "passenger_count"], demand_windows_job
    )


def stream_busy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all trips and return the pickup sessions for each location."""
    return replay_trips(spark, data_dir, ["pulocationid"], busy_spells_job)
