"""Forecast next week's hourly pickups for every location."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    map_from_entries,
    struct,
    weekday,
    when,
)

from tripmart.functions.calendar import (
    date_of,
    day_type_hour,
    from_wall_seconds,
    hour_of,
    slot_start,
    to_wall_seconds,
    week_hour,
    in_date_range,
)
from tripmart.operators.tally import aggregate_trips
from tripmart.periods import HOUR_SECONDS, TEST_MONTH, DateRange
from tripmart.runtime.scratch import materialize
from tripmart.schemas import PICKUP
from tripmart.sources.tables import read_trips

HISTORY_DAYS = TEST_MONTH.shifted(-3).through(TEST_MONTH.shifted(-1))
# Expected trip count at which a location's own seasonality has the same weight as the city's.
PRIOR_TRIPS = 5


def count_hourly_pickups(trips: DataFrame, date_range: DateRange) -> DataFrame:
    """Count pickups per location and ``hour_start`` in ``date_range``, omitting empty hours."""
    pickups = trips.filter(in_date_range(PICKUP, date_range)).dropna(
        subset="pulocationid"
    )
    pickups = pickups.withColumn(
        "start", slot_start(to_wall_seconds(PICKUP), HOUR_SECONDS)
    )
    hourly = aggregate_trips(pickups, ["pulocationid", "start"], "trip_count")
    return hourly.withColumn("hour_start", from_wall_seconds("start")).drop("start")


def _compute_city_baseline(hourly_history: DataFrame) -> DataFrame:
    """Compute citywide baseline pickups (``usual``) per ``week_hour``, ignoring days with no trips.

    Each weekday's median total is distributed in proportion to its hourly medians, so the baseline
    is robust to an outlier week. Mean daily shares are the fallback if all hourly medians are zero.
    """
    trips_by_hour = map_from_entries(collect_list(struct("hour", "trips")))
    hourly_profile = (
        hourly_history.groupBy(
            date_of("hour_start").alias("day"), hour_of("hour_start").alias("hour")
        )
        .agg(F.sum("trip_count").alias("trips"))
        .groupBy("day")
        .agg(trips_by_hour.alias("by_hour"), F.sum("trips").alias("day_trips"))
        .selectExpr("*", "explode(sequence(0, 23)) AS hour")
        .withColumn("trips", expr("zeroifnull(by_hour[hour])"))
        .groupBy(weekday("day").alias("weekday"), "hour")
        .agg(
            expr("median(day_trips) AS usual_day"),
            expr("median(trips) + avg(trips / day_trips) AS weight"),
        )
    )
    return hourly_profile.selectExpr(
        "weekday * 24 + hour AS week_hour",
        "usual_day * weight / sum(weight) OVER (PARTITION BY weekday) AS usual",
    )


def _week_hour_counts(hourly: DataFrame, history: DateRange) -> DataFrame:
    """Sum historical ``shares`` of city trips, and ``actual`` trips, by location and hour of week."""
    in_history = in_date_range("hour_start", history)
    share = col("trip_count") / F.sum("trip_count").over(
        Window.partitionBy("hour_start")
    )
    return (
        hourly.withColumn("share", share)
        .groupBy("pulocationid", week_hour("hour_start").alias("week_hour"))
        .agg(
            F.sum(when(in_history, col("share"))).alias("shares"),
            F.sum(when(~in_history, col("trip_count"))).alias("actual"),
        )
    )


def _build_hourly_grid(
    trips: DataFrame, history: DateRange, week: DateRange
) -> DataFrame:
    """Build one row per known location and hour of ``week``, with ``past`` and ``actual`` pickups.

    ``past`` is the location's share of that hour, summed over all historical weeks and scaled by
    the city baseline (``usual``). This weights every week equally, regardless of its trip volume.
    """
    hourly = materialize(
        count_hourly_pickups(trips, DateRange(history.first, week.last)), "hourly"
    )
    hour_starts = expr(
        f"sequence({week.start_second}L, {week.end_second - 1}L, {HOUR_SECONDS}L)"
    )
    return (
        _week_hour_counts(hourly, history)
        .groupBy("pulocationid")
        .agg(
            expr(
                "map_from_entries(collect_list((week_hour, (shares, actual)))) AS by_hour"
            ),
            expr("count(shares) > 0 AS known"),
        )
        .filter("known")
        .withColumn("start", explode(hour_starts))
        .withColumn("hour_start", from_wall_seconds("start"))
        .withColumn("week_hour", week_hour("hour_start"))
        .join(
            _compute_city_baseline(hourly.filter(in_date_range("hour_start", history))),
            "week_hour",
            "left",
        )
        .selectExpr(
            "pulocationid",
            "hour_start",
            "zeroifnull(usual) AS usual",
            "zeroifnull(usual * by_hour[week_hour].shares) AS past",
            "zeroifnull(by_hour[week_hour].actual) AS actual",
        )
    )


def forecast_next_week(trips: DataFrame, history: DateRange) -> DataFrame:
    """Return ``forecast_trips`` and any known ``actual_trips`` for the 168 hours after ``history``.

    The forecast is the product of the city baseline for that hour of the week, the location's
    share of all trips, and its seasonal factor for that hour and day type. The seasonal factor is
    smoothed towards 1 for locations with few trips.
    """
    week = DateRange(history.end, history.end + timedelta(days=6))
    seasonal_window = Window.partitionBy("pulocationid", day_type_hour("hour_start"))
    city_window = Window.partitionBy("hour_start")

    share = col("location_trips") / F.sum("location_trips").over(city_window)
    expected = share * F.sum("like_hour_trips").over(city_window)
    seasonal_factor = (col("like_hour_trips") + PRIOR_TRIPS) / (expected + PRIOR_TRIPS)
    return (
        _build_hourly_grid(trips, history, week)
        .withColumn(
            "location_trips", F.sum("past").over(Window.partitionBy("pulocationid"))
        )
        .withColumn("like_hour_trips", F.sum("past").over(seasonal_window))
        .select(
            "pulocationid",
            "hour_start",
            col("actual").alias("actual_trips"),
            (col("usual") * share * seasonal_factor).alias("forecast_trips"),
        )
    )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, history: DateRange = HISTORY_DAYS
) -> DataFrame:
    """Return forecast and actual hourly pickups per location for the week after ``history``."""
    return forecast_next_week(read_trips(spark, data_dir), history)
