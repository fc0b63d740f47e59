"""Demand reports: passenger counts, daily trends, peak hours, weekend nights and surges."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    map_from_entries,
    pmod,
    rank,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tripmart.functions.calendar import (
    WEEKDAY,
    WEEKEND,
    all_dates,
    from_wall_seconds,
    slot_start,
    to_wall_seconds,
    in_date_range,
)
from tripmart.operators.ranking import top_n, top_n_per_group
from tripmart.operators.tally import aggregate_trips, aggregate_by_zone
from tripmart.periods import HOUR_SECONDS, INSIGHT_DAYS, WEEK_SECONDS, DateRange, Month
from tripmart.schemas import MONTH, PICKUP
from tripmart.sources.tables import read_trips, read_zones

# Friday and Saturday from 22:00 until 04:00, as hours of the week counted from Monday 00:00.
WEEKEND_NIGHT_HOURS = tuple(day * 24 + hour for day in (4, 5) for hour in range(22, 28))

SURGE_DAYS = Month(2025, 1).through(Month(2025, 3))
SURGE_BASELINE_WEEKS = 4
SURGE_FACTOR = 3
TOP_SURGES = 100


def passengers_per_day_type(
    trips: DataFrame, zones: DataFrame, days: DateRange
) -> DataFrame:
    """Return total passengers and weekday/weekend daily averages per pickup zone over ``days``."""
    num_weekend_days = sum(day.weekday() >= 5 for day in days.dates)
    trips_in_range = trips.filter(in_date_range(PICKUP, days))
    counts = aggregate_by_zone(
        trips_in_range, zones, ["pu_zone", "is_weekend"], "passengers"
    )

    def daily_avg(day_type: str, num_days: int) -> Column:
        total = expr(f"sum(IF(is_weekend = '{day_type}', passengers, 0))")
        return try_divide(total, lit(num_days))

    return counts.groupBy("pu_zone").agg(
        F.sum("passengers").alias("passengers"),
        daily_avg(WEEKDAY, len(days.dates) - num_weekend_days).alias("per_weekday"),
        daily_avg(WEEKEND, num_weekend_days).alias("per_weekend_day"),
    )


def daily_trend(
    trips: DataFrame, zones: DataFrame, days: DateRange, area_col: str
) -> DataFrame:
    """Return zero-filled daily trips per area, with a 7-day moving average and running total."""
    trips_in_range = trips.filter(in_date_range(PICKUP, days))
    counts = aggregate_by_zone(
        trips_in_range, zones, [area_col, "trip_date"], "trip_count"
    )
    counts_by_date = map_from_entries(collect_list(struct("trip_date", "trip_count")))
    filled_counts = (
        counts.groupBy(area_col)
        .agg(counts_by_date.alias("by_date"))
        .withColumn("trip_date", explode(all_dates(days)))
        .selectExpr(
            area_col, "trip_date", "zeroifnull(by_date[trip_date]) AS trip_count"
        )
    )
    date_window = Window.partitionBy(area_col).orderBy("trip_date")
    moving_avg = avg("trip_count").over(date_window.rowsBetween(-6, Window.currentRow))
    return filled_counts.withColumns(
        {
            "week_mean": when(row_number().over(date_window) >= 7, moving_avg),
            "month_to_date": F.sum("trip_count").over(date_window),
        }
    )


def destination_shares(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each dropoff borough's trip share and rank per month and day type."""
    keys = (*MONTH, "is_weekend")
    counts = aggregate_by_zone(
        trips.dropna(subset=PICKUP), zones, [*keys, "do_borough"], "trip_count"
    )
    window = Window.partitionBy(*keys)
    return counts.withColumns(
        {
            "share": col("trip_count") / F.sum("trip_count").over(window),
            "borough_rank": rank().over(window.orderBy(desc("trip_count"))),
        }
    )


def peak_hours(trips: DataFrame, zones: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` busiest hours per pickup zone and day type; earlier hours win ties."""
    keys = ("pu_zone", "is_weekend")
    counts = aggregate_by_zone(
        trips.dropna(subset=PICKUP), zones, [*keys, "hour"], "trip_count"
    )
    share = col("trip_count") / F.sum("trip_count").over(Window.partitionBy(*keys))
    order_by = [desc("trip_count"), "hour"]
    peaks = top_n_per_group(
        counts.withColumn("share", share), keys, order_by, n, "hour_rank"
    )
    return peaks.select(*keys, "hour_rank", "hour", "trip_count", "share")


def weekend_night_lift(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each pickup zone's weekend night trip share and its ratio to the citywide share."""
    hourly = aggregate_by_zone(
        trips.dropna(subset=PICKUP), zones, ["pu_zone", "week_hour"], "trip_count"
    )
    counts = hourly.groupBy("pu_zone").agg(
        F.sum("trip_count").alias("trip_count"),
        expr(
            f"sum(IF(week_hour IN {WEEKEND_NIGHT_HOURS}, trip_count, 0)) AS night_trips"
        ),
    )
    city_share = counts.agg(F.sum("night_trips") / F.sum("trip_count")).scalar()
    share = col("night_trips") / col("trip_count")
    return counts.withColumns(
        {"night_share": share, "lift": try_divide(share, city_share)}
    )


def detect_surges(trips: DataFrame, days: DateRange) -> DataFrame:
    """Find (location, hour) pairs in ``days`` with at least three times their baseline pickups.

    The baseline is the average for the same hour of the week over the previous four weeks. Hours
    without pickups count as 0.
    """
    scan_range = days.widened(before=7 * SURGE_BASELINE_WEEKS)
    pickups = trips.filter(in_date_range(PICKUP, scan_range)).dropna(
        subset="pulocationid"
    )
    pickups = pickups.withColumn(
        "start", slot_start(to_wall_seconds(PICKUP), HOUR_SECONDS)
    )
    baseline_window = (
        Window.partitionBy("pulocationid", pmod("start", lit(WEEK_SECONDS)))
        .orderBy("start")
        .rangeBetween(-SURGE_BASELINE_WEEKS * WEEK_SECONDS, -WEEK_SECONDS)
    )
    baseline = (
        zeroifnull(F.sum("trip_count").over(baseline_window)) / SURGE_BASELINE_WEEKS
    )
    return (
        aggregate_trips(pickups, ["pulocationid", "start"], "trip_count")
        .withColumn("baseline", baseline)
        .filter(
            f"start >= {days.start_second} AND trip_count >= {SURGE_FACTOR} * baseline"
        )
        .select(
            "pulocationid",
            from_wall_seconds("start").alias("hour_start"),
            "trip_count",
            "baseline",
            expr("trip_count - baseline AS excess"),
        )
    )


def top_zones_by_passengers(
    spark: SparkSession, data_dir: str, days: DateRange = INSIGHT_DAYS
) -> DataFrame:
    """Return the top ten pickup zones by passengers, to show where and when to add cars."""
    counts = passengers_per_day_type(
        read_trips(spark, data_dir), read_zones(spark, data_dir), days
    )
    return top_n(counts, "passengers", "pu_zone")


def service_zone_daily_trend(
    spark: SparkSession, data_dir: str, days: DateRange = INSIGHT_DAYS
) -> DataFrame:
    """Return the zero-filled daily trip trend per dropoff service zone."""
    trips = read_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    return daily_trend(trips, zones, days, "do_service_zone")


def destination_share_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly dropoff borough shares and ranks, to compare weekdays with weekends."""
    return destination_shares(read_trips(spark, data_dir), read_zones(spark, data_dir))


def zone_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three busiest hours per pickup zone and day type across all trips."""
    return peak_hours(read_trips(spark, data_dir), read_zones(spark, data_dir))


def weekend_night_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pickup zone's weekend night share and lift across all trips."""
    return weekend_night_lift(read_trips(spark, data_dir), read_zones(spark, data_dir))


def demand_surges(
    spark: SparkSession, data_dir: str, days: DateRange = SURGE_DAYS
) -> DataFrame:
    """Return the top 100 surges, ranked by pickups in excess of the baseline."""
    surges = detect_surges(read_trips(spark, data_dir), days)
    return surges.orderBy(desc("excess"), "hour_start", "pulocationid").limit(
        TOP_SURGES
    )
