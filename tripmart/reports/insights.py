"""Insight dashboard tables: trips by pickup time, origin and destination.

Unlike the monthly report, insights keep trips with unknown locations under a null zone. The
transformations accept individual trips or finer-grained aggregates; the query functions apply them
to a date range read from a data directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from tripmart.functions.calendar import WEEKDAY, WEEKEND, weekday_name
from tripmart.operators.enrich import with_calendar
from tripmart.operators.ranking import TOP_ZONES, top_n
from tripmart.operators.tally import aggregate_trips, aggregate_by_zone, total_revenue
from tripmart.periods import INSIGHT_DAYS, DateRange
from tripmart.sources.tables import read_trips, read_zones

HOUR_COLUMNS = tuple(f"hour_{hour}" for hour in range(24))


def trips_per_weekday_and_hour(trips: DataFrame) -> DataFrame:
    counts = aggregate_trips(trips, ["day_of_week_order", "hour"], "trip_count")
    day_name = weekday_name(col("day_of_week_order")).alias("day_of_week")
    return counts.select("day_of_week_order", day_name, "hour", "trip_count")


def weekday_hour_matrix(trips: DataFrame) -> DataFrame:
    """Pivot trip counts to one row per day of the week and one column per hour.

    Days without trips are omitted, and cells without trips are null.
    """
    keys = ("day_of_week_order", "day_of_week")
    hour_aggs = [
        expr(f"sum(trip_count) FILTER (WHERE hour = {hour}) AS {name}")
        for hour, name in enumerate(HOUR_COLUMNS)
    ]
    return trips_per_weekday_and_hour(trips).groupBy(*keys).agg(*hour_aggs)


def highest_revenue_zones(
    trips: DataFrame, zones: DataFrame, n: int = TOP_ZONES
) -> DataFrame:
    revenue = aggregate_by_zone(trips, zones, ["pu_zone"], "revenue_cents")
    return top_n(revenue, "revenue_cents", "pu_zone", n).select(
        "pu_zone", total_revenue()
    )


def trips_per_day_and_destination(
    trips: DataFrame, zones: DataFrame, destination_col: str = "do_borough"
) -> DataFrame:
    """Count daily trips per ``destination_col``, which can be any dropoff zone attribute."""
    counts = aggregate_by_zone(
        trips, zones, ["trip_date", destination_col], "trip_count"
    )
    date_cols = ("daily_date", "day_of_week_order")
    return with_calendar(counts, *date_cols).select(
        *date_cols, destination_col, "trip_count"
    )


def day_types_per_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return ``weekday``, ``weekend`` and total trip counts per pickup zone."""
    counts = aggregate_by_zone(trips, zones, ["pu_zone", "is_weekend"], "trip_count")

    def count_trips(day_type: str) -> Column:
        return F.sum(
            when(col("is_weekend") == day_type, col("trip_count")).otherwise(0)
        )

    return counts.groupBy("pu_zone").agg(
        count_trips(WEEKDAY).alias("weekday"),
        count_trips(WEEKEND).alias("weekend"),
        F.sum("trip_count").alias("overall_total_trips"),
    )


def busiest_zones_by_day_type(
    trips: DataFrame, zones: DataFrame, n: int = TOP_ZONES, named_only: bool = False
) -> DataFrame:
    """Return the top ``n`` rows of ``day_types_per_zone`` by total trips.

    The null zone is included in the ranking. ``named_only`` filters it out after the limit is
    applied, so a zone outside the true top ``n`` never takes its place.
    """
    top_zones = top_n(
        day_types_per_zone(trips, zones), "overall_total_trips", "pu_zone", n
    )
    return top_zones.filter(col("pu_zone").isNotNull()) if named_only else top_zones


def unpivot_day_types(wide_df: DataFrame) -> DataFrame:
    """Unpivot the ``weekday`` and ``weekend`` columns into rows, dropping zero counts."""
    day_types = [col("weekday").alias(WEEKDAY), col("weekend").alias(WEEKEND)]
    df = wide_df.unpivot(
        ["pu_zone", "overall_total_trips"], day_types, "is_weekend", "total_trips"
    )
    return df.filter(col("total_trips") > 0)


def mondays_with_trips(trips: DataFrame) -> DataFrame:
    dates = with_calendar(trips, "trip_date").select("trip_date").distinct()
    calendar_df = with_calendar(dates, "daily_date", "day_of_week_order")
    return calendar_df.filter(col("day_of_week_order") == 1).select("daily_date")


def _read_inputs(
    spark: SparkSession, data_dir: str, days: DateRange
) -> tuple[DataFrame, DataFrame]:
    return read_trips(spark, data_dir, days), read_zones(spark, data_dir)


def dow_hour_counts(
    spark: SparkSession, data_dir: str, days: DateRange = INSIGHT_DAYS
) -> DataFrame:
    """Return trip counts by pickup day of the week and hour, one row per heatmap cell."""
    return trips_per_weekday_and_hour(read_trips(spark, data_dir, days))


def dow_hour_heatmap(
    spark: SparkSession, data_dir: str, days: DateRange = INSIGHT_DAYS
) -> DataFrame:
    """Return the day-of-week by hour matrix of trip counts, starting with Monday."""
    return weekday_hour_matrix(read_trips(spark, data_dir, days)).orderBy(
        "day_of_week_order"
    )


def top_revenue_zones(
    spark: SparkSession, data_dir: str, days: DateRange = INSIGHT_DAYS
) -> DataFrame:
    """Return the top ten pickup zones by revenue."""
    return highest_revenue_zones(*_read_inputs(spark, data_dir, days))


def daily_trips_by_borough(
    spark: SparkSession, data_dir: str, days: DateRange = INSIGHT_DAYS
) -> DataFrame:
    """Return daily trip counts per dropoff borough."""
    return trips_per_day_and_destination(*_read_inputs(spark, data_dir, days))


def zone_day_type_counts(
    spark: SparkSession, data_dir: str, days: DateRange = INSIGHT_DAYS
) -> DataFrame:
    """Return trip counts per pickup zone and day type, along with each zone's total."""
    counts = unpivot_day_types(day_types_per_zone(*_read_inputs(spark, data_dir, days)))
    return counts.select("pu_zone", "is_weekend", "total_trips", "overall_total_trips")


def zone_total_trips(
    spark: SparkSession, data_dir: str, days: DateRange = INSIGHT_DAYS
) -> DataFrame:
    """Return the total trip count per pickup zone."""
    counts = aggregate_by_zone(
        *_read_inputs(spark, data_dir, days), ["pu_zone"], "trip_count"
    )
    return counts.withColumnRenamed("trip_count", "overall_total_trips")


def top_trip_zones(
    spark: SparkSession, data_dir: str, days: DateRange = INSIGHT_DAYS
) -> DataFrame:
    """Return the top ten pickup zones by trip count, including the null zone in the ranking."""
    return top_n(
        zone_total_trips(spark, data_dir, days), "overall_total_trips", "pu_zone"
    )


def top_zones_day_type_split(
    spark: SparkSession, data_dir: str, days: DateRange = INSIGHT_DAYS
) -> DataFrame:
    """Return the ten busiest pickup zones with weekday and weekend trip counts as columns."""
    return busiest_zones_by_day_type(*_read_inputs(spark, data_dir, days))


def top_zones_join_back(
    spark: SparkSession, data_dir: str, days: DateRange = INSIGHT_DAYS
) -> DataFrame:
    """Return one dashboard row per day type for each non-null zone among the ten busiest."""
    top_zones = busiest_zones_by_day_type(
        *_read_inputs(spark, data_dir, days), named_only=True
    )
    return unpivot_day_types(top_zones)


def mondays(
    spark: SparkSession, data_dir: str, days: DateRange = INSIGHT_DAYS
) -> DataFrame:
    """Return the Mondays that have trips, sorted by date, as week markers for the daily chart."""
    return mondays_with_trips(read_trips(spark, data_dir, days)).orderBy("daily_date")
