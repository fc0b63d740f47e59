"""Trip-level queries, filtered by date range and enriched for drill-down analysis."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.enrich import enrich, with_calendar
from tripmart.periods import INSIGHT_DAYS, DateRange
from tripmart.schemas import CORE_COLUMNS, PICKUP
from tripmart.sources.tables import read_trips, read_zones

CALENDAR_FIELDS = (
    "year",
    "month",
    "daily_date",
    "hour",
    "day_of_week",
    "day_of_week_order",
    "is_weekend",
)


def date_range_filter(
    spark: SparkSession, data_dir: str, days: DateRange = INSIGHT_DAYS
) -> DataFrame:
    """Return the core columns of trips picked up in ``days``, regardless of source file."""
    return read_trips(spark, data_dir, days).select(*CORE_COLUMNS)


def enriched_trips(
    spark: SparkSession, data_dir: str, days: DateRange = INSIGHT_DAYS
) -> DataFrame:
    """Return trips in ``days`` enriched with pickup zone, dropoff zone and calendar fields."""
    return enrich(date_range_filter(spark, data_dir, days), read_zones(spark, data_dir))


def calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's pickup time with all calendar fields that the reports group by."""
    return with_calendar(read_trips(spark, data_dir).select(PICKUP), *CALENDAR_FIELDS)


def day_type_flag(
    spark: SparkSession, data_dir: str, days: DateRange = INSIGHT_DAYS
) -> DataFrame:
    """Return pickups in ``days``, each flagged as weekday or weekend."""
    pickups = read_trips(spark, data_dir, days).select(PICKUP, "pulocationid")
    return with_calendar(pickups, "day_of_week", "is_weekend")
