"""Trip count, average distance and revenue per route and month: the main stored aggregate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tripmart.operators.tally import (
    DISTANCE_MEASURES,
    avg_distance,
    aggregate_trips,
    total_revenue,
)
from tripmart.schemas import BIGINT, MONTH, MONTH_FIELDS, ROUTE, ROUTE_FIELDS, schema

ROUTE_MONTH = (*MONTH, *ROUTE)
ROUTE_MEASURES = ("vendor_trips", *DISTANCE_MEASURES, "revenue_cents")
ROUTE_AGGREGATE_SCHEMA = schema(
    MONTH_FIELDS, ROUTE_FIELDS, **dict.fromkeys(ROUTE_MEASURES, BIGINT)
)


def route_tally(trips: DataFrame) -> DataFrame:
    """Compute additive measures per route and month, for later merges or rollups."""
    return aggregate_trips(trips, ROUTE_MONTH, *ROUTE_MEASURES)


def route_metrics() -> list[Column]:
    """Return the published route metrics. ``trip_count`` only includes trips with a vendor."""
    return [col("vendor_trips").alias("trip_count"), avg_distance(), total_revenue()]


def route_totals(trips: DataFrame) -> DataFrame:
    """Compute metrics per pickup year, month and route. Null keys form their own groups."""
    return route_tally(trips).select(*ROUTE_MONTH, *route_metrics())
