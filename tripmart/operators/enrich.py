"""Zone and calendar enrichment for trips, or for aggregates that retain the required keys."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, month, year

from tripmart.functions import calendar
from tripmart.operators.joins import broadcast_if_small
from tripmart.schemas import PICKUP

# The zone lookup is a role-playing dimension; the role prefixes its columns (pu_zone, do_borough).
LOCATION_ROLES = ("pu", "do")
ZONE_ATTRIBUTES = ("borough", "zone", "service_zone")

_TIMESTAMP_FIELDS: dict[str, Callable[[str], Column]] = {
    "trip_date": calendar.date_of,
    "hour": calendar.hour_of,
    "week_hour": calendar.week_hour,
}
_DATE_FIELDS: dict[str, Callable[[Column], Column]] = {
    "year": year,
    "month": month,
    "daily_date": calendar.date_text,
    "day_of_week_order": calendar.weekday_number,
    "day_of_week": lambda day: calendar.weekday_name(calendar.weekday_number(day)),
    "is_weekend": calendar.day_type,
}


def with_calendar(df: DataFrame, *field_names: str) -> DataFrame:
    """Add the requested pickup calendar fields, skipping any already in ``df``.

    Date fields are derived from ``trip_date`` when that column exists, so they can also be added
    to daily aggregates.
    """
    existing_cols = set(df.columns)
    fields = {}
    for name in (name for name in field_names if name not in existing_cols):
        if name in _TIMESTAMP_FIELDS:
            fields[name] = _TIMESTAMP_FIELDS[name](PICKUP)
        elif name in _DATE_FIELDS:
            trip_date = (
                col("trip_date")
                if "trip_date" in existing_cols
                else calendar.date_of(PICKUP)
            )
            fields[name] = _DATE_FIELDS[name](trip_date)
        else:
            raise ValueError(f"{name} is neither a column nor a calendar field")
    return df.withColumns(fields) if fields else df


def filter_airports(zones: DataFrame) -> DataFrame:
    return zones.filter(col("service_zone") == "Airport")


def zone_columns(role: str) -> list[str]:
    return [f"{role}_{attribute}" for attribute in ZONE_ATTRIBUTES]


def location_column(role: str) -> str:
    return f"{role}locationid"


def with_zone(
    df: DataFrame, zones: DataFrame, role: str, drop_unmatched: bool = False
) -> DataFrame:
    """Join the zone attributes for the pickup (``pu``) or dropoff (``do``) location.

    Rows with a null or unmatched location get null attributes, or are dropped if ``drop_unmatched``.
    """
    join_key = location_column(role)
    lookup = zones.select("locationid", *ZONE_ATTRIBUTES).toDF(
        join_key, *zone_columns(role)
    )
    joined = df.join(lookup, join_key, "inner" if drop_unmatched else "left")
    return joined.select(*df.columns, *zone_columns(role))


def enrich(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add pickup and dropoff zone attributes and pickup calendar fields to every trip."""
    zones = broadcast_if_small(zones)
    for role in LOCATION_ROLES:
        trips = with_zone(trips, zones, role)
    return with_calendar(
        trips, "daily_date", "hour", "day_of_week", "day_of_week_order"
    )
