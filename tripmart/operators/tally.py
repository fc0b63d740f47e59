"""Additive trip aggregates, which nearly every report is built from.

The aggregates hold only counts and exact sums, so they can be re-aggregated at a coarser grain,
merged, or stored and rolled up later. They also allow partial aggregation before the shuffle,
regardless of key skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping_id, zeroifnull

from tripmart.functions.amounts import (
    from_hundredths,
    to_hundredths,
    mean_of_hundredths,
)
from tripmart.operators.enrich import (
    LOCATION_ROLES,
    location_column,
    with_calendar,
    with_zone,
    zone_columns,
)
from tripmart.runtime.scratch import materialize

_MEASURES: dict[str, Callable[[], Column]] = {
    "trip_count": lambda: count("*"),
    "vendor_trips": lambda: count("vendorid"),
    "passengers": lambda: F.sum(zeroifnull("passenger_count")),
    "revenue_cents": lambda: F.sum(to_hundredths("total_amount")),
    "fare_cents": lambda: F.sum(to_hundredths("fare_amount")),
    "fare_count": lambda: count("fare_amount"),
    "distance_hundredths": lambda: F.sum(to_hundredths("trip_distance")),
    "distance_count": lambda: count("trip_distance"),
}
# The (sum, count) measures used to compute average fare and distance.
FARE_MEASURES = ("fare_cents", "fare_count")
DISTANCE_MEASURES = ("distance_hundredths", "distance_count")


def _aggregate_expressions(df: DataFrame, measures: Sequence[str]) -> list[Column]:
    existing_cols = set(df.columns)
    return [
        (F.sum(name) if name in existing_cols else _MEASURES[name]()).alias(name)
        for name in measures
    ]


def aggregate_trips(df: DataFrame, keys: Sequence[str], *measures: str) -> DataFrame:
    """Aggregate ``measures`` by ``keys``, which are columns or calendar fields of the pickup time.

    ``df`` holds individual trips or a finer-grained aggregate. Existing measure columns are summed.
    """
    return (
        with_calendar(df, *keys)
        .groupBy(*keys)
        .agg(*_aggregate_expressions(df, measures))
    )


def aggregate_by_zone(
    df: DataFrame,
    zones: DataFrame,
    keys: Sequence[str],
    *measures: str,
    listed_only: bool = False,
) -> DataFrame:
    """Like ``aggregate_trips``, with zone attributes such as ``pu_zone`` or ``do_borough`` as keys.

    Trips are pre-aggregated by location ID so that busy locations don't skew the lookup join. The
    lookup is joined only for the roles (pickup or dropoff) that the keys reference. Locations with
    the same attribute values are then rolled up together.
    """
    roles = [role for role in LOCATION_ROLES if set(zone_columns(role)) & set(keys)]
    zone_attributes = {name for role in roles for name in zone_columns(role)}
    id_keys = [key for key in keys if key not in zone_attributes] + [
        location_column(role) for role in roles
    ]
    totals = aggregate_trips(df, id_keys, *measures)
    for role in roles:
        totals = with_zone(totals, zones, role, listed_only)
    return aggregate_trips(totals, keys, *measures)


def aggregate_grouping_sets(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]], *measures: str
) -> list[DataFrame]:
    """Eagerly compute one aggregate per grouping set in a single pass over an expensive ``df``."""
    keys = sorted({key for grouping_set in grouping_sets for key in grouping_set})
    distinct_sets = sorted(
        {tuple(sorted(grouping_set)) for grouping_set in grouping_sets}
    )
    totals = materialize(
        with_calendar(df, *keys)
        .groupingSets([list(grouping_set) for grouping_set in distinct_sets], *keys)
        .agg(grouping_id().alias("omitted"), *_aggregate_expressions(df, measures)),
        "tallies",
    )

    def get_grouping_id(grouping_set: Sequence[str]) -> int:
        return sum(
            1 << bit
            for bit, key in enumerate(reversed(keys))
            if key not in grouping_set
        )

    return [
        totals.filter(col("omitted") == get_grouping_id(grouping_set)).select(
            *grouping_set, *measures
        )
        for grouping_set in grouping_sets
    ]


def total_revenue() -> Column:
    """Return an aggregate's sum of ``total_amount``, exact to the cent; null without values."""
    return from_hundredths("revenue_cents").alias("total_revenue")


def avg_fare() -> Column:
    return mean_of_hundredths(*FARE_MEASURES).alias("avg_fare")


def avg_distance() -> Column:
    return mean_of_hundredths(*DISTANCE_MEASURES).alias("avg_distance")
