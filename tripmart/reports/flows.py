"""Origin-destination reports and the cube that backs the interactive dashboard's filters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    equal_null,
    grouping_id,
    sort_array,
    when,
)

from tripmart.functions.calendar import in_date_range
from tripmart.operators.enrich import with_zone
from tripmart.operators.ranking import top_n_per_group
from tripmart.operators.tally import (
    FARE_MEASURES,
    avg_fare,
    aggregate_trips,
    aggregate_by_zone,
    total_revenue,
)
from tripmart.periods import REPORT_MONTH, Month
from tripmart.runtime.scratch import scratch_path
from tripmart.schemas import MONTH, PICKUP, ROUTE
from tripmart.sinks.month_tables import MonthTable, with_month_partition
from tripmart.sources.tables import read_trips, read_zones

BOROUGH_PAIR = ("pu_borough", "do_borough")
CUBE_DIMENSIONS = (*BOROUGH_PAIR, "payment_type", "is_weekend")


def borough_flows(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trips, revenue, share of origin trips and reverse-direction trips per borough pair."""
    flows = aggregate_by_zone(trips, zones, BOROUGH_PAIR, "trip_count", "revenue_cents")
    count = col("trip_count")
    origin_total = F.sum(count).over(Window.partitionBy("pu_borough"))
    pair_total = F.sum(count).over(Window.partitionBy(sort_array(array(*BOROUGH_PAIR))))
    reverse_count = when(equal_null(*BOROUGH_PAIR), count).otherwise(pair_total - count)
    return flows.select(
        *BOROUGH_PAIR,
        count,
        total_revenue(),
        (count / origin_total).alias("origin_share"),
        reverse_count.alias("reverse_trips"),
    )


def busiest_routes(trips: DataFrame, zones: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` busiest routes per month and pickup borough; lower location IDs win ties."""
    valid_trips = trips.dropna(subset=[PICKUP, *ROUTE])
    routes = aggregate_trips(
        valid_trips, [*MONTH, *ROUTE], "trip_count", "revenue_cents"
    )
    keys = (*MONTH, "pu_borough")
    order_by = [desc("trip_count"), *ROUTE]
    top_routes = top_n_per_group(
        with_zone(routes, zones, "pu"), keys, order_by, n, "route_rank"
    )
    return with_zone(top_routes, zones, "do").select(
        *keys, "route_rank", *ROUTE, "pu_zone", "do_zone", "trip_count", total_revenue()
    )


def build_filter_cube(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips over every subset of ``CUBE_DIMENSIONS``.

    ``rolled_up`` is the grouping ID, with one bit set per omitted dimension. The sixteen grouping
    sets are computed from totals pre-aggregated at the finest grain, not from individual trips.
    """
    measures = ("trip_count", "revenue_cents", *FARE_MEASURES)
    base_totals = aggregate_by_zone(trips, zones, CUBE_DIMENSIONS, *measures)
    cube = base_totals.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *[F.sum(name).alias(name) for name in measures],
    )
    return cube.select(
        "rolled_up", *CUBE_DIMENSIONS, "trip_count", total_revenue(), avg_fare()
    )


def write_filter_cube(
    trips: DataFrame, zones: DataFrame, month: Month, path: str
) -> MonthTable:
    """Build the cube for ``month`` and overwrite only that month's partition."""
    cube = with_month_partition(
        build_filter_cube(trips.filter(in_date_range(PICKUP, month.days)), zones), month
    )
    table = MonthTable(trips.sparkSession, path, cube.schema, regroup=False)
    table.replace(cube, [month])
    return table


def borough_flow_matrix(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return trip counts and revenue per borough pair for ``month``."""
    return borough_flows(
        read_trips(spark, data_dir, month.days), read_zones(spark, data_dir)
    )


def top_routes_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest routes per month and pickup borough, with zone names."""
    return busiest_routes(read_trips(spark, data_dir), read_zones(spark, data_dir))


def dashboard_cube(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Write the dashboard filter cube for ``month`` to scratch storage and read it back."""
    trips = read_trips(spark, data_dir)
    zones = read_zones(spark, data_dir)
    table = write_filter_cube(trips, zones, month, scratch_path(spark, "cube"))
    return table.read([month]).drop(*MONTH)
