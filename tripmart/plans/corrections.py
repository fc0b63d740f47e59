"""Update stored route totals for resent files and late-arriving rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from tripmart.functions.calendar import file_key, file_month
from tripmart.operators.deliveries import get_latest_deliveries
from tripmart.operators.route_totals import (
    ROUTE_MEASURES,
    ROUTE_MONTH,
    ROUTE_AGGREGATE_SCHEMA,
    route_metrics,
)
from tripmart.operators.tally import aggregate_trips
from tripmart.runtime.scratch import materialize, scratch_path
from tripmart.schemas import BIGINT, ROUTE_TOTALS, TIME, schema
from tripmart.sinks.month_merge import adding, merge_once
from tripmart.sinks.month_tables import MonthTable, collect_months
from tripmart.sources.tables import read_resends, read_trips

# Route totals with their delivery timestamp, which is null for a file's initial delivery.
DELIVERED_TOTALS_SCHEMA = schema(ROUTE_TOTALS, delivered_at=TIME)
# Route aggregates with counts of on-time and late-arriving rows.
MERGED_AGGREGATE_SCHEMA = schema(
    ROUTE_AGGREGATE_SCHEMA, own_rows=BIGINT, late_rows=BIGINT
)


def _aggregate_by_file(trips: DataFrame, *keys: str) -> DataFrame:
    """Aggregate routes per source file, adding the pickup month's expected file as ``own_file``."""
    totals = aggregate_trips(
        trips, ["source_file", *keys, *ROUTE_MONTH], "trip_count", *ROUTE_MEASURES
    )
    return totals.withColumn("own_file", file_key(expr("make_date(year, month, 1)")))


def _compute_delivery_totals(trips: DataFrame) -> DataFrame:
    totals = _aggregate_by_file(trips, "delivered_at").filter("source_file = own_file")
    return totals.select("source_file", *ROUTE_MONTH, *route_metrics(), "delivered_at")


def write_initial_deliveries(trips: DataFrame, path: str) -> MonthTable:
    """Build the route table from rows whose pickup month matches their source file."""
    table = MonthTable(trips.sparkSession, path, DELIVERED_TOTALS_SCHEMA)
    table.overwrite(
        _compute_delivery_totals(trips.withColumn("delivered_at", lit(None).cast(TIME)))
    )
    return table


def overwrite_resent_months(table: MonthTable, resends: DataFrame) -> None:
    """Overwrite each resent month partition with its latest delivery, even if it has fewer rows."""
    latest_deliveries = get_latest_deliveries(resends)
    totals = _compute_delivery_totals(resends).join(
        latest_deliveries, latest_deliveries.columns, "semi"
    )
    table.replace(
        totals, collect_months(latest_deliveries.withColumns(file_month("source_file")))
    )


def arrivals(trips: DataFrame) -> DataFrame:
    """Aggregate routes per file, counting on-time (``own_rows``) and late (``late_rows``) rows.

    A row is late if its file's month is after its pickup month. Rows in an earlier file have an
    invalid timestamp and are dropped, as are rows with a null pickup time.
    """
    totals = _aggregate_by_file(trips).filter("source_file >= own_file")
    return totals.selectExpr(
        "source_file",
        *ROUTE_AGGREGATE_SCHEMA.names,
        "IF(source_file = own_file, trip_count, 0) AS own_rows",
        "IF(source_file > own_file, trip_count, 0) AS late_rows",
    )


def write_on_time_rows(arrivals_df: DataFrame, path: str) -> MonthTable:
    """Create the merge target for late rows from the on-time aggregates of ``arrivals``."""
    table = MonthTable(arrivals_df.sparkSession, path, MERGED_AGGREGATE_SCHEMA)
    table.create(arrivals_df.filter("own_rows > 0"))
    return table


def merge_files(table: MonthTable, arrivals_df: DataFrame) -> None:
    """Idempotently merge each source file's ``arrivals`` into the totals of their pickup months."""
    for (source_file,) in sorted(
        arrivals_df.select("source_file").distinct().collect()
    ):
        changes = arrivals_df.filter(col("source_file") == source_file).drop(
            "source_file"
        )
        merge_once(table, source_file, changes, adding(ROUTE_MONTH))


def month_rerun_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess each month with a resent file and return the resulting route table."""
    table = write_initial_deliveries(
        read_trips(spark, data_dir), scratch_path(spark, "route_totals")
    )
    overwrite_resent_months(table, read_resends(spark, data_dir))
    return table.read()


def late_trip_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all late-arriving rows and return the route table with each row's ``merge_action``."""
    arrivals_df = materialize(arrivals(read_trips(spark, data_dir)), "arrivals")
    table = write_on_time_rows(arrivals_df, scratch_path(spark, "route_tally"))
    merge_files(table, arrivals_df.filter("late_rows > 0"))
    merge_action = (
        when(col("late_rows") == 0, "unchanged")
        .when(col("own_rows") == 0, "inserted")
        .otherwise("updated")
    )
    return table.read().select(
        *ROUTE_MONTH, *route_metrics(), "late_rows", merge_action.alias("merge_action")
    )
