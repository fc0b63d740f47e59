"""Load a single month into the catalog, or backfill months from a list of run dates."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    when,
    year,
    zeroifnull,
)

from tripmart.functions.calendar import file_key, file_month, in_partitions
from tripmart.operators.enrich import with_calendar
from tripmart.operators.route_totals import ROUTE_MEASURES, ROUTE_MONTH, route_metrics
from tripmart.operators.tally import aggregate_trips
from tripmart.periods import REPORT_MONTH, Month
from tripmart.runtime.scratch import materialize, materialize_with_metrics, scratch_path
from tripmart.schemas import MONTH, MONTH_FIELDS, ROUTE_TOTALS, TRIPS, schema
from tripmart.sinks import catalog
from tripmart.sinks.month_tables import MonthTable, collect_months
from tripmart.sources.tables import read_run_requests, read_trips

log = logging.getLogger(__name__)

BACKFILL_SCHEMA = schema(TRIPS, MONTH_FIELDS)


def load_route_totals(
    trips: DataFrame, month: Month, table: MonthTable, table_name: str
) -> int:
    """Overwrite one month partition of a catalog table with the route totals of that month's file.

    Returns the number of rows excluded from the file because their pickup time is null or falls in
    another month.
    """
    source_trips = trips.filter(col("source_file") == month.file_key)
    excluded_count = when(in_partitions([month]), 0).otherwise(col("trip_count"))
    totals, metrics = materialize_with_metrics(
        aggregate_trips(source_trips, ROUTE_MONTH, "trip_count", *ROUTE_MEASURES),
        "route_tally",
        zeroifnull(F.sum(excluded_count)).alias("left_out"),
    )
    table.replace(totals.select(*ROUTE_MONTH, *route_metrics()), [month])
    catalog.register_month(table, table_name, month)
    log.info(
        "loaded %s into %s, leaving out %d rows", month, table_name, metrics["left_out"]
    )
    return metrics["left_out"]


def _matches_file_month(months: Sequence[Month]) -> Column:
    """Check that ``source_file``, ``year`` and ``month`` all match the same entry in ``months``."""
    predicates = [
        f"source_file = '{month.file_key}' AND year = {month.year} AND month = {month.month}"
        for month in months
    ]
    return expr(" OR ".join(predicates) or "false")


def backfill(requests: DataFrame, trips: DataFrame, table: MonthTable) -> DataFrame:
    """Load each distinct ``run_date`` month once and return the status of every request.

    All months are written in one job. A month whose file is missing is reported and left unchanged.
    """
    requests = requests.select(
        "run_id",
        year("run_date").alias("year"),
        F.month("run_date").alias("month"),
        file_key("run_date").alias("source_file"),
    )
    months = collect_months(requests)
    source_trips = trips.filter(
        col("source_file").isin([month.file_key for month in months])
    )
    source_trips = with_calendar(source_trips, *MONTH)
    in_file_month = _matches_file_month(months)
    loaded_count = count_if(in_file_month)
    count_exprs = [
        loaded_count.alias("trips_loaded"),
        (count("*") - loaded_count).alias("rows_left_out"),
    ]
    file_stats = materialize(
        source_trips.groupBy("source_file").agg(*count_exprs), "files"
    )
    table.replace(
        source_trips.filter(in_file_month),
        collect_months(file_stats.withColumns(file_month("source_file"))),
    )
    return requests.join(file_stats, "source_file", "left").select(
        *requests.columns,
        when(isnull("trips_loaded"), "missing").otherwise("loaded").alias("status"),
        zeroifnull("trips_loaded").alias("trips_loaded"),
        zeroifnull("rows_left_out").alias("rows_left_out"),
    )


def month_catalog_load(
    spark: SparkSession,
    data_dir: str,
    months: Sequence[Month] = (REPORT_MONTH.shifted(-1), REPORT_MONTH, REPORT_MONTH),
) -> DataFrame:
    """Load route totals month by month into a new catalog table, and read it by name."""
    database, root = catalog.create_scratch_database(spark)
    table = MonthTable(spark, f"{root}/route_totals", ROUTE_TOTALS)
    for month in months:
        load_route_totals(
            read_trips(spark, data_dir), month, table, f"{database}.route_totals"
        )
    return spark.table(f"{database}.route_totals").select(*ROUTE_TOTALS.names)


def month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a new trip table from the requests in ``data_dir``; return one row per request."""
    table = MonthTable(
        spark, scratch_path(spark, "trips"), BACKFILL_SCHEMA, regroup=False
    )
    return backfill(
        read_run_requests(spark, data_dir), read_trips(spark, data_dir), table
    )
