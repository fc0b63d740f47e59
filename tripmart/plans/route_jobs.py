"""Jobs that fully rebuild the route totals and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tripmart.operators.route_totals import (
    ROUTE_MEASURES,
    route_metrics,
    route_tally,
    route_totals,
)
from tripmart.operators.tally import aggregate_trips
from tripmart.periods import REPORT_MONTH, Month
from tripmart.runtime.scratch import scratch_path
from tripmart.schemas import ROUTE
from tripmart.sinks.month_tables import MonthTable, write_by_month
from tripmart.sources.line_archive import restored_trip_files
from tripmart.sources.tables import read_trips
from tripmart.sources.trip_csv import read_trip_csv


def build_route_totals(
    spark: SparkSession, input_path: str, output_path: str
) -> MonthTable:
    """Aggregate a raw CSV file or directory into route totals, overwriting existing output.

    No month filter is applied: late-arriving and out-of-period records are counted under their own
    pickup month, and records without a pickup time under a null year and month.
    """
    return write_by_month(route_totals(read_trip_csv(spark, input_path)), output_path)


def roll_up_quarters_and_years(monthly_totals: DataFrame) -> DataFrame:
    """Roll up monthly route aggregates to the periods Q1 to Q4 and ``year``.

    Mean distance is computed from the combined sums and counts to avoid averaging averages.
    """
    periods = expr("explode(array('Q' || ((month + 2) DIV 3), 'year'))")
    group_keys = ("year", "period", *ROUTE)
    totals = aggregate_trips(
        monthly_totals.withColumn("period", periods), group_keys, *ROUTE_MEASURES
    )
    return totals.select(*group_keys, *route_metrics())


def route_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build route totals from all archived CSV files and read back the written table."""
    with restored_trip_files(spark, data_dir) as root:
        return build_route_totals(
            spark, f"{root}/raw", scratch_path(spark, "route_totals")
        ).read()


def partition_roundtrip(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Write route totals for all trips and read back one month's partition."""
    totals = route_totals(read_trips(spark, data_dir))
    return write_by_month(totals, scratch_path(spark, "route_totals")).read([month])


def route_quarter_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly and yearly route totals using only the stored monthly aggregates."""
    monthly_totals = route_tally(read_trips(spark, data_dir)).dropna(subset="year")
    return roll_up_quarters_and_years(
        write_by_month(monthly_totals, scratch_path(spark, "route_tally")).read()
    )
