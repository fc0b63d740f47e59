"""Build the five monthly report tables from a catalog trip table and the published zone lookup."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.enrich import with_calendar
from tripmart.operators.tally import aggregate_trips
from tripmart.periods import REPORT_MONTH, Month
from tripmart.reports import monthly
from tripmart.runtime.scratch import materialize, scratch_folder, scratch_path
from tripmart.runtime.session import run_concurrently
from tripmart.schemas import (
    BIGINT,
    CORE_COLUMNS,
    DATE,
    DOUBLE,
    INT,
    MONTH,
    MONTH_FIELDS,
    PICKUP,
    STRING,
    schema,
)
from tripmart.sinks import catalog
from tripmart.sinks.lookup_database import replace_table, scratch_lookup_table
from tripmart.sinks.month_tables import MonthTable, write_by_month, with_month_partition
from tripmart.sources.tables import read_trips, read_zones

# Schemas keyed by the report names that consumers use; each has a label and a value column.
REPORT_SCHEMAS = {
    "total_trips_per_day": schema(trip_date=DATE, trip_count=BIGINT),
    "busiest_locations": schema(pickup_zone=STRING, trip_count=BIGINT),
    "total_revenue_per_day": schema(trip_date=DATE, total_revenue=DOUBLE),
    "average_fare_by_payment": schema(payment_type=INT, avg_fare=DOUBLE),
    "hourly_trip_distribution": schema(hour=INT, trip_count=BIGINT),
}
REPORT_INPUT_COLUMNS = (
    PICKUP,
    "pulocationid",
    "payment_type",
    "fare_amount",
    "total_amount",
)


def report_table(spark: SparkSession, report_root: str, name: str) -> MonthTable:
    table_schema = schema(REPORT_SCHEMAS[name], MONTH_FIELDS)
    return MonthTable(spark, f"{report_root}/{name}", table_schema, regroup=False)


def write_reports(
    spark: SparkSession,
    month: Month,
    trip_table: str,
    lookup_table: str,
    report_root: str,
) -> None:
    """Write each report to ``<report_root>/<name>/year=.../month=...``, preserving other months.

    The three time-based reports share one hourly aggregate and the other two use separate
    columns, so each column of the month is scanned once.
    """
    trips = catalog.read_month(spark, trip_table, month)

    def write_report(name: str, report: DataFrame) -> None:
        report_table(spark, report_root, name).replace(
            with_month_partition(report, month), [month]
        )

    def write_time_based_reports() -> None:
        hourly = aggregate_trips(
            trips, ["trip_date", "hour"], "trip_count", "revenue_cents"
        )
        with scratch_folder(spark) as scratch_dir:
            hourly = materialize(hourly, "hourly", scratch_dir)
            run_concurrently(
                spark,
                lambda: write_report(
                    "total_trips_per_day", monthly.trips_per_day(hourly)
                ),
                lambda: write_report(
                    "total_revenue_per_day", monthly.revenue_per_day(hourly)
                ),
                lambda: write_report(
                    "hourly_trip_distribution", monthly.trips_per_hour(hourly)
                ),
            )

    run_concurrently(
        spark,
        write_time_based_reports,
        lambda: write_report(
            "busiest_locations", monthly.busiest_zones(trips, spark.table(lookup_table))
        ),
        lambda: write_report(
            "average_fare_by_payment", monthly.mean_fare_per_payment_type(trips)
        ),
    )


def read_reports(spark: SparkSession, report_root: str, month: Month) -> DataFrame:
    """Read a month's reports in long format (``report``, ``label``, ``value``) for charting."""

    def read_long_format(name: str) -> DataFrame:
        label_col, value_col = REPORT_SCHEMAS[name].names
        report = report_table(spark, report_root, name).read([month])
        return report.selectExpr(
            f"'{name}' AS report",
            f"string({label_col}) AS label",
            f"double({value_col}) AS value",
        )

    return reduce(DataFrame.union, map(read_long_format, REPORT_SCHEMAS))


def _create_temp_trip_table(trips: DataFrame) -> str:
    """Write trips to a new catalog table partitioned by pickup year and month; return its name."""
    database, root = catalog.create_scratch_database(trips.sparkSession)
    table = write_by_month(with_calendar(trips, *MONTH), f"{root}/trips", regroup=False)
    catalog.register_all_months(table, f"{database}.trips")
    return f"{database}.trips"


def report_dashboard(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Load a month's trips and the zone lookup into their catalogs, then run the report job."""
    trips = read_trips(spark, data_dir, month.days).select(*REPORT_INPUT_COLUMNS)
    lookup_table = scratch_lookup_table(spark)
    report_root = scratch_path(spark, "reports")
    trip_table, _ = run_concurrently(
        spark,
        lambda: _create_temp_trip_table(trips),
        lambda: replace_table(read_zones(spark, data_dir), lookup_table),
    )
    write_reports(spark, month, trip_table, lookup_table, report_root)
    return read_reports(spark, report_root, month)


def month_filter(
    spark: SparkSession,
    data_dir: str,
    month: Month = REPORT_MONTH,
    trip_table: str | None = None,
) -> DataFrame:
    """Read the input trips for a month's reports from a catalog table, using partition pruning.

    If ``trip_table`` is not given, only that month is first loaded into a new table.
    """
    if trip_table is None:
        trip_table = _create_temp_trip_table(
            read_trips(spark, data_dir, month.days).select(*CORE_COLUMNS)
        )
    return catalog.read_month(spark, trip_table, month)
