"""Demonstrate that a failed run can be resumed, using real data in a scratch warehouse."""

from contextlib import suppress

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tripmart.functions.amounts import from_hundredths, to_hundredths
from tripmart.periods import REPORT_MONTH, Month
from tripmart.plans.monthly_run import MonthlyRun
from tripmart.plans.report_job import report_table
from tripmart.plans.steps import IMMEDIATE_RETRY
from tripmart.plans.warehouse import Warehouse
from tripmart.schemas import MONTH
from tripmart.sources.tables import read_trips, read_zones
from tripmart.sources.trip_csv import trips_as_records


class CatalogOutage(ConnectionError):
    """Raised to simulate a catalog outage."""


class OutageSimulationRun(MonthlyRun):
    """A run that hits a simulated catalog outage after loading trips and exhausts its retries."""

    def load_route_totals(self) -> None:
        raise CatalogOutage(f"staged outage while loading {self.month}")


def reconcile_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return stored row counts alongside daily report totals for each month in the trip table."""
    spark = warehouse.spark

    def count_rows_by_month(table_name: str, count_col: str) -> DataFrame:
        return spark.table(table_name).groupBy(*MONTH).agg(count("*").alias(count_col))

    def group_report_by_month(report_name: str) -> GroupedData:
        return (
            report_table(spark, warehouse.report_root, report_name)
            .read()
            .groupBy(*MONTH)
        )

    report_counts = group_report_by_month("total_trips_per_day").agg(
        count("*").alias("report_days"), F.sum("trip_count").alias("report_trips")
    )
    report_revenue = group_report_by_month("total_revenue_per_day").agg(
        from_hundredths(F.sum(to_hundredths("total_revenue"))).alias("report_revenue")
    )
    summary = count_rows_by_month(warehouse.trip_table, "stored_trips")
    for metrics_df in (
        count_rows_by_month(warehouse.route_table, "stored_routes"),
        report_counts,
        report_revenue,
    ):
        summary = summary.join(metrics_df, list(MONTH), "left")
    return summary


def monthly_run_restart(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Run the prior month, fail ``month`` in its catalog load, resume it, and reconcile both."""
    warehouse = Warehouse.scratch(spark)
    records = trips_as_records(read_trips(spark, data_dir))
    zones = read_zones(spark, data_dir)

    def execute_run(run_cls: type[MonthlyRun], run_month: Month) -> None:
        run_cls(warehouse, run_month, lambda: records, lambda: zones).execute(
            "drill", IMMEDIATE_RETRY
        )

    execute_run(MonthlyRun, month.shifted(-1))
    with suppress(CatalogOutage):
        execute_run(OutageSimulationRun, month)
    execute_run(MonthlyRun, month)
    return reconcile_warehouse(warehouse)
