"""The monthly run: from a raw file and the zone file to catalog tables, the lookup and reports."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators.route_totals import route_totals
from tripmart.periods import REPORT_MONTH, Month
from tripmart.plans import report_job
from tripmart.plans.steps import DEFAULT_RETRY, IMMEDIATE_RETRY, RetryPolicy, Step
from tripmart.plans.warehouse import Warehouse
from tripmart.runtime.session import run_concurrently
from tripmart.sinks import catalog, lookup_database
from tripmart.sources.csv_files import open_files
from tripmart.sources.line_archive import ZONE_FILE_KEY, restored_month
from tripmart.sources.trip_csv import parse_records
from tripmart.sources.zone_csv import PLACEHOLDERS, read_zone_csv

# The counts that each step reported, by step.
RunSummary = dict[str, dict[str, int]]


@dataclass(frozen=True)
class MonthlyRun:
    """The steps that bring one month into a warehouse. Each replaces only its own month.

    The inputs are opened by the steps that need them, so that a file which is still on its way is
    looked for again on every retry.
    """

    warehouse: Warehouse
    month: Month
    read_records: Callable[[], DataFrame]
    read_zones: Callable[[], DataFrame]

    def execute(self, run_id: str, retry: RetryPolicy = DEFAULT_RETRY) -> RunSummary:
        """Run the steps that haven't finished under ``run_id`` yet.

        The lookup is published while the trips are loaded; the reports wait for both.
        """
        house = self.warehouse
        catalog.create_database(house.spark, house.database, house.root)
        step_log = house.step_log(self.month, run_id)

        def run(*steps: Step) -> RunSummary:
            return {
                step.__name__: step_log.run_once(step.__name__, step, retry)
                for step in steps
            }

        loaded, published = run_concurrently(
            house.spark,
            lambda: run(self.store_trips, self.store_route_totals, self.load_catalog),
            lambda: run(self.publish_lookup),
        )
        return loaded | published | run(self.write_reports)

    def store_trips(self) -> dict[str, int]:
        """Store the month's trips; set aside and count the file's other records."""
        return self.warehouse.records.replace_month(self.read_records(), self.month)

    def store_route_totals(self) -> None:
        trips = self.warehouse.records.trips.read([self.month])
        self.warehouse.route_totals.replace(route_totals(trips), [self.month])

    def load_catalog(self) -> None:
        self.load_trips()
        self.load_route_totals()

    def load_trips(self) -> None:
        catalog.register_month(
            self.warehouse.records.trips, self.warehouse.trip_table, self.month
        )

    def load_route_totals(self) -> None:
        catalog.register_month(
            self.warehouse.route_totals, self.warehouse.route_table, self.month
        )

    def publish_lookup(self) -> dict[str, int]:
        published = lookup_database.replace_table(
            self.read_zones(), self.warehouse.lookup_table
        )
        return {"zones": published}

    def write_reports(self) -> None:
        house = self.warehouse
        report_job.write_reports(
            house.spark,
            self.month,
            house.trip_table,
            house.lookup_table,
            house.report_root,
        )


def run_month(
    warehouse: Warehouse,
    run_date: date,
    raw_root: str,
    zone_path: str,
    run_id: str | None = None,
    retry: RetryPolicy = DEFAULT_RETRY,
) -> RunSummary:
    """Process the file ``<raw_root>/raw/yyyy-MM.csv`` for the month of ``run_date``.

    A run is known by its ``run_id``, by default the run date. Starting it again finishes what is
    left; a new id processes the month afresh, as is needed after its file was delivered again.
    """
    spark, month = warehouse.spark, Month.of(run_date)
    run = MonthlyRun(
        warehouse,
        month,
        read_records=lambda: parse_records(
            open_files(spark, f"{raw_root}/{month.file_key}")
        ),
        read_zones=lambda: read_zone_csv(spark, zone_path, PLACEHOLDERS),
    )
    return run.execute(run_id or run_date.isoformat(), retry)


def monthly_report_run(
    spark: SparkSession, data_dir: str, run_date: date = REPORT_MONTH.first_day
) -> DataFrame:
    """Run one month end to end on a data folder's archived files, and return its five reports."""
    month = Month.of(run_date)
    warehouse = Warehouse.scratch(spark)
    with restored_month(spark, data_dir, month) as root:
        run_month(
            warehouse, run_date, root, f"{root}/{ZONE_FILE_KEY}", retry=IMMEDIATE_RETRY
        )
    return report_job.read_reports(spark, warehouse.report_root, month)
