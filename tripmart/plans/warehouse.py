"""Storage paths and table names for the monthly pipeline."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import SparkSession

from tripmart.periods import Month
from tripmart.plans.steps import StepLog
from tripmart.schemas import ROUTE_TOTALS
from tripmart.sinks.catalog import create_scratch_database
from tripmart.sinks.lookup_database import scratch_lookup_table
from tripmart.sinks.month_tables import MonthTable
from tripmart.sinks.record_store import RecordStore


@dataclass(frozen=True)
class Warehouse:
    """A ``root`` directory, its catalog ``database`` and the name of the published lookup table."""

    spark: SparkSession
    root: str
    database: str
    lookup_table: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse that lasts until the process exits."""
        database, root = create_scratch_database(spark)
        return cls(spark, root, database, scratch_lookup_table(spark))

    @property
    def records(self) -> RecordStore:
        return RecordStore(self.spark, f"{self.root}/records")

    @property
    def route_totals(self) -> MonthTable:
        return MonthTable(self.spark, f"{self.root}/route_totals", ROUTE_TOTALS)

    @property
    def report_root(self) -> str:
        return f"{self.root}/reports"

    @property
    def trip_table(self) -> str:
        return f"{self.database}.trips"

    @property
    def route_table(self) -> str:
        return f"{self.database}.route_totals"

    def step_log(self, month: Month, run_id: str) -> StepLog:
        encoded_run_id = quote(run_id, safe="")
        return StepLog(
            self.spark, f"{self.root}/runs/{month.partition}/run={encoded_run_id}"
        )
