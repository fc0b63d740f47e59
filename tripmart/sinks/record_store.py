"""Route each raw record to either the trip table or the quarantine table.

The tables are sibling directories populated by a single write, so raw text is parsed once, no
caching is needed, and both are updated in the same job commit.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, when, year

from tripmart.functions.calendar import date_of, file_month
from tripmart.periods import Month
from tripmart.schemas import (
    CORE_COLUMNS,
    CORE_FIELDS,
    MONTH,
    MONTH_FIELDS,
    PICKUP,
    STRING,
    schema,
)
from tripmart.sinks.month_tables import MonthTable, with_month_partition
from tripmart.sinks.partitions import overwrite_all_partitions, write_partitions
from tripmart.sources.trip_csv import ACCEPTED, RECORD_STATUSES

STORED_TRIPS = schema(schema(source_file=STRING), CORE_FIELDS, MONTH_FIELDS)
QUARANTINE = schema(
    schema(source_file=STRING, raw_text=STRING, reason=STRING), MONTH_FIELDS
)

_PARTITIONS = ("table", *MONTH)


def _route_records(records_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Assign a target table and partition: pickup month for trips, file month for quarantine."""
    is_trip = col("kept")
    pickup_date = date_of(PICKUP)
    source_month = file_month("source_file")
    return records_df.withColumn("kept", col("status").isin(*keep)).select(
        when(is_trip, "trips").otherwise("quarantine").alias("table"),
        when(is_trip, year(pickup_date)).otherwise(source_month["year"]).alias("year"),
        when(is_trip, F.month(pickup_date))
        .otherwise(source_month["month"])
        .alias("month"),
        "source_file",
        *[expr(f"IF(kept, {name}, NULL) AS {name}") for name in CORE_COLUMNS],
        expr("IF(kept, NULL, line_text) AS raw_text"),
        expr("IF(kept, NULL, status) AS reason"),
    )


@dataclass(frozen=True)
class RecordStore:
    """Trip and quarantine tables under one ``path``, written from ``parse_records`` output."""

    spark: SparkSession
    path: str

    @property
    def trips(self) -> MonthTable:
        return MonthTable(
            self.spark, f"{self.path}/table=trips", STORED_TRIPS, regroup=False
        )

    @property
    def quarantine(self) -> MonthTable:
        return MonthTable(
            self.spark, f"{self.path}/table=quarantine", QUARANTINE, regroup=False
        )

    def overwrite(self, records_df: DataFrame) -> None:
        """Overwrite both tables with the records from all files."""
        overwrite_all_partitions(
            _route_records(records_df, [ACCEPTED]), self.path, _PARTITIONS
        )

    def replace_month(self, records_df: DataFrame, month: Month) -> dict[str, int]:
        """Overwrite one month with its source file's records and return the counts by status."""
        month_df = records_df.filter(col("source_file") == month.file_key)
        routed_df = with_month_partition(_route_records(month_df, [ACCEPTED]), month)
        partition_dirs = [self.trips.folder(month), self.quarantine.folder(month)]
        status = coalesce("reason", lit(ACCEPTED))
        observation = Observation()
        observed_df = routed_df.observe(
            observation, *[count_if(status == s).alias(s) for s in RECORD_STATUSES]
        )
        write_partitions(observed_df, self.path, _PARTITIONS, emptying=partition_dirs)
        return observation.get

    def append_batch(
        self, records_df: DataFrame, batch_id: int, keep: Sequence[str]
    ) -> None:
        """Append a micro-batch, routing statuses in ``keep`` to trips. A replay overwrites it."""
        routed_df = _route_records(records_df, keep).withColumn("batch", lit(batch_id))
        write_partitions(routed_df, self.path, [*_PARTITIONS, "batch"])
