"""Ingest all raw CSV files into a typed trip table, quarantining invalid records."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.runtime.scratch import scratch_path
from tripmart.schemas import CORE_COLUMNS, MONTH
from tripmart.sinks.record_store import RecordStore
from tripmart.sources.csv_files import open_files
from tripmart.sources.line_archive import restored_trip_files
from tripmart.sources.trip_csv import parse_records


def ingest_raw_files(
    spark: SparkSession, raw_root: str, output_path: str
) -> RecordStore:
    """Rebuild a record store from the monthly files in ``<raw_root>/raw``.

    A record is accepted if it is well-formed and its pickup time falls in its file's month. All
    other records are quarantined with their source file, raw text and rejection reason.
    """
    store = RecordStore(spark, output_path)
    store.overwrite(parse_records(open_files(spark, f"{raw_root}/raw")))
    return store


def raw_trip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all archived CSV files and return the accepted records from the trip table."""
    with restored_trip_files(spark, data_dir) as root:
        store = ingest_raw_files(spark, root, scratch_path(spark, "records"))
    return store.trips.read().select(*CORE_COLUMNS, *MONTH)
