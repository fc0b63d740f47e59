"""Exactly-once streaming ingestion of raw CSV files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit, replace, substring_index, url_decode

from tripmart.operators.tally import aggregate_trips, total_revenue
from tripmart.runtime import storage
from tripmart.runtime.scratch import scratch_path
from tripmart.schemas import MONTH
from tripmart.sinks.record_store import RecordStore
from tripmart.sources.csv_files import (
    LINE_END,
    CsvFiles,
    find_files,
    line_text,
    list_parts,
    read_headers,
)
from tripmart.sources.line_archive import to_archive_key, restored_trip_files
from tripmart.sources.trip_csv import ACCEPTED, OTHER_MONTH, parse_records
from tripmart.streaming.job import StreamJob, build_file_stream_reader
from tripmart.streaming.replay import replay


def read_line_stream(
    spark: SparkSession, raw_root: str, files_per_batch: int | None
) -> DataFrame:
    """Stream lines from the files in ``<raw_root>/raw``, tagged with their source file key."""
    reader = build_file_stream_reader(spark, files_per_batch).option(
        "recursiveFileLookup", True
    )
    rel_path = substring_index("_metadata.file_path", "/raw/", -1)
    name = url_decode(replace(substring_index(rel_path, "/", 1), lit("+"), lit("%2B")))
    file_key = concat(lit("raw/"), name).alias("source_file")
    return reader.text(f"{raw_root}/raw", lineSep=LINE_END).select(
        file_key, line_text()
    )


def raw_ingest_job(
    spark: SparkSession, raw_root: str, path: str, files_per_batch: int | None = None
) -> StreamJob:
    """Build a job that appends records, including late ones, to a record store by pickup month.

    Malformed records and those without a pickup time are quarantined. Input files must be
    delivered by atomic rename and never modified afterwards.
    """
    store = RecordStore(spark, f"{path}/records")
    headers: dict[str, str] = {}

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        raw_files = find_files(spark, f"{raw_root}/raw")
        uncached_keys = raw_files.keys() - headers.keys()
        headers.update(
            read_headers(spark, {key: raw_files[key] for key in uncached_keys})
        )
        records = parse_records(CsvFiles(batch_df, headers))
        store.append_batch(records, batch_id, keep=[ACCEPTED, OTHER_MONTH])

    lines = read_line_stream(spark, raw_root, files_per_batch)
    return StreamJob(path, lines, ingest_batch, store.trips.read)


def stream_raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived CSV files and return trip counts and revenue per file and month."""
    path = scratch_path(spark, "stream")
    with restored_trip_files(spark, data_dir) as root:
        files = find_files(spark, f"{root}/raw").values()
        parts = [part for file in files for part in list_parts(spark, file)]
        storage.set_sequential_mtimes(spark, parts)
        ingested_trips = replay(partial(raw_ingest_job, spark, root, path), len(parts))
    group_keys = ("source_file", *MONTH)
    totals = aggregate_trips(ingested_trips, group_keys, "trip_count", "revenue_cents")
    totals = totals.withColumn("source_file", to_archive_key("source_file"))
    return totals.select(*group_keys, "trip_count", total_revenue())
