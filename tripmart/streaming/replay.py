"""Replay historical data through a streaming job to backfill its tables before it goes live."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from tripmart.runtime import storage
from tripmart.runtime.scratch import scratch_folder, scratch_path
from tripmart.schemas import PICKUP
from tripmart.sources.tables import read_trips, table_path
from tripmart.streaming.job import StreamJob, read_trip_stream

BATCHES = 3
MIN_FILES = 2 * BATCHES
MAX_ROWS_PER_CHUNK = 250_000


def replay(build_job: Callable[[int], StreamJob], file_count: int) -> DataFrame:
    """Run the job from ``build_job(files_per_batch)`` over pending files and return its result.

    The job is stopped after its first batch, then rebuilt and resumed from its checkpoint, so
    recovery failures surface during the backfill rather than after weeks in production.
    """
    files_per_batch = ceil(file_count / BATCHES)
    build_job(files_per_batch).take_one_batch()
    resumed_job = build_job(files_per_batch)
    resumed_job.catch_up()
    return resumed_job.read()


@contextmanager
def _prepare_trip_files(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> Iterator[tuple[str, int]]:
    """Yield ``(folder, file_count)`` for a folder with enough trip files for several batches.

    A table with at least ``MIN_FILES`` files is read in place. Otherwise its ``columns`` are
    rewritten as smaller files in a scratch folder.
    """
    trips = read_trips(spark, data_dir)
    file_count = len(trips.inputFiles())
    if file_count >= MIN_FILES:
        yield table_path(data_dir, "trips"), file_count
        return
    rows_per_file = min(ceil(trips.count() / MIN_FILES), MAX_ROWS_PER_CHUNK)
    with scratch_folder(spark) as folder:
        projected = trips.select(*columns)
        projected.write.mode("append").option(
            "maxRecordsPerFile", rows_per_file
        ).parquet(folder)
        file_names = storage.list_names(spark, folder)
        # Replay files in stored order so that each batch touches only a few months.
        storage.set_sequential_mtimes(
            spark, [f"{folder}/{name}" for name in file_names]
        )
        yield folder, len(file_names)


def replay_trips(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str],
    build_job: Callable[[DataFrame, str], StreamJob],
) -> DataFrame:
    """Replay the trips in ``data_dir`` through ``build_job(trips, path)`` and return the result.

    The job receives only the pickup time and ``columns``, regardless of how the trips are stored.
    """
    path, columns = scratch_path(spark, "stream"), list(
        dict.fromkeys([PICKUP, *columns])
    )
    with _prepare_trip_files(spark, data_dir, columns) as (folder, file_count):

        def build_replay_job(files_per_batch: int) -> StreamJob:
            return build_job(
                read_trip_stream(spark, folder, files_per_batch).select(columns), path
            )

        return replay(build_replay_job, file_count)
