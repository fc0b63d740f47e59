"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tripmart.runtime import storage
from tripmart.runtime.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_PROCESS_DIR_NAME = f"tripmart-{uuid4().hex}"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripmart-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in shared storage. Data written there is deleted on process exit."""
    process_dir = f"{get_shared_dir(spark)}/{_PROCESS_DIR_NAME}"
    fs, hadoop_path = storage.get_fs_and_path(spark, process_dir)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return f"{process_dir}/{unique_name(purpose)}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory in shared storage and delete it when the context exits."""
    path = scratch_path(spark, "passing")
    fs, hadoop_path = storage.get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def unique_name(purpose: str) -> str:
    """Generate a directory, database or schema name that is unique across runs."""
    return f"{purpose}_{uuid4().hex[:12]}"


def _new_path(spark: SparkSession, purpose: str, folder: str | None) -> str:
    return (
        f"{folder}/{unique_name(purpose)}" if folder else scratch_path(spark, purpose)
    )


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, purpose: str, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed only once.

    This truncates the lineage, survives executor loss, and gives Spark size statistics for choosing
    a join strategy. The files are kept until the process exits, so long-running jobs should pass a
    ``scratch_folder`` as ``folder``.
    """
    return _write_and_read(rows, _new_path(rows.sparkSession, purpose, folder))


def materialize_with_metrics(
    rows: DataFrame, purpose: str, *metrics: Column, folder: str | None = None
) -> tuple[DataFrame, dict[str, Any]]:
    """Call ``materialize`` and also return named aggregate metrics observed during the write."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, *metrics), purpose, folder),
        observation.get,
    )


class IterationCheckpoint:
    """A checkpoint for iterative algorithms that retains only the latest iteration's DataFrame."""

    def __init__(self, purpose: str, folder: str | None = None) -> None:
        self._purpose, self._folder = purpose, folder
        self._latest: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and delete the previous checkpoint, invalidating its DataFrame."""
        spark = rows.sparkSession
        path = _new_path(spark, self._purpose, self._folder)
        checkpoint_df = _write_and_read(rows, path)
        if self._latest:
            fs, previous_path = storage.get_fs_and_path(spark, self._latest)
            fs.delete(previous_path, True)
        self._latest = path
        return checkpoint_df

    def store_observing(
        self, rows: DataFrame, *metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Call ``store`` and also return named aggregate metrics observed during the write."""
        observation = Observation()
        return self.store(rows.observe(observation, *metrics)), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
