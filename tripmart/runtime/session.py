"""Helpers for creating Spark sessions and running independent actions concurrently."""

import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def build_session(lasting_catalog: bool = False) -> SparkSession:
    """Build a Spark session for the CLI, leaving the master and resources to ``spark-submit``.

    The Spark UI is disabled because jobs run unattended. With ``lasting_catalog``, tables are
    registered in the Hive metastore and persist after the process exits.
    """
    builder = SparkSession.builder.appName("tripmart").config(
        "spark.ui.enabled", "false"
    )
    return (builder.enableHiveSupport() if lasting_catalog else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM, sharing its memory and local disk."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def with_session_conf(df: DataFrame, key: str, value: str) -> DataFrame:
    """Return ``df`` in a cloned session with one config override; the original is unchanged."""
    spark = df.sparkSession
    view_name = f"handed_over_{uuid4().hex}"
    df.createTempView(view_name)
    try:
        cloned_session = SparkSession(
            spark.sparkContext, spark._jsparkSession.cloneSession()
        )
        cloned_session.conf.set(key, value)
        return cloned_session.table(view_name)
    finally:
        spark.catalog.dropTempView(view_name)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool, so that the Spark jobs run concurrently.

    Results are returned in input order. The jobs inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument callables via ``map_concurrently`` and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
