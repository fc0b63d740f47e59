"""Exactly-once merges into the month partitions of a Parquet table.

A merge reads the same partitions it overwrites, and plain Parquet has no transactions. Merged
partitions are therefore staged first and then published. A merge interrupted during publishing is
completed by the next one, and a completed merge is never reapplied.
Assumes a single writer per table.
"""

from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, struct

from tripmart.periods import Month
from tripmart.runtime import storage
from tripmart.runtime.scratch import materialize_with_metrics, scratch_folder
from tripmart.schemas import MONTH
from tripmart.sinks.month_tables import MonthTable

# Takes the existing rows of the affected months and the changes; returns the merged rows.
Combine = Callable[[DataFrame, DataFrame], DataFrame]


def adding(keys: Sequence[str]) -> Combine:
    """Return a merge function that treats changes as increments, summing non-key columns by key."""

    def sum_by_key(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        sums = [
            F.sum(name).alias(name) for name in existing_df.columns if name not in keys
        ]
        return existing_df.unionByName(changes_df).groupBy(*keys).agg(*sums)

    return sum_by_key


def replacing(keys: Sequence[str]) -> Combine:
    """Return a merge function that upserts changes, using null-safe equality on ``keys``."""

    def upsert(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        join_condition = [existing_df[key].eqNullSafe(changes_df[key]) for key in keys]
        return existing_df.join(changes_df, join_condition, "anti").unionByName(
            changes_df
        )

    return upsert


def merge_once(
    table: MonthTable, merge_id: str, changes_df: DataFrame, merge_fn: Combine
) -> None:
    """Merge ``changes_df`` into the affected months, unless ``merge_id`` was already applied."""
    spark = table.spark
    marker = sha256(merge_id.encode()).hexdigest()
    _publish_pending(table)
    months_metric = collect_set(struct(*MONTH)).alias("months")
    with scratch_folder(spark) as temp_dir:
        # Materialize before the marker check: stateful streams must consume even replayed batches.
        changes_df, metrics = materialize_with_metrics(
            changes_df, "changes", months_metric, folder=temp_dir
        )
        months = [Month(*month) for month in metrics["months"]]
        if not months or storage.exists(spark, _merge_path(table, "done", marker)):
            return
        merged_df = merge_fn(table.read(months), changes_df)
        merged_df.write.mode("overwrite").parquet(_merge_path(table, "rows"))
    storage.write_text(spark, _merge_path(table, "pending", marker), merge_id)
    _publish_pending(table)


def _publish_pending(table: MonthTable) -> None:
    spark = table.spark
    pending_dir = _merge_path(table, "pending")
    for marker in storage.list_names(spark, pending_dir):
        merged_df = spark.read.schema(table.schema).parquet(_merge_path(table, "rows"))
        table.overwrite_months_in(merged_df)
        storage.move(
            spark, f"{pending_dir}/{marker}", _merge_path(table, "done", marker)
        )


def _merge_path(table: MonthTable, *segments: str) -> str:
    return "/".join([table.path, "_merges", *segments])
