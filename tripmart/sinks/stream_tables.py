"""Idempotent Parquet sinks for streaming jobs."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, lit
from pyspark.sql.types import StructType

from tripmart.functions.calendar import date_of
from tripmart.runtime import storage
from tripmart.runtime.literals import create_literal_df
from tripmart.schemas import INT, PICKUP, STRING, schema
from tripmart.sinks.partitions import read_if_present, write_partitions


def _pickup_day() -> Column:
    return date_of(PICKUP).cast("string").alias("day")


def collect_pickup_days(df: DataFrame) -> list[str]:
    """Return distinct pickup dates as yyyy-MM-dd. One row per day is small enough to collect."""
    return sorted(day for (day,) in df.select(_pickup_day()).distinct().collect())


@dataclass(frozen=True)
class AppendTable:
    """A table partitioned by pickup date (``day``) and micro-batch ID (``batch``).

    A replayed batch overwrites its own partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        write_partitions(self._placed(df, batch_id), self.path, ["day", "batch"])

    def append_by_kind(self, df: DataFrame, kind: Column, batch_id: int) -> list[str]:
        """Append to all ``of_kind`` tables in one write and return the pickup dates written."""
        # The write sorts rows. Using a date for ``day`` offsets the row size added by ``kind``.
        output_df = self._placed(df, batch_id).withColumns(
            {"kind": kind, "day": date_of(PICKUP)}
        )
        observation = Observation()
        days_metric = collect_set("day").cast("array<string>").alias("days")
        write_partitions(
            output_df.observe(observation, days_metric),
            self.path,
            ["kind", "day", "batch"],
        )
        return sorted(observation.get["days"])

    def of_kind(self, kind: str) -> "AppendTable":
        return AppendTable(self.spark, f"{self.path}/kind={kind}", self.schema)

    def read(self) -> DataFrame:
        table_exists = storage.exists(self.spark, self.path)
        return self._read([self.path] if table_exists else []).drop("day", "batch")

    def read_days(self, days: Collection[str]) -> DataFrame:
        """Read ``days``, including ``day`` and ``batch``, without listing other days' files."""
        partitions = {f"day={day}" for day in days} & set(
            storage.list_names(self.spark, self.path)
        )
        return self._read(
            [f"{self.path}/{partition}" for partition in sorted(partitions)]
        )

    def _placed(self, df: DataFrame, batch_id: int) -> DataFrame:
        output_df = df.select(
            *self.schema.names, _pickup_day(), lit(batch_id).alias("batch")
        )
        return output_df.hint("rebalance", "day")

    def _read(self, paths: list[str]) -> DataFrame:
        read_schema = schema(self.schema, batch=INT, day=STRING)
        if not paths:
            return create_literal_df(self.spark, [], read_schema)
        reader = self.spark.read.schema(read_schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*read_schema.names)


@dataclass(frozen=True)
class SnapshotTable:
    """A small, fully overwritten table that stays readable while the next snapshot is staged."""

    spark: SparkSession
    path: str
    schema: StructType

    def replace(self, df: DataFrame) -> None:
        """Overwrite the snapshot as a single partition, which Spark swaps in only on commit."""
        snapshot_df = df.select(*self.schema.names, lit("current").alias("edition"))
        write_partitions(snapshot_df, self.path, ["edition"])

    def read(self) -> DataFrame:
        return read_if_present(self.spark, f"{self.path}/edition=current", self.schema)
