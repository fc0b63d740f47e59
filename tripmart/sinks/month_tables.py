"""Parquet tables partitioned by year and month, with support for per-month overwrites."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tripmart.functions.calendar import in_partitions
from tripmart.periods import Month
from tripmart.runtime import storage
from tripmart.runtime.literals import create_literal_df
from tripmart.schemas import MONTH
from tripmart.sinks.partitions import overwrite_all_partitions, write_partitions


def count_rows_by_month(df: DataFrame) -> dict[Month, int]:
    """Count rows by ``year`` and ``month``. One row per month is small enough to collect."""
    counts_df = df.dropna(subset=MONTH).groupBy(*MONTH).count()
    return {Month(year, month): count for year, month, count in counts_df.collect()}


def collect_months(df: DataFrame) -> list[Month]:
    return sorted(count_rows_by_month(df))


def with_month_partition(df: DataFrame, month: Month) -> DataFrame:
    """Set the ``year`` and ``month`` partition columns to the given month."""
    return df.withColumns({"year": lit(month.year), "month": lit(month.month)})


@dataclass(frozen=True)
class MonthTable:
    """A Parquet table partitioned by the ``year`` and ``month`` columns of its schema.

    With ``regroup``, rows are rebalanced by month before writing: small months produce one file,
    and large ones are split across tasks. Disable it to skip the shuffle when the data is very
    small or comes directly from monthly files.
    """

    spark: SparkSession
    path: str
    schema: StructType
    regroup: bool = True

    def read(self, months: Collection[Month] | None = None) -> DataFrame:
        """Read the whole table, or only ``months`` without listing other partitions."""
        paths = (
            [self.path] if months is None else [self.folder(month) for month in months]
        )
        paths = [path for path in paths if storage.exists(self.spark, path)]
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )
        df = df.select(*self.schema.names)
        return df if months is None else df.filter(in_partitions(months))

    def create(self, df: DataFrame) -> None:
        """Create the table from ``df``; its directory must not exist yet."""
        self._arranged(df).write.partitionBy(*MONTH).parquet(self.path)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        overwrite_all_partitions(self._arranged(df), self.path, MONTH)

    def overwrite_months_in(self, df: DataFrame) -> None:
        """Overwrite the months present in ``df``, which must contain all rows for those months."""
        write_partitions(self._arranged(df), self.path, MONTH)

    def replace(self, df: DataFrame, months: Collection[Month]) -> None:
        """Overwrite only ``months`` with their rows from ``df``, truncating those with no rows.

        Rows from other months are dropped, since even one would overwrite a whole partition.
        """
        filtered_df = self._arranged(df.filter(in_partitions(months)))
        write_partitions(
            filtered_df, self.path, MONTH, [self.folder(month) for month in months]
        )

    def folder(self, month: Month) -> str:
        return f"{self.path}/{month.partition}"

    def _arranged(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.schema.names)
        return df.hint("rebalance", *MONTH) if self.regroup else df


def write_by_month(df: DataFrame, path: str, regroup: bool = True) -> MonthTable:
    """Write ``df`` as a table partitioned by ``year`` and ``month``, overwriting existing data."""
    table = MonthTable(df.sparkSession, path, df.schema, regroup)
    table.overwrite(df)
    return table
