"""Partition overwrites for Parquet tables.

Existing partitions are replaced only after all tasks succeed. Anything in the table directory
other than the table's own partitions is left untouched.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart.runtime import storage
from tripmart.runtime.literals import create_literal_df


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with ``schema``, or return an empty DataFrame if it doesn't exist."""
    if not storage.exists(spark, path):
        return create_literal_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def write_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    emptying: Collection[str] = (),
    max_file_rows: int | None = None,
) -> None:
    """Overwrite the partitions in ``df`` and truncate ``emptying`` directories that get no rows.

    Dynamic overwrite skips partitions with no new rows. These are detected by checking whether
    one of their old files still exists after the write.
    """
    spark = df.sparkSession
    old_files = {
        partition_dir: storage.find_any_path(spark, partition_dir)
        for partition_dir in emptying
    }
    # Pass the mode in uppercase, since Spark's own case conversion depends on the JVM locale.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "DYNAMIC")
    if max_file_rows:
        writer = writer.option("maxRecordsPerFile", max_file_rows)
    writer.partitionBy(*partition_cols).parquet(path)
    for partition_dir, old_file in old_files.items():
        if old_file and storage.exists(spark, old_file):
            empty_df = create_literal_df(spark, [], df.drop(*partition_cols).schema)
            empty_df.write.mode("overwrite").parquet(partition_dir)


def overwrite_all_partitions(
    df: DataFrame, path: str, partition_cols: Sequence[str]
) -> None:
    """Overwrite the whole table with ``df``."""
    partition_dirs = [path]
    for column in partition_cols:
        partition_dirs = [
            f"{parent_dir}/{name}"
            for parent_dir in partition_dirs
            for name in storage.list_names(df.sparkSession, parent_dir)
            if name.startswith(f"{column}=")
        ]
    write_partitions(df, path, partition_cols, emptying=partition_dirs)
