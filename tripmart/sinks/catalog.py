"""Register month-partitioned tables in the catalog so reports and analysts can query them by name.

Catalog tables are external: loading a month registers its partition directory without copying data.
Locations are fully qualified because the catalog resolves relative paths against its warehouse
directory.
"""

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.calendar import in_partitions
from tripmart.periods import Month
from tripmart.runtime import storage
from tripmart.runtime.scratch import scratch_path, unique_name
from tripmart.sinks.month_tables import MonthTable


def create_database(spark: SparkSession, name: str, path: str) -> None:
    """Create a database if it doesn't exist."""
    statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :path"
    spark.sql(statement, {"name": name, "path": storage.qualify_path(spark, path)})


def create_scratch_database(spark: SparkSession) -> tuple[str, str]:
    """Create a uniquely named database in scratch storage and return its name and location."""
    name = unique_name("tripmart")
    path = scratch_path(spark, "warehouse")
    create_database(spark, name, path)
    return name, path


def _create_table(table: MonthTable, table_name: str) -> None:
    table.spark.sql(
        f"""CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({table.schema.toNullable().toDDL()})
        USING parquet PARTITIONED BY (year, month) LOCATION :path""",
        {"name": table_name, "path": storage.qualify_path(table.spark, table.path)},
    )


def register_month(table: MonthTable, table_name: str, month: Month) -> None:
    """Register a month's partition in the catalog, creating the table if it doesn't exist."""
    _create_table(table, table_name)
    table.spark.sql(
        f"""ALTER TABLE IDENTIFIER(:name)
        ADD IF NOT EXISTS PARTITION (year = {month.year}, month = {month.month})""",
        {"name": table_name},
    )
    table.spark.catalog.refreshTable(table_name)


def register_all_months(table: MonthTable, table_name: str) -> None:
    """Sync the catalog table's partitions with storage, adding new ones and dropping stale ones."""
    _create_table(table, table_name)
    table.spark.sql(
        "REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", {"name": table_name}
    )


def read_month(spark: SparkSession, table_name: str, month: Month) -> DataFrame:
    """Read one month of a catalog table, using partition pruning."""
    return spark.table(table_name).filter(in_partitions([month]))
