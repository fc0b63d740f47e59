"""Read the zone file and publish it as the lookup table that reports join against."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.runtime.scratch import scratch_path
from tripmart.sinks.lookup_database import replace_table, scratch_lookup_table
from tripmart.sources.line_archive import restore_zone_file
from tripmart.sources.tables import read_zone_lines, read_zones
from tripmart.sources.zone_csv import PLACEHOLDERS, read_zone_csv


def publish_zone_file(spark: SparkSession, zone_path: str, lookup_table: str) -> int:
    """Overwrite the lookup table from a zone file, converting placeholder values to null."""
    return replace_table(read_zone_csv(spark, zone_path, PLACEHOLDERS), lookup_table)


def _restore_zone_file(spark: SparkSession, data_dir: str) -> str:
    path = scratch_path(spark, "zone_file")
    restore_zone_file(read_zone_lines(spark, data_dir), path)
    return path


def lookup_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived zone file as the insight job does: cast, renamed, placeholders kept."""
    return read_zone_csv(spark, _restore_zone_file(spark, data_dir))


def lookup_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the current lookup version with the archived zone file and read the table back."""
    table = scratch_lookup_table(spark)
    read_zones(spark, data_dir).writeTo(table).create()
    publish_zone_file(spark, _restore_zone_file(spark, data_dir), table)
    return spark.table(table)
