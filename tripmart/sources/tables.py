"""Read input tables from ``<data_dir>/<name>.parquet`` with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart import schemas
from tripmart.functions.calendar import in_date_range
from tripmart.periods import DateRange


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, table_name))


def read_trips(
    spark: SparkSession, data_dir: str, date_range: DateRange | None = None
) -> DataFrame:
    """Read trips as first delivered, optionally filtered by pickup date across all source files."""
    trips_df = _read(spark, data_dir, "trips", schemas.TRIPS)
    return (
        trips_df
        if date_range is None
        else trips_df.filter(in_date_range(schemas.PICKUP, date_range))
    )


def read_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read redelivered monthly files. Each delivery is a full replacement of the file."""
    return _read(spark, data_dir, "trip_resends", schemas.TRIP_RESENDS)


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the currently published zone lookup, one row per location."""
    return _read(spark, data_dir, "zone_lookup", schemas.ZONES)


def read_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of raw monthly CSV files, one row per line."""
    return _read(spark, data_dir, "trip_csv_lines", schemas.TRIP_LINES)


def read_zone_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV file with the next version of the zone lookup, one row per line."""
    return _read(spark, data_dir, "zone_csv_lines", schemas.ZONE_LINES)


def read_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the run requests for the monthly job."""
    return _read(spark, data_dir, "run_requests", schemas.RUN_REQUESTS)
