"""Data quality checks for raw CSV files before ingestion."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    expr,
    octet_length,
    posexplode,
    when,
    zeroifnull,
)

from tripmart.functions.csv_text import (
    TIME_LENGTH,
    try_cast_value,
    matches_type_format,
    parse_typed_value,
)
from tripmart.runtime.literals import create_literal_df
from tripmart.schemas import BIGINT, DOUBLE, INT, STRING, TIME, schema
from tripmart.sources.csv_files import CsvFiles
from tripmart.sources.line_archive import open_archived_files
from tripmart.sources.tables import read_trip_lines
from tripmart.sources.trip_csv import (
    BLANK,
    HEADER,
    RECORD_STATUSES,
    classify_lines,
    column_names,
    extract_record_fields,
)

_COLUMN_METADATA_SCHEMA = schema(
    source_file=STRING, column_position=INT, column_name=STRING
)
# One bit flag per value type, so a single bitmask records all types found in a column.
_INTEGER, _DECIMAL, _TIME, _TEXT = 1, 2, 4, 8


def count_lines_by_status(files: CsvFiles) -> DataFrame:
    """Count each file's lines, in total and by status."""
    aliases = {BLANK: "blank_lines", HEADER: "header_lines"}
    status_counts = [
        expr(f"count_if(status = '{status}')").alias(aliases.get(status, status))
        for status in (BLANK, HEADER, *RECORD_STATUSES)
    ]
    lines_by_file = classify_lines(files).groupBy("source_file")
    return lines_by_file.agg(count("*").alias("line_count"), *status_counts)


def _infer_type_bit() -> Column:
    """Return the flag of the narrowest type that fits ``text``. Cheap checks guard costly ones."""
    text = col("text")
    is_timestamp = (octet_length(text) == TIME_LENGTH) & parse_typed_value(
        "text", TIME
    ).isNotNull()
    is_integer = ~text.contains(".") & try_cast_value("text", BIGINT).isNotNull()
    return (
        when(text == "", 0)
        .when(is_timestamp, _TIME)
        .when(~matches_type_format("text", DOUBLE), _TEXT)
        .when(is_integer, _INTEGER)
        .otherwise(_DECIMAL)
    )


def infer_column_types(files: CsvFiles) -> DataFrame:
    """Infer the narrowest type per file and column, with null and non-null counts.

    A single malformed value widens a column to string, as in any reader with schema inference.
    Records with malformed quoting or the wrong number of fields are skipped.
    """
    join_keys = ("source_file", "column_position")
    column_stats = (
        extract_record_fields(files)
        .select("source_file", posexplode("fields").alias("index", "text"))
        .groupBy("source_file", expr("index + 1 AS column_position"))
        .agg(
            bit_or(_infer_type_bit()).alias("kinds"),
            count_if(col("text") == "").alias("nulls"),
            count_if(col("text") != "").alias("filled"),
        )
    )
    type_mask = col("kinds")
    inferred_type = (
        when(type_mask == _INTEGER, "bigint")
        .when(type_mask.isin(_DECIMAL, _INTEGER | _DECIMAL), "double")
        .when(type_mask == _TIME, "timestamp")
        .otherwise("string")
    )
    column_metadata = [
        (source_file, position, name or None)
        for source_file, header in files.headers.items()
        for position, name in enumerate(column_names(header), start=1)
    ]
    return (
        create_literal_df(
            files.lines.sparkSession, column_metadata, _COLUMN_METADATA_SCHEMA
        )
        .join(column_stats, list(join_keys), "left")
        .select(
            *_COLUMN_METADATA_SCHEMA.names,
            inferred_type.alias("inferred_type"),
            zeroifnull("nulls").alias("null_count"),
            zeroifnull("filled").alias("value_count"),
        )
    )


def raw_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts by status for every archived CSV file."""
    return count_lines_by_status(open_archived_files(read_trip_lines(spark, data_dir)))


def raw_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every archived CSV file to detect schema drift and bad values."""
    return infer_column_types(open_archived_files(read_trip_lines(spark, data_dir)))
