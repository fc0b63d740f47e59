"""The line archive: raw CSV files stored as tables with one row per line.

Audits query the archive directly. Jobs that take file paths run on files restored from it.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit, substr, unhex, when

from tripmart.functions.csv_text import is_blank
from tripmart.periods import Month
from tripmart.runtime import storage
from tripmart.runtime.scratch import scratch_folder
from tripmart.runtime.session import run_concurrently
from tripmart.sources.csv_files import LINES, CsvFiles
from tripmart.sources.tables import read_trip_lines, read_zone_lines

ZONE_FILE_KEY = "zones.csv"

_OTHER_FILES_PREFIX = "raw/other-"
# Readers strip one trailing carriage return as part of the line ending, so double it to keep it.
_PRESERVE_TRAILING_CR_EXPR = (
    r"IF(endswith(line_text, '\r'), line_text || '\r', line_text) AS line_text"
)


def _collect_first_lines(lines_df: DataFrame) -> list[Row]:
    """Collect each file's first line, looking up IDs first to avoid reading other lines' text."""
    line_ids = [
        line_id
        for _, line_id in lines_df.groupBy("source_file").min("line_id").collect()
    ]
    first_lines_df = lines_df.filter(col("line_id").isin(line_ids))
    return first_lines_df.withColumn("blank", is_blank("line_text")).collect()


def _collect_header_lines(lines_df: DataFrame) -> list[Row]:
    """Collect the first non-blank line of each file."""
    first_lines = _collect_first_lines(lines_df)
    leading_blank_files = [line.source_file for line in first_lines if line.blank]
    if leading_blank_files:
        is_candidate = col("source_file").isin(leading_blank_files) & ~is_blank(
            "line_text"
        )
        first_lines += _collect_first_lines(lines_df.filter(is_candidate))
    return [line for line in first_lines if not line.blank]


def open_archived_files(lines_df: DataFrame) -> CsvFiles:
    """Wrap archived lines as ``CsvFiles`` so they can be parsed without being restored."""
    headers = {
        header.source_file: header.line_text
        for header in _collect_header_lines(lines_df)
    }
    return CsvFiles(lines_df.select(*LINES.names), headers)


def restore_trip_files(lines_df: DataFrame, root: str) -> None:
    """Restore each archived monthly file to ``<root>/<key>``.

    Each file becomes a directory of part files, allowing parallel writes without a shuffle. The
    header comes first; the order of the other lines is irrelevant and is not preserved.
    """
    spark = lines_df.sparkSession
    headers = _collect_header_lines(lines_df)
    body_df = lines_df.filter(
        ~col("line_id").isin([header.line_id for header in headers])
    )
    staging_dir = f"{root}/_parts"
    # The prefix stops Spark from treating an empty key as a null partition value.
    keyed_df = body_df.selectExpr(
        "'key-' || source_file AS file", _PRESERVE_TRAILING_CR_EXPR
    )
    keyed_df.write.partitionBy("file").text(staging_dir)
    storage.make_directory(spark, f"{root}/raw")
    for partition in storage.list_names(spark, staging_dir):
        key = unquote(partition.removeprefix("file=key-"))
        storage.move(spark, f"{staging_dir}/{partition}", _restored_path(root, key))
    for header in headers:
        header_path = f"{_restored_path(root, header.source_file)}/head.txt"
        storage.write_text(spark, header_path, f"{header.line_text}\r\n")


def _restored_path(root: str, key: str) -> str:
    """Build a safe restore path, hex-encoding non-monthly keys because keys come from the data."""
    return (
        f"{root}/{key}"
        if Month.of_file(key)
        else f"{root}/{_OTHER_FILES_PREFIX}{key.encode().hex()}"
    )


def to_archive_key(key_col: str) -> Column:
    """Map a column of restored file keys back to their archive keys."""
    hex_key = substr(key_col, lit(len(_OTHER_FILES_PREFIX) + 1))
    is_encoded = col(key_col).startswith(_OTHER_FILES_PREFIX)
    return when(is_encoded, unhex(hex_key).cast("string")).otherwise(col(key_col))


def restore_zone_file(lines_df: DataFrame, path: str) -> None:
    """Restore the archived zone file in line order, since later records override earlier ones."""
    lines_df.orderBy("line_id").selectExpr(_PRESERVE_TRAILING_CR_EXPR).write.text(path)


@contextmanager
def restored_trip_files(spark: SparkSession, data_dir: str) -> Iterator[str]:
    """Restore all raw trip files in ``data_dir`` to a temporary directory and yield its path."""
    with scratch_folder(spark) as root:
        restore_trip_files(read_trip_lines(spark, data_dir), root)
        yield root


@contextmanager
def restored_month(spark: SparkSession, data_dir: str, month: Month) -> Iterator[str]:
    """Restore a month's raw file and the zone file to a temporary directory and yield its path.

    A month without archived lines is restored as an empty file.
    """
    lines_df = read_trip_lines(spark, data_dir).filter(
        col("source_file") == month.file_key
    )
    with scratch_folder(spark) as root:
        run_concurrently(
            spark,
            lambda: restore_trip_files(lines_df, root),
            lambda: restore_zone_file(
                read_zone_lines(spark, data_dir), f"{root}/{ZONE_FILE_KEY}"
            ),
        )
        storage.make_directory(spark, f"{root}/{month.file_key}")
        yield root
