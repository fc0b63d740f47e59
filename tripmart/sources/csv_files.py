"""Read raw CSV files as lines, tracking each file's header.

A "file" is either a single object or a directory of part files ordered by name. Its header is the
first non-blank line and may be repeated later, for example at the top of every part file.
"""

from collections.abc import Collection, Mapping
from contextlib import closing
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, replace, substring_index, url_decode, when

from tripmart.runtime import storage
from tripmart.runtime.literals import create_literal_df
from tripmart.runtime.session import map_concurrently
from tripmart.schemas import STRING, schema

LINES = schema(source_file=STRING, line_text=STRING)
# By default Spark also splits lines on a bare carriage return, such as one in a quoted field.
LINE_END = "\n"

_BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class CsvFiles:
    """The lines (``source_file``, ``line_text``) and per-file headers of a set of CSV files.

    A file containing only blank lines has no header.
    """

    lines: DataFrame
    headers: Mapping[str, str]


def find_files(spark: SparkSession, path: str) -> dict[str, str]:
    """Resolve a CSV file, directory or glob pattern to a mapping of file key to path.

    A file's key is its parent directory name and file name, e.g. ``raw/2025-02.csv``.
    """
    matches, paths = storage.glob_paths(spark, path), []
    if not matches:
        raise FileNotFoundError(path)
    for match in matches:
        paths += [match] if match.endswith(".csv") else list_parts(spark, match)
    paths_by_key = {"/".join(file.split("/")[-2:]): file for file in paths}
    if len(paths_by_key) < len(paths):
        raise ValueError(f"several files at {path} have the same key")
    return paths_by_key


def list_parts(spark: SparkSession, path: str) -> list[str]:
    """List a directory's entries in order, or return ``[path]`` for a single object."""
    if not storage.is_directory(spark, path):
        return [path]
    return [f"{path}/{name}" for name in storage.list_names(spark, path)]


def read_header(spark: SparkSession, path: str) -> str | None:
    """Return a file's first non-blank line without reading further or running a Spark job."""
    for part_path in list_parts(spark, path):
        with closing(storage.iter_lines(spark, part_path)) as lines:
            for index, line in enumerate(lines):
                text = line.removeprefix(
                    "" if index else _BYTE_ORDER_MARK
                ).removesuffix("\r")
                if text.strip(" "):
                    return text
    return None


def read_headers(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, str]:
    headers = map_concurrently(
        spark, lambda path: read_header(spark, path), paths.values()
    )
    return {
        key: header
        for key, header in zip(paths, headers, strict=True)
        if header is not None
    }


def line_text() -> Column:
    """Strip the trailing carriage return from a CRLF line that was split on ``LINE_END``."""
    return expr(
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
    )


def _source_file_key(keys: Collection[str]) -> Column:
    """Derive a line's file key from its file path, falling back to the parent directory path."""
    if len(keys) == 1:
        return lit(*keys)
    suffix = substring_index("_metadata.file_path", "/", -3)
    decoded_suffix = url_decode(replace(suffix, lit("+"), lit("%2B")))
    suffix = when(suffix.contains("%"), decoded_suffix).otherwise(suffix)
    object_key = substring_index(suffix, "/", -2)
    return when(object_key.isin(*keys), object_key).otherwise(
        substring_index(suffix, "/", 2)
    )


def open_files(spark: SparkSession, path: str) -> CsvFiles:
    """Read the CSV files at ``path`` in a single scan. Large files are split across tasks."""
    paths = find_files(spark, path)
    if not paths:
        return CsvFiles(create_literal_df(spark, [], LINES), {})
    raw_df = spark.read.text(list(paths.values()), lineSep=LINE_END)
    lines_df = raw_df.select(_source_file_key(paths).alias("source_file"), line_text())
    return CsvFiles(lines_df, read_headers(spark, paths))
