"""Parse raw trip CSV files into typed records, assigning a status to every line.

Column order, case and count vary between files. Each header is parsed into a layout and joined to
its file's lines, so a single query plan handles any number of files and layouts.
"""

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnull,
    lit,
    startswith,
    struct,
    to_csv,
    when,
)

from tripmart.functions.calendar import matches_file_month
from tripmart.functions.csv_text import (
    try_cast_value,
    is_blank,
    all_match_type_formats,
    split_fields,
)
from tripmart.operators.joins import broadcast_if_small
from tripmart.periods import Month
from tripmart.runtime.literals import create_literal_df
from tripmart.schemas import CORE_COLUMNS, CORE_FIELDS, INT, PICKUP, STRING, schema
from tripmart.sources.csv_files import CsvFiles, open_files

# Line statuses. The last four are records; the last three are well-formed.
BLANK = "blank"
HEADER = "header"
MALFORMED = "malformed"
NO_PICKUP = "no_pickup"
OTHER_MONTH = "other_month"
ACCEPTED = "accepted"
WELL_FORMED = (NO_PICKUP, OTHER_MONTH, ACCEPTED)
RECORD_STATUSES = (MALFORMED, *WELL_FORMED)

_POSITIONS = {f"{name}_at": INT for name in CORE_COLUMNS}
_LAYOUT = schema(
    source_file=STRING, file_month=STRING, header=STRING, width=INT, **_POSITIONS
)
_LAYOUT_BYTES = 8 * len(_LAYOUT)


def column_names(header: str) -> list[str]:
    """Parse a header into column names without normalizing them."""
    return next(csv.reader([header]))


def _parse_layout(key: str, header: str) -> tuple:
    """Return a file's key, month, header, column count and the first index of each core column."""
    month = Month.of_file(key)
    names = [name.lower() for name in column_names(header)]
    positions = [names.index(name) if name in names else None for name in CORE_COLUMNS]
    return (key, month and str(month), header, len(names), *positions)


def _lines_with_layout(files: CsvFiles) -> DataFrame:
    """Add layout columns to each line, using literals for a single file and a join otherwise."""
    layouts = [_parse_layout(key, header) for key, header in files.headers.items()]
    if len(layouts) == 1:
        field_values = zip(_LAYOUT.fields[1:], layouts[0][1:], strict=True)
        literals = {
            field.name: lit(value).cast(field.dataType) for field, value in field_values
        }
        return files.lines.withColumns(literals)
    size_bytes = sum(len(str(layout).encode()) + _LAYOUT_BYTES for layout in layouts)
    layouts_df = create_literal_df(files.lines.sparkSession, layouts, _LAYOUT)
    return files.lines.join(
        broadcast_if_small(layouts_df, size_bytes), "source_file", "left"
    )


def _pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap columns in a generator to block predicate pushdown.

    Spark pushes filters through projections by inlining the projected expressions, which would
    split and validate each line repeatedly. Filters on a generator's output are not pushed down.
    """
    return inline(array(struct(*columns)))


def _split_lines(files: CsvFiles) -> DataFrame:
    """Add layout columns, ``fields`` and a ``status`` that is null for records matching the layout."""
    lines_df = _lines_with_layout(files)
    status = (
        when(is_blank("line_text"), BLANK)
        .when(expr("line_text = header"), HEADER)
        .when(expr("fields IS NULL OR array_size(fields) <> width"), MALFORMED)
    )
    return lines_df.withColumn("fields", split_fields("line_text")).withColumn(
        "status", status
    )


def extract_record_fields(files: CsvFiles) -> DataFrame:
    """Return the raw ``fields`` of records with valid quoting and their header's column count."""
    lines_df = _split_lines(files).select(
        "source_file", _pushdown_barrier("fields", "status")
    )
    return lines_df.filter(col("status").isNull()).drop("status")


def _file_month_status(in_file_month: Column) -> Column:
    """Classify a well-formed record by whether it has a pickup time in its source file's month."""
    return (
        when(isnull(PICKUP), NO_PICKUP)
        .when(in_file_month, ACCEPTED)
        .otherwise(OTHER_MONTH)
    )


def classify_lines(files: CsvFiles) -> DataFrame:
    """Return every line with its ``source_file``, ``line_text``, ``status`` and typed core columns.

    The core columns are valid only when the status is in ``WELL_FORMED``.
    """
    raw_cols = {
        f"{name}_text": expr(f"coalesce(get(fields, {name}_at), '')")
        for name in CORE_COLUMNS
    }
    data_types = {f"{field.name}_text": field.dataType for field in CORE_FIELDS}
    typed_cols = {
        field.name: try_cast_value(f"{field.name}_text", field.dataType)
        for field in CORE_FIELDS
    }
    typed_df = _split_lines(files).withColumns(raw_cols).withColumns(typed_cols)
    casts_valid = expr(
        " AND ".join(
            f"({name} IS NOT NULL OR {name}_text = '')" for name in CORE_COLUMNS
        )
    )
    month_status = _file_month_status(startswith(f"{PICKUP}_text", "file_month"))
    record_status = when(
        casts_valid & all_match_type_formats(data_types), month_status
    ).otherwise(MALFORMED)
    status = coalesce("status", record_status).alias("status")
    return typed_df.select(
        "source_file", "line_text", _pushdown_barrier(status, *CORE_COLUMNS)
    )


def parse_records(files: CsvFiles) -> DataFrame:
    """Return the classified lines, excluding blank lines and headers."""
    return classify_lines(files).filter(col("status").isin(*RECORD_STATUSES))


def trips_as_records(trips_df: DataFrame) -> DataFrame:
    """Convert typed trips to the output schema of ``parse_records``."""
    csv_line = to_csv(
        struct(*CORE_COLUMNS), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}
    )
    status = _file_month_status(matches_file_month()).alias("status")
    return trips_df.select(
        "source_file", csv_line.alias("line_text"), status, *CORE_COLUMNS
    )


def read_trip_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed records from a CSV file or directory, regardless of pickup month."""
    lines_df = classify_lines(open_files(spark, path))
    return lines_df.filter(col("status").isin(*WELL_FORMED)).select(
        "source_file", *CORE_COLUMNS
    )
