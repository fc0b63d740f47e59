"""Parse the zone CSV into a typed lookup. Columns are mapped by position, not by header name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    col,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from tripmart.functions.csv_text import (
    field_text,
    is_blank,
    split_fields,
    parse_typed_value,
)
from tripmart.operators.enrich import ZONE_ATTRIBUTES
from tripmart.schemas import ZONES
from tripmart.sources.csv_files import LINE_END, line_text

# Strings that mark an unknown value in the zone file.
PLACEHOLDERS = ("NA", "N/A")


def parse_zone_lines(lines_df: DataFrame, null_values: Sequence[str] = ()) -> DataFrame:
    """Parse zone file lines (``line_text``, ordered by ``line_id``) into one row per location.

    A zone record has valid quoting and four fields, the first an integer; other lines, such as
    trailers, are skipped. Locations are deduplicated by keeping the last record. Empty strings and
    ``null_values`` become null; all other strings are preserved as is.
    """
    non_blank_df = lines_df.filter(~is_blank("line_text"))
    header = non_blank_df.agg(min_by("line_text", "line_id")).scalar()
    raw_cols = {
        name: field_text("fields", position)
        for position, name in enumerate(ZONES.names)
    }
    records_df = (
        non_blank_df.filter(col("line_text") != header)
        .withColumn("fields", split_fields("line_text"))
        .filter(array_size("fields") == len(ZONES))
        .withColumns(raw_cols)
        .withColumn(
            "locationid", parse_typed_value("locationid", ZONES["locationid"].dataType)
        )
        .filter(col("locationid").isNotNull())
    )

    def get_latest_value(name: str) -> Column:
        value = when(~col(name).isin(*null_values), col(name))
        return max_by(value, "line_id").alias(name)

    return records_df.groupBy("locationid").agg(
        *[get_latest_value(name) for name in ZONE_ATTRIBUTES]
    )


def read_zone_csv(
    spark: SparkSession, path: str, null_values: Sequence[str] = ()
) -> DataFrame:
    """Read a zone CSV file and parse it with ``parse_zone_lines``."""
    line_id = struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id(),
    )
    lines_df = spark.read.text(path, lineSep=LINE_END).select(
        line_id.alias("line_id"), line_text()
    )
    return parse_zone_lines(lines_df, null_values)
