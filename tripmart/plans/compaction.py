"""Compact the trip table so that reports scan fewer files, clustered by pickup time.

Month partitions are rewritten from a staging copy. A marker file records that a rewrite is in
progress, so the next compaction or load can finish it first. Assumes a single writer per table.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, xxhash64

from tripmart.functions.amounts import to_hundredths
from tripmart.operators.enrich import with_calendar
from tripmart.operators.tally import aggregate_trips, total_revenue
from tripmart.runtime import storage
from tripmart.runtime.literals import create_literal_df
from tripmart.runtime.scratch import materialize, scratch_path
from tripmart.runtime.session import map_concurrently
from tripmart.schemas import (
    BIGINT,
    INT,
    MONTH,
    MONTH_FIELDS,
    PICKUP,
    STRING,
    TIME,
    TRIPS,
    schema,
)
from tripmart.sinks.month_tables import MonthTable
from tripmart.sinks.partitions import write_partitions
from tripmart.sources.tables import read_trips

MAX_FILE_ROWS = 1_000_000

_FILE_CONTENTS_SCHEMA = schema(MONTH_FIELDS, file=STRING, pickup=TIME, rows=INT)
# The non-partition columns of Spark's binaryFile source.
_BINARY_FILE_COLUMNS = ("path", "modificationTime", "length", "content")


def trip_table(spark: SparkSession, path: str) -> MonthTable:
    """Return the trip table, partitioned by pickup year and month (null without a pickup time)."""
    return MonthTable(spark, path, schema(TRIPS, MONTH_FIELDS))


def append_trips(table: MonthTable, trips: DataFrame) -> None:
    """Append trips without a shuffle, which writes one file per task and month."""
    _finish_pending_compaction(table)
    with_calendar(trips, *MONTH).write.mode("append").partitionBy(*MONTH).parquet(
        table.path
    )


def _read_file_contents(table: MonthTable, measures: dict[str, Column]) -> DataFrame:
    """Read each row's month, file, pickup and ``measures``, plus a ``rows`` = 0 entry per file."""
    contents_schema = schema(_FILE_CONTENTS_SCHEMA, **dict.fromkeys(measures, BIGINT))
    if not storage.list_names(table.spark, table.path):
        return create_literal_df(table.spark, [], contents_schema)
    records_df = table.read().select(
        *MONTH, "_metadata.file_name", PICKUP, lit(1), *measures.values()
    )
    listing = table.spark.read.format("binaryFile").load(table.path)
    if set(listing.columns) - set(_BINARY_FILE_COLUMNS) != set(MONTH):
        raise ValueError(f"{table.path} isn't partitioned by just year and month")
    files_df = listing.select(*MONTH, "_metadata.file_name", lit(None), lit(0))
    records_df = records_df.toDF(*contents_schema.names)
    files_df = files_df.toDF(*_FILE_CONTENTS_SCHEMA.names)
    return records_df.unionByName(files_df, allowMissingColumns=True)


def get_monthly_file_stats(table: MonthTable, **measures: Column) -> DataFrame:
    """Return monthly ``rows``, ``files``, ``fewest``/``most`` rows per file and time ``overlap``.

    Any ``measures``, integer expressions over the table's columns, are summed in the same pass.
    """
    contents = _read_file_contents(table, measures)
    sums = [F.sum(name).alias(name) for name in ("rows", *measures)]
    file_stats = contents.groupBy(*MONTH, "file").agg(
        *sums, F.min("pickup").alias("first"), F.max("pickup").alias("last")
    )
    file_window = Window.partitionBy(*MONTH).orderBy("first", "last")
    return (
        file_stats.withColumn("overlap", col("first") < lag("last").over(file_window))
        .groupBy(*MONTH)
        .agg(
            *sums,
            count("*").alias("files"),
            F.min("rows").alias("fewest"),
            F.max("rows").alias("most"),
            (count_if("overlap") > 0).alias("overlap"),
        )
    )


def _filter_months(rows: DataFrame, months: list[Row]) -> DataFrame:
    month_index = col("year") * 12 + col("month")
    non_null_indexes = [
        month.year * 12 + month.month for month in months if month.year is not None
    ]
    return rows.filter(
        month_index.isin(non_null_indexes)
        | (month_index.isNull() & lit(len(non_null_indexes) < len(months)))
    )


def _staging_path(table: MonthTable) -> str:
    return f"{table.path}/_compaction/rows"


def _marker_path(table: MonthTable) -> str:
    """Return the marker file path. The file holds a pending compaction's row limit, or is empty."""
    return f"{table.path}/_compaction/pending"


def _finish_pending_compaction(
    table: MonthTable, months: list[Row] | None = None
) -> None:
    """Rewrite any staged months, counting their ``rows`` unless ``months`` provides the counts."""
    spark = table.spark
    marker = storage.exists(spark, _marker_path(table)) and storage.read_text(
        spark, _marker_path(table)
    )
    if not marker:
        return
    staged_df = spark.read.schema(table.schema).parquet(_staging_path(table))
    max_rows = int(marker)

    def rewrite_month(month: Row) -> None:
        """Write one range partition per target file; the writer splits oversized partitions."""
        tiebreaker = xxhash64("_metadata.file_name", "_metadata.row_index")
        partitioned_df = (
            _filter_months(staged_df, [month])
            .withColumn("place", tiebreaker)
            .repartitionByRange(ceil(month.rows / max_rows), PICKUP, "place")
            .drop("place")
            .sortWithinPartitions(*MONTH, PICKUP)
        )
        write_partitions(partitioned_df, table.path, MONTH, max_file_rows=max_rows)

    if months is None:
        months = staged_df.groupBy(*MONTH).agg(count("*").alias("rows")).collect()
    map_concurrently(spark, rewrite_month, months)
    storage.write_text(spark, _marker_path(table), "")
    create_literal_df(spark, [], table.schema).write.mode("overwrite").parquet(
        _staging_path(table)
    )


def compact(
    table: MonthTable, max_rows: int = MAX_FILE_ROWS, layouts: DataFrame | None = None
) -> int:
    """Rewrite only the month partitions that need compaction, and return their count.

    A compacted month has no empty files and none over ``max_rows``. It has a single file if its
    rows fit, otherwise at most twice the minimum, with pickup times overlapping only at boundaries.

    To avoid a table scan, pass a ``get_monthly_file_stats`` result materialized since the last
    load as ``layouts``.
    """
    if max_rows < 1:
        raise ValueError("a file must hold a row")
    _finish_pending_compaction(table)
    if layouts is None:
        layouts = get_monthly_file_stats(table)
    max_files = f"IF(rows <= {max_rows}, 1, 2 * ceil(rows / {max_rows}))"
    needs_compaction = (
        f"fewest = 0 OR most > {max_rows} OR files > {max_files} OR overlap"
    )
    months = (
        layouts.filter(f"rows > 0 AND ({needs_compaction})")
        .select(*MONTH, "rows")
        .collect()
    )
    if months:
        writer = _filter_months(table.read(), months).write.option(
            "partitionOverwriteMode", "STATIC"
        )
        writer.mode("overwrite").partitionBy(*MONTH).parquet(_staging_path(table))
        storage.write_text(table.spark, _marker_path(table), str(max_rows))
        _finish_pending_compaction(table, months)
    return len(months)


def trip_table_compaction(
    spark: SparkSession, data_dir: str, max_rows: int = MAX_FILE_ROWS
) -> DataFrame:
    """Load trips file by file, compact them, and report monthly file counts before and after."""
    trips = read_trips(spark, data_dir)
    table = trip_table(spark, scratch_path(spark, "trips"))
    for (source_file,) in sorted(trips.select("source_file").distinct().collect()):
        append_trips(table, trips.filter(col("source_file") == source_file))
    monthly_stats = materialize(get_monthly_file_stats(table), "files")
    compact(table, max_rows, monthly_stats)
    stats_before = monthly_stats.selectExpr(*MONTH, "files files_before")
    stats_after = get_monthly_file_stats(
        table, revenue_cents=to_hundredths("total_amount")
    ).selectExpr(
        *MONTH,
        "rows trip_count",
        "revenue_cents",
        "files files_after",
        "most largest_file_rows",
    )
    combined_stats = stats_after.unionByName(stats_before, allowMissingColumns=True)
    file_measures = ("files_before", "files_after", "largest_file_rows")
    summary = aggregate_trips(
        combined_stats, MONTH, "trip_count", "revenue_cents", *file_measures
    )
    return summary.select(*MONTH, "trip_count", total_revenue(), *file_measures)
