"""Top-N queries and global rankings that avoid a single-partition sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    lit,
    spark_partition_id,
)

from tripmart.runtime.literals import create_literal_df
from tripmart.runtime.scratch import materialize
from tripmart.schemas import BIGINT, INT, schema

# Number of zones in the top-N lists of the report and dashboard.
TOP_ZONES = 10

_OFFSETS_SCHEMA = schema(range=INT, rows_before=BIGINT, total_before=BIGINT)


def ranking_order(measure: str, name_col: str) -> list[Column]:
    """Return the top-N sort order: ``measure`` descending, then name ascending, nulls last."""
    return [desc_nulls_last(measure), asc_nulls_last(name_col)]


def top_n(
    totals: DataFrame, measure: str, name_col: str, n: int = TOP_ZONES
) -> DataFrame:
    """Return the top ``n`` rows by ``measure``, in descending order."""
    return totals.orderBy(*ranking_order(measure, name_col)).limit(n)


def top_n_per_group(
    totals: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return totals.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], measure: str
) -> DataFrame:
    """Add each row's global ``position``, ``running_total`` and ``grand_total``.

    ``order_by`` must have no ties, and ``measure`` must be a non-null integer column. Rows are
    range-partitioned evenly across the shuffle partitions and ranked within each one. Only one
    summary row per partition is collected to compute the offsets on the driver.
    """
    # Range boundaries are sampled, so materialize to give both reads the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id()),
        "ranges",
    )
    partition_stats = (
        partitioned_df.groupBy("range").agg(count("*"), F.sum(measure)).collect()
    )
    offsets, row_offset, total_offset = [], 0, 0
    for partition_id, row_count, partition_total in sorted(partition_stats):
        offsets.append((partition_id, row_offset, total_offset))
        row_offset = row_offset + row_count
        total_offset = total_offset + partition_total
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.join(
        create_literal_df(df.sparkSession, offsets, _OFFSETS_SCHEMA), "range"
    ).select(
        *df.columns,
        (col("rows_before") + F.row_number().over(running_window)).alias("position"),
        (col("total_before") + F.sum(measure).over(running_window)).alias(
            "running_total"
        ),
        lit(total_offset).alias("grand_total"),
    )
