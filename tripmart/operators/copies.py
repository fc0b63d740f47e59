"""Skew-safe expansion of rows with a count into individual rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

COPIES_PER_CHUNK = 10_000


def expand_copies(counts_df: DataFrame, piece: int = COPIES_PER_CHUNK) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy`` index.

    Rows with up to ``piece`` copies are exploded without a shuffle. To avoid skew, the few with more
    are split into ranges and then subranges, which are repartitioned before being exploded.
    """
    num_partitions = counts_df.sparkSession.sparkContext.defaultParallelism
    columns = [name for name in counts_df.columns if name != "copies"]
    ranges = counts_df.select(
        *columns, expr("1L AS copy"), col("copies").alias("last_copy")
    )

    def split_ranges(df: DataFrame, chunk_size: int) -> DataFrame:
        chunks = df.withColumn(
            "copy", expr(f"explode(sequence(copy, last_copy, {chunk_size}L))")
        )
        return chunks.withColumn(
            "last_copy", expr(f"least(last_copy, copy + {chunk_size - 1})")
        )

    large_ranges = ranges.filter(col("last_copy") > piece)
    for chunk_size in (piece * piece, piece):
        large_ranges = split_ranges(large_ranges, chunk_size).repartition(
            num_partitions, *columns, "copy"
        )
    small_ranges = ranges.filter(col("last_copy").between(1, piece))
    return split_ranges(small_ranges.unionByName(large_ranges), 1).drop("last_copy")
