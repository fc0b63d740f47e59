"""Helpers for joins with trip-level data that broadcast the small side only after a size check."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from tripmart.runtime.scratch import materialize_with_metrics

BROADCAST_LIMIT_SETTING = "spark.tripmart.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024

_UNCOMPRESSED_SIZE = "coalesce(sum(octet_length(to_json(struct(*)))), 0) AS size"
_BYTES_PER_HASH = 32


def _fits_broadcast_limit(spark: SparkSession, size_bytes: int) -> bool:
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def broadcast_if_small(df: DataFrame, size_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint to ``df`` if its size is within the broadcast limit.

    If ``size_bytes`` is omitted, it is measured by scanning ``df``. Above the limit no hint is
    added: the join then shuffles, and adaptive query execution splits any skewed partitions.
    """
    if size_bytes is None:
        size_bytes = df.selectExpr(_UNCOMPRESSED_SIZE).first().size
    return broadcast(df) if _fits_broadcast_limit(df.sparkSession, size_bytes) else df


def materialize_for_join(
    df: DataFrame, name: str, scratch_dir: str | None = None
) -> DataFrame:
    """Materialize an expensive DataFrame, measuring it in the same pass, and broadcast it if small."""
    materialized_df, metrics = materialize_with_metrics(
        df, name, expr(_UNCOMPRESSED_SIZE), folder=scratch_dir
    )
    return broadcast_if_small(materialized_df, metrics["size"])


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, join_keys: Sequence[str], key_count: int
) -> DataFrame:
    """Reduce a later shuffle by dropping rows whose ``join_keys`` have no match in ``keys_df``.

    Matching is null-safe and never drops a matching row. False positives are possible: keys are
    compared by hash, and the filter is skipped if there are too many keys to broadcast.
    """
    if not _fits_broadcast_limit(df.sparkSession, key_count * _BYTES_PER_HASH):
        return df
    key_hashes = keys_df.select(xxhash64(*join_keys).alias("wanted_hash"))
    return df.join(
        broadcast(key_hashes), xxhash64(*join_keys) == col("wanted_hash"), "semi"
    )
