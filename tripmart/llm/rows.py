"""Helpers for building row keys and joining operator results back to their input rows.

Ids may be null or duplicated, so operators identify a row by its ``key``: the id plus a content
hash. Keys are never null, are deterministic across task retries, and sort by id with nulls last.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2, struct, substring, unhex, xxhash64

from tripmart.llm.batches import sanitize_text
from tripmart.operators.joins import materialize_for_join


def row_key(id_column: str, *content_columns: Column | str) -> Column:
    return struct(
        col(id_column).isNull().alias("anonymous"),
        col(id_column).alias("id"),
        xxhash64(*content_columns).alias("content_hash"),
    )


def key_type(df: DataFrame) -> str:
    """Return the schema type string of the ``key`` column, which depends on the id type."""
    return df.schema["key"].dataType.simpleString()


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select the ``key`` and sanitized ``text`` of each row."""
    return docs.select(
        row_key(id_column, text_column).alias("key"),
        sanitize_text(text_column).alias("text"),
    )


def digest(value: Column | str) -> Column:
    """Return SHA-256 truncated to 128 bits, enough to make collisions negligible in any corpus."""
    return unhex(substring(sha2(value, 256), 1, 32))


def _unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, derive_columns: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Add the columns that ``derive_columns`` builds from ``value``, which is evaluated once."""
    temp_col = _unique_column_name(df, "value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(derive_columns(col(temp_col)))
        .drop(temp_col)
    )


def join_results(
    df: DataFrame,
    key: Column,
    results: DataFrame,
    derive_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join ``results`` to ``df`` and add the columns built by ``derive_columns``.

    ``derive_columns`` receives the matching result as a struct, or null if there is none.
    ``results`` must have at most one row per ``key``. Join keys are computed before the join, so
    texts are shuffled only if they are used downstream.
    """
    join_key = _unique_column_name(df, "key")
    result_col = _unique_column_name(df, "found")
    result_structs = results.select(
        col("key").alias(join_key), struct("*").alias(result_col)
    )
    joined = df.withColumn(join_key, key).join(result_structs, join_key, "left")
    return joined.withColumns(derive_columns(col(result_col))).drop(
        join_key, result_col
    )


def exclude_keys(df: DataFrame, key: Column, keys_to_drop: DataFrame) -> DataFrame:
    """Anti join ``df`` against the ``key`` column of ``keys_to_drop``."""
    join_key = _unique_column_name(df, "key")
    keys = materialize_for_join(
        keys_to_drop.select(col("key").alias(join_key)), "unwanted_keys"
    )
    return df.withColumn(join_key, key).join(keys, join_key, "anti").drop(join_key)


def deduplicate_by_key(
    df: DataFrame, key: Column, keys_to_keep: DataFrame
) -> DataFrame:
    """Return one matching row of ``df`` for each ``key`` in ``keys_to_keep``."""
    join_key = _unique_column_name(df, "key")
    keys = materialize_for_join(
        keys_to_keep.select(col("key").alias(join_key)), "wanted_keys"
    )
    matched = df.withColumn(join_key, key).join(keys, join_key, "semi")
    return matched.dropDuplicates([join_key]).drop(join_key)
