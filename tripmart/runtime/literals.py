"""Helpers for building small literal DataFrames and arrays from job parameters."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame as a local relation, which has a known size and needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def literal_array(numbers: Iterable[float]) -> Column:
    """Build an array of doubles in one expression; ``lit`` would make a JVM call per element."""
    return expr(f"array({', '.join(f'{float(number)!r}D' for number in numbers)})")
