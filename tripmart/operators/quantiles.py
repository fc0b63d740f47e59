"""Exact quantiles of integer columns, for groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

MEDIAN = Fraction(1, 2)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    sums: Mapping[str, Column] | None = None,
    copies: str | None = None,
) -> DataFrame:
    """Compute ``row_count``, the named ``quantiles`` of ``value_col`` and any ``sums`` per group.

    Uses the nearest-rank method without interpolation: quantile q of n rows is the value at
    position ceil(q * n) in ascending order. ``value_col`` must not contain nulls. For
    pre-aggregated input, ``copies`` names the column holding each row's frequency.

    Rows are aggregated into a histogram before sorting, so the sort size of a group depends on its
    number of distinct values (such as seconds or cents) rather than its number of trips.
    """
    sums = sums or {}
    frequency = F.sum(copies) if copies else count("*")
    histogram = df.groupBy(*keys, value_col).agg(
        frequency.alias("rows"),
        *[F.sum(column).alias(name) for name, column in sums.items()],
    )
    value_window = Window.partitionBy(*keys).orderBy(value_col)
    running_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative = histogram.withColumns(
        {
            "rows_so_far": F.sum("rows").over(running_window),
            "group_rows": F.sum("rows").over(group_window),
        }
    )

    def build_quantile_expr(quantile: Fraction) -> Column:
        condition = (
            f"rows_so_far * {quantile.denominator} >= group_rows * {quantile.numerator}"
        )
        return expr(f"min(`{value_col}`) FILTER (WHERE {condition})")

    return cumulative.groupBy(*keys).agg(
        F.sum("rows").alias("row_count"),
        *[
            build_quantile_expr(quantile).alias(name)
            for name, quantile in quantiles.items()
        ],
        *[F.sum(name).alias(name) for name in sums],
    )
