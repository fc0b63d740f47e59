"""Exact fixed-point arithmetic on amounts and distances.

Both arrive as doubles with at most two decimal places. Floating-point sums depend on row order, so
values are summed as integer hundredths, which is exact, deterministic and cheaper than decimals.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, try_divide


def to_hundredths(col_name: str) -> Column:
    """Convert a column with two decimal places to integer cents or hundredths of a mile."""
    return expr(f"CAST(rint(`{col_name}` * 100) AS BIGINT)")


def from_hundredths(total: Column | str) -> Column:
    """Convert integer hundredths back to the nearest double."""
    return try_divide(total, lit(100))


def mean_of_hundredths(total: Column | str, count: Column | str) -> Column:
    """Return the mean of ``count`` values summing to ``total`` hundredths, or null if none."""
    return try_divide(from_hundredths(total), count)
