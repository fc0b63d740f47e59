"""Split a time series into daily buckets that can be windowed independently."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from tripmart.functions.calendar import slot_start
from tripmart.periods import DAY_SECONDS


def assign_overlapping_days(
    df: DataFrame, seconds_before: int = 0, seconds_after: int = 0
) -> DataFrame:
    """Assign rows to daily buckets, keyed by ``midnight``, based on their wall-clock ``second``.

    Each bucket also gets copies of the rows within ``seconds_before`` and ``seconds_after`` of the
    day, so that window frames can span midnight. ``is_own_day`` is false for these copies.
    """
    second = col("second")
    first_day_start = slot_start(second - seconds_after, DAY_SECONDS)
    last_day_start = slot_start(second + seconds_before, DAY_SECONDS)
    bucketed_df = df.withColumn(
        "midnight", explode(sequence(first_day_start, last_day_start, lit(DAY_SECONDS)))
    )
    return bucketed_df.withColumn(
        "is_own_day", slot_start(second, DAY_SECONDS) == col("midnight")
    )
