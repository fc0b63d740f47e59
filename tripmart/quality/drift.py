"""Month-over-month distribution drift, used to detect tariff changes and stale models."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tripmart.functions.calendar import duration_seconds, hour_of
from tripmart.operators.enrich import with_calendar
from tripmart.schemas import MONTH, PICKUP, ROUTE
from tripmart.sources.tables import read_trips

_VALUE_COLUMNS = ("amount", "code", "second_code")


def _features() -> list[Column]:
    """Build a name and value struct per feature: ``amount`` if numeric, codes if categorical."""
    null_value = lit(None)
    numeric_features = {
        "fare_amount": col("fare_amount"),
        "trip_distance": col("trip_distance"),
        "duration": duration_seconds(),
    }
    categorical_features = {
        "payment_type": (col("payment_type"), null_value),
        "pickup_hour": (hour_of(PICKUP), null_value),
        "route": tuple(map(col, ROUTE)),
    }
    values = {
        name: (amount, null_value, null_value)
        for name, amount in numeric_features.items()
    }
    values |= {
        name: (null_value, *codes) for name, codes in categorical_features.items()
    }
    fields = "feature: STRING, ordered: BOOLEAN, amount: DOUBLE, code: BIGINT, second_code: BIGINT"
    return [
        struct(lit(name), lit(name in numeric_features), *value).cast(
            f"STRUCT<{fields}>"
        )
        for name, value in values.items()
    ]


def compute_distribution_drift(trips: DataFrame) -> DataFrame:
    """Compute the ``drift`` (0 to 1) of six features between consecutive months with trips.

    Numeric features use the Kolmogorov-Smirnov distance, excluding nulls. Categorical features use
    the total variation distance, with null as a category. Trips are counted per value in one pass
    and only those counts are sorted, so the result is exact at any scale.
    """
    dated_trips = with_calendar(trips.dropna(subset=PICKUP), *MONTH)
    value_counts = (
        dated_trips.select(
            expr("year * 12 + month - 1 AS own"), inline(array(*_features()))
        )
        .groupBy("own", "feature", "ordered", *_VALUE_COLUMNS)
        .count()
        .withColumn("used", expr("IF(ordered AND amount IS NULL, 0, count)"))
        .withColumn("compared", expr("explode(array(own, own + 1))"))
    )
    group_keys = ("compared", "feature", "ordered")
    paired_counts = value_counts.groupBy(*group_keys, *_VALUE_COLUMNS).agg(
        expr("sum(IF(own = compared, used, 0)) AS now"),
        expr("sum(IF(own = compared, 0, used)) AS before"),
        expr("min(own) AS earliest"),
        expr("max(own) AS latest"),
    )
    ordered_window = Window.partitionBy(*group_keys).orderBy(*_VALUE_COLUMNS)
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def compute_share(count_col: str) -> Column:
        frequency = when(
            col("ordered"), F.sum(count_col).over(cumulative_window)
        ).otherwise(col(count_col))
        return try_divide(frequency, F.sum(count_col).over(full_window))

    return (
        paired_counts.withColumn(
            "gap", F.abs(compute_share("now") - compute_share("before"))
        )
        .groupBy(*group_keys)
        .agg(
            expr("min(earliest) < max(latest) AS has_both"),
            expr("sum(now) AS value_count"),
            expr("sum(before) AS previous_count"),
            expr("IF(ordered, max(gap), least(sum(gap) / 2, 1)) AS drift"),
        )
        .filter("has_both")
        .selectExpr(
            "int(floor(compared / 12)) AS year",
            "pmod(compared, 12) + 1 AS month",
            "feature",
            "value_count",
            "previous_count",
            "drift",
        )
    )


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month drift in fares, distances, durations and categorical features."""
    return compute_distribution_drift(read_trips(spark, data_dir))
