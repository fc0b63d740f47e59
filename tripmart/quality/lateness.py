"""Metrics on late-arriving trips, used to decide when a monthly report is final."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, lit, make_date

from tripmart.functions.calendar import months_late
from tripmart.operators.tally import aggregate_trips, total_revenue
from tripmart.schemas import MONTH, PICKUP
from tripmart.sources.tables import read_trips


def compute_arrival_curve(trips: DataFrame) -> DataFrame:
    """Aggregate trips and revenue by pickup month and source file delay (``months_late``).

    ``arrived_share`` is the cumulative share of the month's trips received up to and including
    that file. A negative delay means a clock ran ahead. Files with no month in their key sort last.
    """
    measures = ("trip_count", "revenue_cents")
    file_totals = aggregate_trips(
        trips.dropna(subset=PICKUP), [*MONTH, "source_file"], *measures
    )
    delay = months_late(make_date(*MONTH, lit(1)))
    delay_totals = aggregate_trips(
        file_totals.withColumn("months_late", delay), [*MONTH, "months_late"], *measures
    )
    month_window = Window.partitionBy(*MONTH)
    trip_sum = F.sum("trip_count")
    cumulative_share = trip_sum.over(
        month_window.orderBy(asc_nulls_last("months_late"))
    ) / trip_sum.over(month_window)
    return delay_totals.select(
        *MONTH,
        "months_late",
        "trip_count",
        total_revenue(),
        cumulative_share.alias("arrived_share")
    )


def delivery_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's completeness after its own file and after each subsequent file."""
    return compute_arrival_curve(read_trips(spark, data_dir))
