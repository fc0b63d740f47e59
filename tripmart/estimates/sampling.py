"""Deterministic trip sampling and a sample-based preview of the daily report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, explode, isnull, lit, xxhash64, zeroifnull

from tripmart.functions.amounts import from_hundredths
from tripmart.functions.calendar import all_dates
from tripmart.operators.copies import expand_copies
from tripmart.operators.tally import aggregate_trips
from tripmart.periods import REPORT_MONTH, DateRange, Month
from tripmart.runtime.scratch import scratch_path
from tripmart.sources.tables import read_trips

SAMPLE_ONE_IN = 10


def deterministic_sample(
    df: DataFrame, one_in: int = SAMPLE_ONE_IN, seed: int = 0
) -> DataFrame:
    """Sample each row with probability 1 / ``one_in``, regardless of file layout or partitioning.

    Selection is based on a hash of the row's values and its index among identical rows, so
    duplicates are sampled independently.
    """
    indexed = expand_copies(df.groupBy(*df.columns).agg(count("*").alias("copies")))
    row_hash = xxhash64(lit(seed), "copy", *df.columns, *map(isnull, df.columns))
    return indexed.filter(row_hash <= 2**64 // one_in - 2**63 - 1).drop("copy")


def store_sample(
    trips: DataFrame, path: str, one_in: int = SAMPLE_ONE_IN, seed: int = 0
) -> DataFrame:
    """Write the sampled rows, unchanged, as a new table, and read them back."""
    deterministic_sample(trips, one_in, seed).write.parquet(path)
    return trips.sparkSession.read.schema(trips.schema).parquet(path)


def estimate_daily_totals(
    sample: DataFrame, date_range: DateRange, one_in: int = SAMPLE_ONE_IN
) -> DataFrame:
    """Estimate trip count and revenue for every date in ``date_range`` by scaling up a sample."""
    dates = sample.sparkSession.range(1).select(
        explode(all_dates(date_range)).alias("trip_date")
    )
    sample_totals = aggregate_trips(
        sample, ["trip_date"], "trip_count", "revenue_cents"
    )
    return dates.join(sample_totals, "trip_date", "left").select(
        "trip_date",
        (zeroifnull("trip_count") * one_in).alias("estimated_trips"),
        from_hundredths(zeroifnull("revenue_cents") * one_in).alias(
            "estimated_revenue"
        ),
    )


def sampled_report_preview(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH, seed: int = 0
) -> DataFrame:
    """Estimate a month's daily trip counts and revenue from a stored one-in-ten sample."""
    trips = read_trips(spark, data_dir, month.days)
    sample = store_sample(trips, scratch_path(spark, "sample"), seed=seed)
    return estimate_daily_totals(sample, month.days)
