"""Trip deduplication, refund matching and revenue reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, least, zeroifnull

from tripmart.functions.amounts import from_hundredths, to_hundredths
from tripmart.operators.enrich import with_calendar
from tripmart.operators.joins import broadcast_if_small, prefilter_by_keys
from tripmart.runtime.literals import create_literal_df
from tripmart.runtime.scratch import scratch_path
from tripmart.schemas import CORE_COLUMNS, INT, MONTH, PICKUP, RIDE_KEY, STRING, schema
from tripmart.sinks.month_tables import MonthTable, write_by_month
from tripmart.sources.tables import read_trips

_NUMBERED_FILES = schema(number=INT, source_file=STRING)


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate trips on the core columns, adding each record's ``first_file`` and ``copies``."""
    # min() on a string forces a sort-based aggregation, so use a numeric file index instead.
    file_keys = sorted(
        key for (key,) in trips.select("source_file").distinct().collect()
    )
    file_index = create_literal_df(
        trips.sparkSession, enumerate(file_keys), _NUMBERED_FILES
    )
    file_index = broadcast_if_small(
        file_index, sum(len(key.encode()) + 8 for key in file_keys)
    )
    deduplicated = (
        trips.join(file_index, "source_file")
        .groupBy(*CORE_COLUMNS)
        .agg(F.min("number").alias("number"), count("*").alias("copies"))
    )
    return deduplicated.join(file_index, "number").selectExpr(
        *CORE_COLUMNS, "source_file AS first_file", "copies"
    )


def write_deduplicated_trips(trips: DataFrame, path: str) -> MonthTable:
    """Write deduplicated trips to a small number of files, partitioned by pickup year and month."""
    return write_by_month(with_calendar(deduplicate_trips(trips), *MONTH), path)


def match_refunds(trips: DataFrame) -> DataFrame:
    """Return the matched refund count and unmatched refund total per refunded ride and amount.

    Each charge matches at most one refund. Both sides are counted, which avoids a pairwise join.
    """
    match_keys = (*RIDE_KEY, "amount")
    payments = trips.filter("total_amount <> 0").withColumn(
        "amount", F.abs("total_amount")
    )
    refunds = payments.filter("total_amount < 0")
    candidates = prefilter_by_keys(payments, refunds, match_keys, refunds.count())
    payment_counts = candidates.groupBy(*match_keys).agg(
        expr("count_if(total_amount < 0) AS refunds"),
        expr("count_if(total_amount > 0) AS charges"),
    )
    excess_amount = from_hundredths(to_hundredths("amount") * expr("refunds - matched"))
    return (
        payment_counts.filter("refunds > 0")
        .withColumn("matched", least("refunds", "charges"))
        .withColumn("excess_amount", excess_amount)
    )


def reconcile_revenue(trips: DataFrame) -> DataFrame:
    """Reconcile reported revenue to net revenue per pickup month.

    Reports sum every delivered row. Subtracting the ``repeated_revenue`` of duplicates counts each
    record once and gives ``net_revenue``, which equals ``charges`` minus ``refunds``.
    """
    deduplicated = (
        trips.dropna(subset=PICKUP)
        .groupBy(*CORE_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    trip_amounts = with_calendar(deduplicated, *MONTH).withColumn(
        "cents", to_hundredths("total_amount")
    )
    amount_exprs = {
        "reported_revenue": "cents * copies",
        "repeated_revenue": "cents * (copies - 1)",
        "charges": "greatest(cents, 0)",
        "refunds": "greatest(-cents, 0)",
        "net_revenue": "cents",
    }
    sums = [
        from_hundredths(zeroifnull(F.sum(expr(cents_expr)))).alias(name)
        for name, cents_expr in amount_exprs.items()
    ]
    return trip_amounts.groupBy(*MONTH).agg(
        expr("sum(copies - 1) AS repeated_rows"), *sums
    )


def trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate all trips, write them and read back the resulting table."""
    table = write_deduplicated_trips(
        read_trips(spark, data_dir), scratch_path(spark, "records")
    )
    return table.read().drop(*MONTH)


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match all refunds to charges to identify duplicate and unmatched refunds."""
    return match_refunds(read_trips(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impact of duplicates and refunds on each month's revenue."""
    return reconcile_revenue(read_trips(spark, data_dir))
