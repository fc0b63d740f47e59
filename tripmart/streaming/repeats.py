"""Streaming deduplication and refund matching, with no limit on how late records can arrive.

Duplicates and refunds share the original trip's pickup time, so lookups only read the day
partitions that appear in the current batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, greatest, when
from pyspark.sql.types import StructType

from tripmart.operators.copies import expand_copies
from tripmart.runtime.scratch import materialize, scratch_folder
from tripmart.schemas import (
    BIGINT,
    CORE_COLUMNS,
    CORE_FIELDS,
    DOUBLE,
    RIDE_KEY,
    STRING,
    schema,
)
from tripmart.sinks.stream_tables import AppendTable, collect_pickup_days
from tripmart.streaming.job import StreamJob
from tripmart.streaming.replay import replay_trips

_RIDE_FIELDS = StructType([CORE_FIELDS[name] for name in RIDE_KEY])
PAYMENTS = schema(_RIDE_FIELDS, total_amount=DOUBLE, source_file=STRING)
REFUND_PAIRS = schema(
    _RIDE_FIELDS, amount=DOUBLE, charge_file=STRING, refund_file=STRING
)


def dedup_job(trips: DataFrame, path: str) -> StreamJob:
    """Build a job that appends the trips' core columns, deduplicated within and across batches."""
    table = AppendTable(trips.sparkSession, f"{path}/records", CORE_FIELDS)

    def append_new_records(batch_df: DataFrame, batch_id: int) -> None:
        existing = table.read_days(collect_pickup_days(batch_df)).filter(
            col("batch") < batch_id
        )
        incoming = batch_df.distinct()
        join_conditions = [
            incoming[name].eqNullSafe(existing[name]) for name in CORE_COLUMNS
        ]
        table.append(incoming.join(existing, join_conditions, "anti"), batch_id)

    return StreamJob(path, trips.select(*CORE_COLUMNS), append_new_records, table.read)


def _match_batch_refunds(
    charge_df: DataFrame, refund_df: DataFrame, batch_id: int
) -> DataFrame:
    """Return the charge/refund pairs completed by this batch, with their count in ``copies``."""
    charges = charge_df.filter("total_amount > 0").selectExpr(
        *RIDE_KEY,
        "total_amount AS amount",
        "source_file AS charge_file",
        "copies AS charges",
        "batch",
    )
    refunds = refund_df.filter("total_amount < 0").selectExpr(
        *RIDE_KEY,
        "-total_amount AS amount",
        "source_file AS refund_file",
        "copies AS refunds",
        "batch",
    )
    pairs = charges.alias("charge").join(refunds.alias("refund"), [*RIDE_KEY, "amount"])
    new_pairs = pairs.filter(greatest("charge.batch", "refund.batch") == batch_id)
    return new_pairs.selectExpr(*REFUND_PAIRS.names, "charges * refunds AS copies")


def refund_pairs_job(trips: DataFrame, path: str) -> StreamJob:
    """Build a job that appends a charge/refund pair as soon as both records have arrived.

    Either may arrive first, so both are persisted, in separate tables that can be read
    independently. Identical payments are aggregated into counts before being stored or joined;
    only the result is expanded back into individual rows.
    """
    spark = trips.sparkSession
    payments_table = AppendTable(spark, path, schema(PAYMENTS, copies=BIGINT))
    # Backward compatibility: earlier versions of the job stored charges and refunds in one table.
    legacy_table = AppendTable(spark, f"{path}/payments", payments_table.schema)
    pairs_table = AppendTable(spark, f"{path}/refund_pairs", REFUND_PAIRS)

    def read_payments(kind: str, days: list[str]) -> DataFrame:
        return (
            payments_table.of_kind(kind)
            .read_days(days)
            .union(legacy_table.read_days(days))
        )

    def append_pairs(batch_df: DataFrame, batch_id: int) -> None:
        payment_counts = batch_df.groupBy(*PAYMENTS.names).agg(
            count("*").alias("copies")
        )
        kind = when(col("total_amount") > 0, "charge").otherwise("refund")
        days = payments_table.append_by_kind(payment_counts, kind, batch_id)
        refunds = read_payments("refund", days)
        is_new = col("batch") == batch_id
        # Charges from earlier batches only need to be matched against new refunds.
        refund_days = collect_pickup_days(refunds.filter(is_new))
        charges = read_payments("charge", days).filter(
            is_new | col("day").isin(refund_days)
        )
        new_pairs = _match_batch_refunds(charges, refunds, batch_id)
        with scratch_folder(spark) as folder:
            pairs_table.append(
                expand_copies(materialize(new_pairs, "pairs", folder)), batch_id
            )

    payments = trips.dropna(subset=RIDE_KEY).filter("total_amount <> 0")
    return StreamJob(
        path, payments.select(*PAYMENTS.names), append_pairs, pairs_table.read
    )


def stream_trip_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all trips as a stream and return the deduplicated records."""
    return replay_trips(spark, data_dir, CORE_COLUMNS, dedup_job)


def stream_refund_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all trips as a stream and return the matched charge/refund pairs."""
    return replay_trips(spark, data_dir, PAYMENTS.names, refund_pairs_job)
