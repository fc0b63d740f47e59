"""Validate each delivery of a monthly file before publishing it to reports.

A truncated file looks like a low-volume month. The gate therefore quarantines a delivery that
has far fewer trips than the last published one, and retains it for inspection.
"""

from dataclasses import dataclass
from datetime import datetime
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, sha2, struct, to_json, when, zeroifnull

from tripmart.functions.amounts import to_hundredths
from tripmart.functions.calendar import matches_file_month
from tripmart.operators.enrich import with_calendar
from tripmart.operators.joins import broadcast_if_small
from tripmart.runtime.literals import create_literal_df
from tripmart.runtime.scratch import scratch_path
from tripmart.runtime.session import run_concurrently
from tripmart.schemas import (
    BIGINT,
    DOUBLE,
    MONTH,
    MONTH_FIELDS,
    STRING,
    TIME,
    TRIP_RESENDS,
    schema,
)
from tripmart.sinks.month_tables import MonthTable
from tripmart.sinks.partitions import read_if_present, write_partitions
from tripmart.sources.tables import read_resends, read_trips

MIN_PERCENT = 90
PUBLISHED, HELD = "published", "held"

_DELIVERY_SCHEMA = schema(source_file=STRING, delivered_at=TIME)
DECISIONS_SCHEMA = schema(
    _DELIVERY_SCHEMA,
    trip_count=BIGINT,
    previous_trips=BIGINT,
    status=STRING,
    visible_trips=BIGINT,
    visible_revenue=DOUBLE,
)


class ReleaseDecision(NamedTuple):
    """A delivery's release status and its month's published totals right after the decision."""

    source_file: str
    delivered_at: datetime | None
    trip_count: int
    previous_trips: int
    status: str
    visible_trips: int
    visible_revenue: float


def _delivery_sort_key(delivered_at: datetime | None) -> tuple:
    """Return a sort key that puts the initial delivery, which has no timestamp, first."""
    return () if delivered_at is None else (delivered_at,)


def _get_latest_published(decisions: list[ReleaseDecision]) -> ReleaseDecision | None:
    published = [decision for decision in decisions if decision.status == PUBLISHED]
    return max(
        published,
        key=lambda decision: _delivery_sort_key(decision.delivered_at),
        default=None,
    )


def union_deliveries(trips: DataFrame, resends: DataFrame) -> DataFrame:
    """Union initial and resent deliveries; ``delivered_at`` is null for initial deliveries."""
    return resends.unionByName(trips, allowMissingColumns=True)


def _select_delivery_rows(
    deliveries: DataFrame, decisions: list[ReleaseDecision]
) -> DataFrame:
    delivery_keys = create_literal_df(
        deliveries.sparkSession, [d[:2] for d in decisions], _DELIVERY_SCHEMA
    )
    delivery_keys = broadcast_if_small(
        delivery_keys, sum(len(str(d).encode()) for d in decisions)
    )
    candidates = deliveries.filter(
        col("source_file").isin([d.source_file for d in decisions])
    )
    join_conditions = [
        candidates[name].eqNullSafe(delivery_keys[name])
        for name in _DELIVERY_SCHEMA.names
    ]
    return candidates.join(delivery_keys, join_conditions, "semi").select(
        *TRIP_RESENDS.names
    )


@dataclass(frozen=True)
class ReleaseGate:
    """Row count check that stores ``published``, ``held`` and ``decisions`` under ``path``.

    A delivery's trip count includes only rows picked up in its file's month. It is held if the
    count is zero, or below ``min_percent`` of the count of the file's previous published delivery.
    """

    spark: SparkSession
    path: str
    min_percent: float = MIN_PERCENT

    @property
    def published(self) -> MonthTable:
        table_schema = schema(TRIP_RESENDS, MONTH_FIELDS)
        return MonthTable(
            self.spark, f"{self.path}/published", table_schema, regroup=False
        )

    def held(self) -> DataFrame:
        """Return all rows of the held deliveries, unmodified."""
        return read_if_present(self.spark, f"{self.path}/held", TRIP_RESENDS)

    def decisions(self) -> DataFrame:
        return read_if_present(self.spark, f"{self.path}/decisions", DECISIONS_SCHEMA)

    def handle(self, deliveries: DataFrame) -> None:
        """Publish or hold each new delivery, in arrival order per file.

        Counting takes one pass and collects only one row per delivery to the driver. Only a month's
        final state is written. Decisions are recorded last, so a failed run is safe to retry.
        """
        history = [ReleaseDecision(*row) for row in self.decisions().collect()]
        new_decisions = self._decide(deliveries, history)
        to_publish = [
            decision
            for decision in new_decisions
            if decision
            == _get_latest_published(
                self._of_file(history + new_decisions, decision.source_file)
            )
        ]
        to_hold = [decision for decision in new_decisions if decision.status == HELD]
        if new_decisions:
            run_concurrently(
                self.spark,
                lambda: self._publish(_select_delivery_rows(deliveries, to_publish)),
                lambda: self._set_aside(_select_delivery_rows(deliveries, to_hold)),
            )
            decisions_df = create_literal_df(
                self.spark, new_decisions, DECISIONS_SCHEMA
            ).coalesce(1)
            decisions_df.write.mode("append").parquet(f"{self.path}/decisions")

    @staticmethod
    def _of_file(
        decisions: list[ReleaseDecision], source_file: str
    ) -> list[ReleaseDecision]:
        return [
            decision for decision in decisions if decision.source_file == source_file
        ]

    def _decide(
        self, deliveries: DataFrame, history: list[ReleaseDecision]
    ) -> list[ReleaseDecision]:
        revenue_sum = zeroifnull(
            F.sum(when(col("counts"), to_hundredths("total_amount")))
        )
        flagged = deliveries.withColumn("counts", matches_file_month())
        totals = (
            flagged.groupBy(*_DELIVERY_SCHEMA.names)
            .agg(count_if("counts"), revenue_sum)
            .collect()
        )
        processed_keys = {decision[:2] for decision in history}
        new_decisions = []
        for source_file, delivered_at, trip_count, revenue_cents in sorted(
            totals, key=lambda row: _delivery_sort_key(row[1])
        ):
            if (source_file, delivered_at) in processed_keys:
                continue
            file_history = self._of_file(history + new_decisions, source_file)
            previous = _get_latest_published(
                [
                    d
                    for d in file_history
                    if _delivery_sort_key(d.delivered_at)
                    < _delivery_sort_key(delivered_at)
                ]
            )
            baseline = (
                (previous.visible_trips, previous.visible_revenue)
                if previous
                else (0, 0.0)
            )
            meets_threshold = (
                trip_count > 0
                and 100 * trip_count >= Fraction(str(self.min_percent)) * baseline[0]
            )
            outcome = (
                (PUBLISHED, trip_count, revenue_cents / 100)
                if meets_threshold
                else (HELD, *baseline)
            )
            new_decisions.append(
                ReleaseDecision(
                    source_file, delivered_at, trip_count, baseline[0], *outcome
                )
            )
        return new_decisions

    def _publish(self, df: DataFrame) -> None:
        self.published.overwrite_months_in(
            with_calendar(df.filter(matches_file_month()), *MONTH)
        )

    def _set_aside(self, df: DataFrame) -> None:
        # File keys come from the data, so use a hash as the delivery's partition value.
        delivery_hash = sha2(to_json(struct(*_DELIVERY_SCHEMA.names)), 256)
        write_partitions(
            df.withColumn("delivery", delivery_hash), f"{self.path}/held", ["delivery"]
        )


def delivery_release_gate(
    spark: SparkSession, data_dir: str, min_percent: float = MIN_PERCENT
) -> DataFrame:
    """Run all deliveries through a new release gate and return its decisions."""
    gate = ReleaseGate(spark, scratch_path(spark, "gate"), min_percent)
    gate.handle(
        union_deliveries(read_trips(spark, data_dir), read_resends(spark, data_dir))
    )
    return gate.decisions()
