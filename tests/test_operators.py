"""Test the shared operators against plain Python references on small, skewed inputs."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from fractions import Fraction
from itertools import accumulate
from math import ceil

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc, spark_partition_id

from tests.support import (
    assert_same_rows,
    at,
    create_df,
    collect_rows,
    setting,
    make_trip,
)
from tripmart.operators.copies import expand_copies
from tripmart.operators.enrich import with_calendar
from tripmart.operators.joins import BROADCAST_LIMIT_SETTING, prefilter_by_keys
from tripmart.operators.quantiles import exact_quantiles
from tripmart.operators.ranking import with_running_total
from tripmart.operators.tally import aggregate_trips, total_revenue
from tripmart.periods import DateRange, Month
from tripmart.schemas import BIGINT, DOUBLE, TIME, schema

KEY_VALUE_SCHEMA = schema(key=BIGINT, value=BIGINT)


@given(st.dates(date(100, 1, 1), date(9000, 1, 1)), st.integers(-500, 500))
def test_month_contains_its_dates_and_round_trips_through_strings(day, offset):
    month = Month.of(day)
    assert day in month.days.dates and Month.of(month.days.end) == month.shifted(1)
    assert Month.parse(str(month)) == Month.of_file(month.file_key) == month
    assert month.shifted(offset).number == month.number + offset


def test_invalid_periods_are_rejected():
    assert Month.of_file("raw/2025-13.csv") is None
    with pytest.raises(ValueError):
        Month(2025, 0)
    with pytest.raises(ValueError):
        DateRange(date(2025, 2, 2), date(2025, 2, 1))


def test_calendar_fields_use_wall_clock_time_across_centuries(spark):
    rng = random.Random(1)
    timestamps = [
        datetime(1600, 1, 1) + timedelta(seconds=rng.randrange(2**35))
        for _ in range(500)
    ]
    timestamps += map(
        at, ["1969-12-31 23:59:59", "2025-03-09 02:30:00", "2025-11-02 01:30:00"]
    )
    pickups_df = create_df(spark, zip(timestamps), schema(tpep_pickup_datetime=TIME))
    assert_same_rows(
        with_calendar(
            pickups_df, "year", "month", "daily_date", "hour", "day_of_week_order"
        ),
        [
            (t, t.year, t.month, t.date().isoformat(), t.hour, t.isoweekday())
            for t in timestamps
        ],
    )


def test_revenue_sum_avoids_floating_point_error(spark):
    amounts = [9e12, *[0.01, 0.07, 0.29] * 1000, -9e12, None]
    trips_df = create_df(spark, [make_trip(total_amount=amount) for amount in amounts])
    assert collect_rows(
        aggregate_trips(trips_df, ["month"], "revenue_cents").select(total_revenue())
    ) == [(370.0,)]


def test_exact_quantiles_use_nearest_rank(spark):
    rng, groups = random.Random(2), defaultdict(list)
    for key, size in [(None, 10), (0, 3000), *[(size, size) for size in range(1, 25)]]:
        groups[key] = sorted(rng.randrange(-5, 20) for _ in range(size))
    quantiles = {
        "low": Fraction(1, 4),
        "median": Fraction(1, 2),
        "high": Fraction(9, 10),
    }
    df = create_df(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        KEY_VALUE_SCHEMA,
    )
    assert_same_rows(
        exact_quantiles(df, ["key"], "value", quantiles),
        [
            (
                key,
                len(values),
                *[values[ceil(q * len(values)) - 1] for q in quantiles.values()],
            )
            for key, values in groups.items()
        ],
    )


def test_running_totals_carry_across_range_partitions(spark):
    rows = sorted(
        ((key, key * 37 % 11) for key in range(500)), key=lambda row: (-row[1], row[0])
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        ranked_df = with_running_total(
            create_df(spark, rows, KEY_VALUE_SCHEMA), [desc("value"), "key"], "value"
        )
    totals = list(accumulate(value for _, value in rows))
    assert_same_rows(
        ranked_df, [(*row, n + 1, totals[n], totals[-1]) for n, row in enumerate(rows)]
    )


def test_expand_copies_distributes_skewed_key_across_partitions(spark):
    counts = {None: 3, 1: 0, 2: 1, 3: 10, 4: 11, 5: 100, 6: 12_345}
    counts_df = create_df(spark, counts.items(), schema(key=BIGINT, copies=BIGINT))
    rows = collect_rows(
        expand_copies(counts_df, piece=10).withColumn("task", spark_partition_id())
    )
    expected = [
        (key, copy + 1) for key, count in counts.items() for copy in range(count)
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    ideal_partition_size = len(rows) / min(spark.sparkContext.defaultParallelism, 8)
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values())
        < 3 * ideal_partition_size
    )


def test_prefilter_by_keys_keeps_all_matching_rows(spark):
    key_schema = schema(key=BIGINT, amount=DOUBLE)
    matched = [(1, 0.0), (1, 0.0), (None, 2.5), (3, None)]
    unmatched = [(4, 2.5)]
    df = create_df(spark, matched + unmatched, key_schema)
    keys_df = create_df(
        spark, [(1, -0.0), (None, 2.5), (None, 2.5), (3, None)], key_schema
    )
    assert_same_rows(prefilter_by_keys(df, keys_df, key_schema.names, 4), matched)
    with setting(spark, BROADCAST_LIMIT_SETTING, 0):
        assert_same_rows(
            prefilter_by_keys(df, keys_df, key_schema.names, 4), matched + unmatched
        )
