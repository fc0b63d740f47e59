"""Test that sketch and sample estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from math import sqrt

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, collect_rows, sql
from tripmart.estimates.sampling import sampled_report_preview
from tripmart.estimates.sketches import approx_distinct_routes, approx_fare_quantiles
from tripmart.periods import REPORT_MONTH


def test_fare_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    exact_sql = """SELECT year(tpep_pickup_datetime), month(tpep_pickup_datetime), payment_type,
                      list(fare_amount ORDER BY fare_amount)
               FROM trips WHERE tpep_pickup_datetime IS NOT NULL AND fare_amount IS NOT NULL
               GROUP BY ALL"""
    fares_by_group = {row[:3]: row[3] for row in collect_rows(sql(data_dir, exact_sql))}
    rows = collect_rows(approx_fare_quantiles(spark, data_dir))
    assert len(rows) == len({row[:4] for row in rows}) == 3 * len(fares_by_group)
    for *group_key, percentile, count, fare in rows:
        fares = fares_by_group[tuple(group_key)]
        min_rank = bisect_left(fares, fare) + 1
        max_rank = bisect_right(fares, fare)
        tolerance = 0.001 * count + 1
        assert count == len(fares) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_distinct_routes_are_within_five_percent(spark, data_dir):
    exact_sql = """SELECT strftime(tpep_pickup_datetime, '%Y-%m-%d')[:length], count(*),
                      count(DISTINCT (pulocationid, dolocationid))
               FROM trips, unnest([4, 7, 10]) AS periods(length)
               WHERE tpep_pickup_datetime IS NOT NULL AND pulocationid + dolocationid IS NOT NULL
               GROUP BY ALL"""
    exact_by_period = {
        period: counts for period, *counts in collect_rows(sql(data_dir, exact_sql))
    }
    rows = collect_rows(approx_distinct_routes(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(exact_by_period)
    for period, trip_count, approx_routes in rows:
        exact_count, exact_routes = exact_by_period[period]
        assert trip_count == exact_count
        assert abs(approx_routes - exact_routes) <= max(0.05 * exact_routes, 2)


def test_preview_is_within_sampling_error(spark, data_dir):
    exact_sql = """SELECT tpep_pickup_datetime::DATE, count(*), coalesce(sum(total_amount), 0),
                      coalesce(sum(total_amount * total_amount), 0)
               FROM trips GROUP BY ALL"""
    exact_by_day = {
        day: stats for day, *stats in collect_rows(sql(data_dir, exact_sql))
    }
    rows = collect_rows(sampled_report_preview(spark, data_dir))
    assert sorted(row[0] for row in rows) == REPORT_MONTH.days.dates
    for day, approx_count, approx_revenue in rows:
        exact_count, exact_revenue, sum_of_squares = exact_by_day.get(day, (0, 0, 0))
        assert approx_count % 10 == 0
        assert abs(approx_count - exact_count) <= 20 * sqrt(exact_count)
        assert abs(approx_revenue - exact_revenue) <= 20 * sqrt(sum_of_squares)


def test_preview_is_determined_by_seed(spark, small_dir):
    baseline, same_seed, different_seed = (
        collect_rows(sampled_report_preview(spark, small_dir, seed=seed))
        for seed in (1, 1, 2)
    )
    assert_same_rows(baseline, same_seed)
    assert sorted(baseline) != sorted(different_seed)


def test_sample_is_independent_of_file_names_and_layout(spark, small_dir, tmp_path):
    trips = pq.read_table(f"{small_dir}/trips.parquet")
    (tmp_path / "trips.parquet").mkdir()
    for index, name in enumerate("cab"):
        pq.write_table(
            trips[::-1][index::3], tmp_path / f"trips.parquet/{name}.parquet"
        )
    assert_same_rows(
        *(sampled_report_preview(spark, path) for path in (small_dir, str(tmp_path)))
    )


@pytest.mark.parametrize("query", [approx_fare_quantiles, approx_distinct_routes])
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_preview_of_empty_input_is_zero_for_every_day(spark, empty_dir):
    expected = [(day, 0, 0.0) for day in REPORT_MONTH.days.dates]
    assert_same_rows(sampled_report_preview(spark, empty_dir), expected)
