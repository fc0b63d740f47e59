"""Small test cases with hand-computed expected results, mostly covering boundary conditions."""

from collections import Counter
from datetime import timedelta

from tests.support import assert_same_rows, at, make_trip, write_data_dir
from tripmart.fleet.pooling import pooling_potential
from tripmart.fleet.waiting import next_pickup_wait
from tripmart.quality.drift import monthly_distribution_drift
from tripmart.quality.lateness import delivery_lateness
from tripmart.quality.repeats import revenue_bridge
from tripmart.reports.revenue import revenue_change_causes
from tripmart.streaming.demand import stream_busy_spells


def timestamp_after(seconds, start="2025-02-03 23:58:00"):
    return at(start) + timedelta(seconds=seconds)


def test_revenue_change_decomposes_into_volume_mix_and_price(spark, tmp_path):
    # North: going from 4 to 6 trips at a mean of 15 adds 30 (volume). At January's prices of 10 and 30,
    # February's routes would earn 140 instead of 90 (mix). Actual revenue is 2 * 2 higher (price).
    january = [(1, 2, 10.0)] * 3 + [(1, 3, 30.0), (2, 1, 7.0)]
    february = [(1, 2, 12.0)] * 2 + [(1, 3, 30.0)] * 4 + [(1, 3, None), (9, 1, 5.0)]
    trips = [
        make_trip(pickup, pu, do, total_amount=amount)
        for pickup, month_trips in (
            ("2025-01-31 23:59:59", january),
            ("2025-02-01 00:00:00", february),
        )
        for pu, do, amount in month_trips
    ]
    zones = [(1, "North", "Park", "Core"), (2, "South", "Quay", "Core")]
    assert_same_rows(
        revenue_change_causes(
            spark, write_data_dir(tmp_path, trips=trips, zone_lookup=zones)
        ),
        [
            ("North", 60.0, 144.0, 30.0, 50.0, 4.0),
            ("South", 7.0, 0.0, -7.0, 0.0, 0.0),
            (None, 0.0, 5.0, 5.0, 0.0, 0.0),
        ],
    )


def test_revenue_bridge_subtracts_duplicates_before_refunds(spark, tmp_path):
    amounts = [10.1, 10.1, 20.2, -20.2, -20.2, None, None]
    trips = [make_trip(total_amount=amount) for amount in amounts]
    trips += [
        make_trip(total_amount=10.1, source_file="raw/2025-03.csv"),
        make_trip(None),
    ]
    trips += [make_trip("2025-01-05 08:00:00", total_amount=3.0)] * 3
    assert_same_rows(
        revenue_bridge(spark, write_data_dir(tmp_path, trips=trips)),
        [
            (2025, 2, 4, 10.1, 0.0, 30.3, 20.2, 10.1),
            (2025, 1, 2, 9.0, 6.0, 3.0, 0.0, 3.0),
        ],
    )


def test_lateness_counts_months_across_year_boundary(spark, tmp_path):
    trips_per_file = {
        "raw/2024-11.csv": 1,
        "raw/2024-12.csv": 6,
        "raw/2025-02.csv": 2,
        "by hand": 1,
    }
    trips = [
        make_trip("2024-12-31 23:59:59", source_file=path)
        for path in Counter(trips_per_file).elements()
    ]
    assert_same_rows(
        delivery_lateness(
            spark, write_data_dir(tmp_path, trips=[*trips, make_trip(None)])
        ),
        [
            (2024, 12, -1, 1, 12.0, 0.1),
            (2024, 12, 0, 6, 72.0, 0.7),
            (2024, 12, 2, 2, 24.0, 0.9),
            (2024, 12, None, 1, 12.0, 1.0),
        ],
    )


def test_drift_uses_ks_statistic_for_numeric_and_total_variation_for_categorical(
    spark, tmp_path
):
    # The CDF at a fare of 10 is 3/4 in December and 0 in January. The cash share rises from 1/4 to 1/2
    # and the card share falls from 3/4 to 0, with null payment types making up the other half.
    december = [make_trip("2024-12-31 08:00:00")] * 3
    december += [make_trip("2024-12-01 08:00:00", fare_amount=30.0, payment_type=2)]
    january = [
        make_trip(
            "2025-01-01 09:00:00",
            pu,
            fare_amount=20.0,
            payment_type=payment,
            trip_distance=None,
        )
        for pu, payment in [(1, 2), (None, None)]
    ]
    trips = [*december, *january, make_trip("2025-03-01 00:00:00"), make_trip(None)]
    expected_drift = {
        "fare_amount": 0.75,
        "duration": 0.0,
        "payment_type": 0.75,
        "pickup_hour": 1.0,
    }
    assert_same_rows(
        monthly_distribution_drift(spark, write_data_dir(tmp_path, trips=trips)),
        [(2025, 1, feature, 2, 4, drift) for feature, drift in expected_drift.items()]
        + [(2025, 1, "route", 2, 4, 0.5), (2025, 1, "trip_distance", 0, 4, None)],
    )


def test_trips_are_poolable_at_300_seconds_apart_but_not_301(spark, tmp_path):
    trips = [
        make_trip(timestamp_after(seconds), pu)
        for pu, seconds in [(1, 0), (1, 300), (3, 0), (3, 301)]
    ]
    result_df = pooling_potential(spark, write_data_dir(tmp_path, trips=trips))
    assert_same_rows(result_df, [(1, 2, 2, 1), (3, 2, 0, 0)])


def test_next_pickup_matches_at_3600_seconds_but_not_3601_or_0(spark, tmp_path):
    waits = {1: 3600, 2: 3601, 3: 0}
    dropoffs = [make_trip(timestamp_after(-600), None, location) for location in waits]
    pickups = [
        make_trip(timestamp_after(wait), location, None)
        for location, wait in waits.items()
    ]
    result_df = next_pickup_wait(
        spark, write_data_dir(tmp_path, trips=dropoffs + pickups)
    )
    assert_same_rows(
        result_df, [(1, 23, 1, 1, 3600.0), (2, 23, 1, 0, None), (3, 23, 1, 0, None)]
    )


def test_session_window_extends_at_600_second_gap_and_closes_at_601(spark, tmp_path):
    start, within_gap, past_gap = (
        timestamp_after(seconds, "2025-01-31 23:55:00") for seconds in (0, 600, 601)
    )
    trips = [
        make_trip(within_gap, 1),
        make_trip(start, 2),
        make_trip(start, 1),
        make_trip(past_gap, 2),
    ]
    result_df = stream_busy_spells(spark, write_data_dir(tmp_path, trips=trips))
    assert_same_rows(
        result_df,
        [(1, start, within_gap, 2), (2, start, start, 1), (2, past_gap, past_gap, 1)],
    )
