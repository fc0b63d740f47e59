"""Test that the models beat simple baselines on a holdout month, without target leakage."""

from collections import Counter, defaultdict
from datetime import timedelta
from math import isfinite
from statistics import mean, median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from tests.support import (
    assert_same_rows,
    at,
    create_df,
    collect_rows,
    sql,
    make_trip,
    write_data_dir,
)
from tripmart.models.anomalies import score_trips, trip_anomaly_scores
from tripmart.models.destinations import destination_model
from tripmart.models.forecast import (
    HISTORY_DAYS,
    forecast_next_week,
    count_hourly_pickups,
    zone_demand_forecast,
)
from tripmart.models.quotes import (
    cash_payment_model,
    fare_estimate_model,
    predict_fares,
    trip_duration_model,
)
from tripmart.models.rhythms import zone_profile_clusters
from tripmart.schemas import CORE_COLUMNS, DROPOFF, PICKUP
from tripmart.sources.tables import read_trips

TRAINING_FILTER = f"{PICKUP} >= '2025-01-01' AND {PICKUP} < '2025-03-01'"
MARCH_FILTER = f"{PICKUP} >= '2025-03-01' AND {PICKUP} < '2025-04-01'"
FEATURE_COLUMNS_SQL = f"{PICKUP}, pulocationid, dolocationid, trip_distance"
DURATION_SECONDS_SQL = f"date_diff('second', {PICKUP}, {DROPOFF})"
VALID_DISTANCE_FILTER = "trip_distance > 0 AND trip_distance <= 100"
VALID_FARE_FILTER = "fare_amount > 0 AND fare_amount <= 500"

# Regression model -> (extra columns with the target last, validity filter, max MAE / baseline MAE).
AMOUNT_MODELS = {
    fare_estimate_model: ("rate_code, fare_amount", VALID_FARE_FILTER, 1 / 3),
    trip_duration_model: (
        DURATION_SECONDS_SQL,
        f"{DURATION_SECONDS_SQL} BETWEEN 60 AND 10800",
        1 / 2,
    ),
}


def select(data_dir, columns, condition):
    return collect_rows(sql(data_dir, f"SELECT {columns} FROM trips WHERE {condition}"))


@pytest.fixture(scope="module")
def heaped_dir(sample_dir, tmp_path_factory):
    """Build a skewed sample dataset where a third of the rows duplicate one synthetic trip."""
    trips = sql(sample_dir, "FROM trips").to_pylist()
    zones = sql(sample_dir, "FROM zone_lookup").to_pylist()
    duplicates = [make_trip(payment_type=2, trip_distance=30.0)] * (len(trips) // 2)
    return write_data_dir(
        tmp_path_factory.mktemp("heaped"), trips=trips + duplicates, zone_lookup=zones
    )


@pytest.fixture(params=["small_dir", "sample_dir", "heaped_dir"])
def lifelike_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("model", AMOUNT_MODELS)
def test_regression_models_beat_median_baseline(spark, lifelike_dir, model):
    columns, valid_filter, max_mae_ratio = AMOUNT_MODELS[model]
    train_rows = select(
        lifelike_dir,
        columns,
        f"{TRAINING_FILTER} AND {VALID_DISTANCE_FILTER} AND {valid_filter}",
    )
    baseline = median(row[-1] for row in train_rows)
    rows = collect_rows(model(spark, lifelike_dir))
    mae = mean(abs(actual - predicted) for *_, actual, predicted in rows)
    assert mae <= max_mae_ratio * mean(abs(actual - baseline) for *_, actual, _ in rows)


@pytest.mark.parametrize("model", AMOUNT_MODELS)
def test_every_valid_trip_gets_positive_prediction(spark, awkward_dir, model):
    columns, valid_filter, _ = AMOUNT_MODELS[model]
    condition = f"{MARCH_FILTER} AND {VALID_DISTANCE_FILTER} AND {valid_filter}"
    expected = select(awkward_dir, f"{FEATURE_COLUMNS_SQL}, {columns}", condition)
    rows = collect_rows(model(spark, awkward_dir))
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(isfinite(row[-1]) and row[-1] > 0 for row in rows)


@pytest.mark.parametrize(
    "folder, least", [("small_dir", 0.6), ("sample_dir", 0.65), ("heaped_dir", 0.65)]
)
def test_cash_payment_model_meets_minimum_auc(spark, request, folder, least):
    scored_pdf = (
        cash_payment_model(spark, request.getfixturevalue(folder)).toArrow().to_pandas()
    )
    labeled_pdf = scored_pdf.dropna(subset="payment_type")
    is_cash = labeled_pdf.payment_type == 2
    u_statistic = (
        labeled_pdf.cash_probability.rank()[is_cash].sum()
        - is_cash.sum() * (is_cash.sum() + 1) / 2
    )
    assert u_statistic / (is_cash.sum() * (~is_cash).sum()) >= least


def test_every_card_cash_or_null_payment_gets_probability(spark, awkward_dir):
    columns = f"{FEATURE_COLUMNS_SQL}, passenger_count, payment_type"
    expected = select(
        awkward_dir, columns, f"{MARCH_FILTER} AND coalesce(payment_type, 1) IN (1, 2)"
    )
    rows = collect_rows(cash_payment_model(spark, awkward_dir))
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(0 <= row[-1] <= 1 for row in rows)


@pytest.mark.parametrize("model", [*AMOUNT_MODELS, cash_payment_model])
def test_predictions_have_no_target_leakage(spark, small_dir, tmp_path, model):
    train_rows = sql(
        small_dir, f"SELECT * FROM trips WHERE {TRAINING_FILTER}"
    ).to_pylist()
    outcome = {
        "seconds": 3000,
        "fare_amount": 99.0,
        "tip_amount": 0.0,
        "payment_type": 2,
    }
    holdout_rows = [
        make_trip("2025-03-04 09:00:00"),
        make_trip("2025-03-04 09:00:00", **outcome),
    ]
    first, second = collect_rows(
        model(spark, write_data_dir(tmp_path, trips=train_rows + holdout_rows))
    )
    assert first[-1] == second[-1]


def test_fare_model_is_weighted_by_trip_count(spark):
    # The model can't fit the third distance separately, so its outlier fare affects the other
    # predictions only through its sample weight.
    trips_df = create_df(spark, [make_trip()]).selectExpr(
        "*", "explode(sequence(0, 1001000)) AS id"
    )
    train_df = trips_df.withColumns(
        {
            "trip_distance": expr(
                "IF(id < 1000, 4, pow(2, array(0, 1, 3, 4)[int(id % 4)]))"
            ),
            "fare_amount": expr("IF(id < 1000, 100D, 10D)"),
        }
    )
    assert predict_fares(train_df, create_df(spark, [make_trip()])).first()[
        -1
    ] == pytest.approx(10, rel=0.02)


@pytest.mark.parametrize("past", [[], [make_trip()], [make_trip()] * 30])
@pytest.mark.parametrize("model", [*AMOUNT_MODELS, cash_payment_model])
def test_models_handle_empty_or_constant_training_data(spark, tmp_path, model, past):
    data_dir = write_data_dir(
        tmp_path, trips=[*past, make_trip("2025-03-04 09:00:00", pu=None)]
    )
    (row,) = collect_rows(model(spark, data_dir))
    assert isfinite(row[-1]) and row[-1] >= 0


def load_destination_trips(data_dir, period_filter):
    columns = f"pulocationid, hour({PICKUP}) // 6, dolocationid"
    return select(
        data_dir,
        columns,
        f"{period_filter} AND pulocationid + dolocationid IS NOT NULL",
    )


def test_ranks_five_known_destinations_per_origin_and_time_bucket(spark, data_dir):
    known_destinations = {
        row[2] for row in load_destination_trips(data_dir, TRAINING_FILTER)
    }
    predictions = defaultdict(list)
    for pu, time_bucket, *prediction in sorted(
        collect_rows(destination_model(spark, data_dir))
    ):
        predictions[pu, time_bucket].append(prediction)
    assert predictions.keys() == {
        row[:2] for row in load_destination_trips(data_dir, MARCH_FILTER)
    }
    for ranks, destinations, probabilities in (
        zip(*ranked) for ranked in predictions.values()
    ):
        assert ranks == (1, 2, 3, 4, 5)
        assert len(set(destinations) & known_destinations) == 5
        assert list(probabilities) == sorted(probabilities, reverse=True)
        assert probabilities[-1] > 0 and sum(probabilities) <= 1


def test_destination_model_beats_popularity_baseline(spark, sample_dir):
    top_destinations = Counter(
        row[2] for row in load_destination_trips(sample_dir, TRAINING_FILTER)
    ).most_common(5)
    predictions = {
        (*row[:2], row[3]) for row in collect_rows(destination_model(spark, sample_dir))
    }
    holdout_rows = load_destination_trips(sample_dir, MARCH_FILTER)
    baseline_hits = sum(row[2] in dict(top_destinations) for row in holdout_rows)
    assert sum(row in predictions for row in holdout_rows) >= 1.2 * baseline_hits


def load_pickup_counts(data_dir):
    columns = f"pulocationid, date_trunc('hour', {PICKUP})"
    return Counter(
        select(data_dir, columns, f"pulocationid IS NOT NULL AND {PICKUP} IS NOT NULL")
    )


def test_forecast_covers_every_hour_of_every_known_location(spark, data_dir):
    counts = load_pickup_counts(data_dir)
    start = at("2025-03-01")
    known_locations = {
        location for location, hour in counts if at("2024-12-01") <= hour < start
    }
    grid = [
        (location, start + timedelta(hours=n))
        for location in known_locations
        for n in range(168)
    ]
    rows = collect_rows(zone_demand_forecast(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in rows], [(*cell, counts[cell]) for cell in grid]
    )
    assert all(isfinite(row[3]) and row[3] >= 0 for row in rows)


def test_forecast_beats_seasonal_naive_baseline(spark, lifelike_dir):
    counts = load_pickup_counts(lifelike_dir)
    locations, hours, actual, forecast = zip(
        *collect_rows(zone_demand_forecast(spark, lifelike_dir))
    )
    baseline = [
        counts[location, hour - timedelta(days=7)]
        for location, hour in zip(locations, hours)
    ]
    sse, baseline_sse = (
        np.sum(np.subtract(actual, predicted) ** 2)
        for predicted in (forecast, baseline)
    )
    assert sse <= 0.8 * baseline_sse
    assert sum(forecast) == pytest.approx(sum(actual), rel=0.3)


def test_hourly_counts_include_every_trip_in_demand_spike(spark, small_dir):
    spike_df = create_df(spark, [make_trip(seconds=300 + n) for n in range(500)])
    trips_df = (
        read_trips(spark, small_dir, HISTORY_DAYS)
        .dropna(subset="pulocationid")
        .union(spike_df)
    )
    counts_df = count_hourly_pickups(trips_df, HISTORY_DAYS).selectExpr(
        "sum(trip_count)", "max(trip_count)"
    )
    total_count, peak_count = counts_df.first()
    assert total_count == trips_df.count() and peak_count >= 500


def test_forecast_predicts_recurring_weekly_spike(spark, small_dir):
    mondays = [at("2024-12-02 08:00:00") + timedelta(weeks=n) for n in range(13)]
    spike_df = create_df(spark, [make_trip(start, pu=9001) for start in mondays] * 500)
    forecast_df = forecast_next_week(
        read_trips(spark, small_dir).union(spike_df), HISTORY_DAYS
    )
    (peak_row,) = collect_rows(forecast_df.orderBy(desc("forecast_trips")).limit(1))
    assert peak_row == (9001, at("2025-03-03 08:00:00"), 0, pytest.approx(500, rel=0.1))


def test_forecast_does_not_use_future_data(spark, small_dir, tmp_path):
    history = sql(
        small_dir, f"SELECT * FROM trips WHERE {PICKUP} < '2025-03-01'"
    ).to_pylist()
    history_only_df = zone_demand_forecast(
        spark, write_data_dir(tmp_path, trips=history)
    )
    full_data_df = zone_demand_forecast(spark, small_dir)
    assert_same_rows(
        history_only_df.drop("actual_trips"), full_data_df.drop("actual_trips")
    )


def compute_daily_profiles(data_dir):
    columns = f"pulocationid, hour({PICKUP}) + IF(isodow({PICKUP}) > 5, 24, 0)"
    pickups = select(
        data_dir, columns, f"pulocationid IS NOT NULL AND {PICKUP} IS NOT NULL"
    )
    counts = pd.crosstab(*map(np.array, zip(*pickups)))
    totals = counts.sum(axis=1)
    return counts.div(totals, axis=0)[totals >= 20], totals[totals >= 20]


@pytest.mark.parametrize("folder", ["small_dir", "sample_dir", "awkward_dir"])
def test_clusters_are_compact_and_assigned_by_nearest_centroid(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    profiles, totals = compute_daily_profiles(data_dir)
    clusters_pdf = zone_profile_clusters(spark, data_dir).toArrow().to_pandas()
    clusters_pdf = clusters_pdf.set_index("pulocationid").sort_index()
    centroids = profiles.groupby(clusters_pdf.cluster_id).mean()
    assigned_dist = np.linalg.norm(
        profiles.values - centroids.loc[clusters_pdf.cluster_id].values, axis=1
    )
    nearest_dist = np.linalg.norm(
        profiles.values[:, None] - centroids.values, axis=2
    ).min(axis=1)

    assert clusters_pdf.trip_count.to_dict() == totals.to_dict()
    assert list(centroids.index) == list(
        clusters_pdf.drop_duplicates("cluster_id").index
    )
    assert len(centroids) == 5
    assert clusters_pdf.centre_distance.values == pytest.approx(assigned_dist, abs=1e-9)
    assert (assigned_dist <= nearest_dist + 0.001).all()
    assert (assigned_dist**2).sum() <= 0.8 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


def test_clustering_is_deterministic(spark, small_dir):
    assert_same_rows(*(zone_profile_clusters(spark, small_dir) for _ in range(2)))


def test_cluster_count_is_capped_by_distinct_profiles(spark, tmp_path):
    hours = {1: 8, 2: 22, 3: 8, 4: 22, 5: 8, 6: 13}
    trips = [
        make_trip(f"2025-02-03 {hour:02d}:00:00", pu) for pu, hour in hours.items()
    ] * 20
    clusters_df = zone_profile_clusters(
        spark, write_data_dir(tmp_path, trips=trips + [make_trip(pu=7)] * 19)
    )
    cluster_by_hour = {8: 1, 22: 2, 13: 6}
    assert_same_rows(
        clusters_df,
        [(pu, 20, cluster_by_hour[hour], 0.0) for pu, hour in hours.items()],
    )


def test_injected_anomalies_are_flagged_with_correct_reason(spark):
    def make_tagged_trip(vendor_id, miles=2.0, fare=10.0, **overrides):
        amounts = {
            "trip_distance": miles,
            "fare_amount": fare,
            "total_amount": fare + 2,
        }
        return make_trip(vendorid=vendor_id, **amounts | overrides)

    normal_trips = [
        make_tagged_trip(0, 2 + n % 4 / 20, 10 + n % 3 / 2, seconds=560 + 2 * n)
        for n in range(60)
    ]
    normal_trips += [
        make_tagged_trip(0, 20.0, 50.0, pu=76, do=77, seconds=730 + n)
        for n in range(30)
    ]
    anomalies = {
        "distance": make_tagged_trip(1, miles=90.0),
        "duration": make_tagged_trip(2, seconds=40_000),
        "fare": make_tagged_trip(3, fare=400.0),
        "total": make_tagged_trip(4, total_amount=60.0),
        "clock": make_tagged_trip(
            5, pickup="2061-02-03 08:00:00", source_file="raw/2025-02.csv"
        ),
        "speed": make_tagged_trip(6, 20.0, 50.0, pu=76, do=77, seconds=710),
    }
    scored_df = score_trips(create_df(spark, [*normal_trips, *anomalies.values()]))
    flagged_df = scored_df.where("anomaly_score > 4").select("vendorid", "main_reason")
    assert_same_rows(
        flagged_df, [(row["vendorid"], reason) for reason, row in anomalies.items()]
    )


def test_extreme_outlier_on_unseen_route_ranks_in_top_one_percent(spark, sample_dir):
    amounts = {"trip_distance": 150.0, "fare_amount": 9000.0, "total_amount": 9002.0}
    outliers = [
        make_trip(pu=pu, do=9002, seconds=4 * 3600, **amounts) for pu in (1, 9001)
    ]
    scored_df = score_trips(
        read_trips(spark, sample_dir).union(create_df(spark, outliers))
    )
    ranked = collect_rows(
        scored_df.orderBy(desc("anomaly_score")).select("dolocationid")
    )
    assert ranked[: len(ranked) // 100].count((9002,)) == 2


def test_rare_routes_and_hours_increase_anomaly_score(spark):
    trips = [
        *[make_trip()] * 998,
        make_trip(do=3, vendorid=2),
        make_trip("2025-02-03 03:00:00", vendorid=3),
    ]
    scored_df = score_trips(create_df(spark, trips)).select(
        "vendorid", F.round("rarity_deviation", 1)
    )
    assert dict(collect_rows(scored_df)) == {1: 0.0, 2: 3.0, 3: 3.0}


def test_every_trip_gets_anomaly_score(spark, data_dir):
    scored = trip_anomaly_scores(spark, data_dir).toArrow()
    assert_same_rows(
        scored.select(CORE_COLUMNS), select(data_dir, ", ".join(CORE_COLUMNS), "true")
    )
    assert all(
        isfinite(score) and score >= 0 for score in scored["anomaly_score"].to_pylist()
    )


@pytest.mark.parametrize(
    "model",
    [
        *AMOUNT_MODELS,
        cash_payment_model,
        destination_model,
        zone_demand_forecast,
        zone_profile_clusters,
        trip_anomaly_scores,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []
