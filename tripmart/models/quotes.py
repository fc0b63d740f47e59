"""Models that predict a trip's fare, duration and payment type at pickup time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from tripmart.functions.calendar import date_of, day_type_hour, hour_of, is_weekend
from tripmart.models.linear import (
    Features,
    predict_amount,
    predict_probability,
    hash_text_feature,
)
from tripmart.operators.enrich import with_zone
from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.plausible import (
    PLAUSIBLE_DISTANCE,
    PLAUSIBLE_FARE,
    filter_plausible_durations,
)
from tripmart.periods import TEST_MONTH, Month
from tripmart.schemas import PICKUP, ROUTE
from tripmart.sources.tables import read_trips, read_zones

TRAINING_MONTHS = 2
DAYTIME_HOURS = (6, 19)
# Codes of the rate_code and payment_type columns.
FLAT_RATE, AGREED_PRICE = 2, 3
CARD, CASH = 1, 2

# Fallback values, used when a distance is missing or implausible or there is no training data.
TYPICAL_MILES = 2.5
TYPICAL_FARE = 15.0
TYPICAL_SECONDS = 900.0


def _log_miles() -> Column:
    return expr(f"log1p(IF({PLAUSIBLE_DISTANCE}, trip_distance, {TYPICAL_MILES}))")


def predict_fares(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Add ``predicted_fare`` to ``test_df`` based on distance, time of day and rate code."""
    is_metered = ~col("rate_code").eqNullSafe(FLAT_RATE)
    log_miles = when(is_metered, _log_miles()).otherwise(0)
    features = Features(
        {
            "metered": is_metered,
            "agreed": col("rate_code").eqNullSafe(AGREED_PRICE),
            "slot": when(is_metered, day_type_hour(PICKUP)),
        },
        {"log_miles": log_miles, "curvature": log_miles * log_miles / 4},
    )
    valid_df = train_df.filter(f"{PLAUSIBLE_DISTANCE} AND {PLAUSIBLE_FARE}")
    return predict_amount(
        features, valid_df, "fare_amount", test_df, "predicted_fare", TYPICAL_FARE
    )


def predict_durations(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Add ``predicted_seconds`` to ``test_df`` based on distance and time of day."""
    log_miles = _log_miles()
    features = Features(
        {"slot": day_type_hour(PICKUP)},
        {"log_miles": log_miles, "curvature": log_miles * log_miles / 4},
    )
    valid_df = filter_plausible_durations(train_df.filter(PLAUSIBLE_DISTANCE))
    return predict_amount(
        features,
        valid_df,
        "duration_seconds",
        test_df,
        "predicted_seconds",
        TYPICAL_SECONDS,
    )


def predict_cash(
    train_df: DataFrame, test_df: DataFrame, zones: DataFrame
) -> DataFrame:
    """Add ``cash_probability`` to ``test_df`` based on zone, time, distance and passenger count."""
    features = Features(
        {
            "borough": hash_text_feature("pu_borough"),
            "area": hash_text_feature("pu_service_zone"),
            "weekend": is_weekend(date_of(PICKUP)),
            "daytime": hour_of(PICKUP).between(*DAYTIME_HOURS),
        },
        {
            "log_miles": _log_miles(),
            "riders": expr("IF(passenger_count BETWEEN 0 AND 6, passenger_count, 1)"),
        },
    )
    zones = broadcast_if_small(zones)
    enriched_train_df = with_zone(
        train_df.filter(col("payment_type").isin(CARD, CASH)), zones, "pu"
    )
    is_cash = col("payment_type") == CASH
    enriched_test_df = with_zone(test_df, zones, "pu")
    scored_df = predict_probability(
        features, enriched_train_df, is_cash, enriched_test_df, "cash_probability"
    )
    return scored_df.select(*test_df.columns, "cash_probability")


def load_train_test_trips(
    spark: SparkSession, data_dir: str, month: Month
) -> tuple[DataFrame, DataFrame]:
    """Return training trips from the two months before ``month`` and test trips from ``month``."""
    train_period = month.shifted(-TRAINING_MONTHS).through(month.shifted(-1))
    return read_trips(spark, data_dir, train_period), read_trips(
        spark, data_dir, month.days
    )


def fare_estimate_model(
    spark: SparkSession, data_dir: str, month: Month = TEST_MONTH
) -> DataFrame:
    """Return actual and predicted fares for a month's plausible trips, training on prior months."""
    train_df, test_df = load_train_test_trips(spark, data_dir, month)
    valid_df = test_df.filter(f"{PLAUSIBLE_DISTANCE} AND {PLAUSIBLE_FARE}")
    output_cols = (PICKUP, *ROUTE, "trip_distance", "rate_code", "fare_amount")
    return predict_fares(train_df, valid_df.select(*output_cols))


def trip_duration_model(
    spark: SparkSession, data_dir: str, month: Month = TEST_MONTH
) -> DataFrame:
    """Return a month's plausible trips with their actual duration and the prediction at pickup."""
    train_df, test_df = load_train_test_trips(spark, data_dir, month)
    valid_df = filter_plausible_durations(test_df.filter(PLAUSIBLE_DISTANCE))
    output_cols = (PICKUP, *ROUTE, "trip_distance", "duration_seconds")
    return predict_durations(train_df, valid_df.select(*output_cols))


def cash_payment_model(
    spark: SparkSession, data_dir: str, month: Month = TEST_MONTH
) -> DataFrame:
    """Predict the cash probability for a month's trips with card, cash or null payment type."""
    train_df, test_df = load_train_test_trips(spark, data_dir, month)
    eligible_df = test_df.filter(
        f"payment_type IS NULL OR payment_type IN ({CARD}, {CASH})"
    )
    output_cols = (PICKUP, *ROUTE, "trip_distance", "passenger_count", "payment_type")
    return predict_cash(
        train_df, eligible_df.select(*output_cols), read_zones(spark, data_dir)
    )
