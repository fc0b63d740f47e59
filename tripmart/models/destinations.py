"""Predict the most likely destinations for each pickup location and time of day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, explode, expr, floor

from tripmart.functions.calendar import hour_of
from tripmart.models.quotes import load_train_test_trips
from tripmart.operators.ranking import top_n, top_n_per_group
from tripmart.periods import TEST_MONTH, Month
from tripmart.runtime.scratch import materialize, materialize_with_metrics
from tripmart.schemas import PICKUP, ROUTE

NUM_SUGGESTIONS = 5
HOURS_PER_DAY_QUARTER = 6
# Prior weights, in trips: the city prior smooths a location, and the location prior a day quarter.
CITY_WEIGHT, LOCATION_WEIGHT = 40, 300

_CONTEXT_KEYS = ("pulocationid", "day_quarter")


def _with_day_quarter(trips: DataFrame) -> DataFrame:
    quarter = floor(hour_of(PICKUP) / HOURS_PER_DAY_QUARTER).cast("int")
    return trips.dropna(subset=[PICKUP, *ROUTE]).withColumn("day_quarter", quarter)


def suggest_destinations(
    train_trips: DataFrame, test_trips: DataFrame, count: int = NUM_SUGGESTIONS
) -> DataFrame:
    """Rank destinations for each context (pickup location and day quarter) in ``test_trips``.

    A destination's probability is its share of the context's training trips, smoothed towards its
    share at the location, which is in turn smoothed towards its citywide share. Destinations never
    observed from a location therefore rank by citywide share alone, so the candidates can be
    limited to the location's observed destinations plus the city's most popular ones.
    """
    quarter_counts = [
        f"count_if(day_quarter = {quarter})"
        for quarter in range(24 // HOURS_PER_DAY_QUARTER)
    ]
    route_counts, metrics = materialize_with_metrics(
        _with_day_quarter(train_trips)
        .groupBy(*ROUTE)
        .agg(
            F.count("*").alias("trips"),
            expr(f"array({', '.join(quarter_counts)}) AS by_quarter"),
        ),
        "routes",
        F.sum("trips").alias("trips"),
    )
    city_shares = route_counts.groupBy("dolocationid").agg(
        (F.sum("trips") / metrics["trips"]).alias("city_share")
    )
    top_destinations = top_n(city_shares, "city_share", "dolocationid", count).agg(
        collect_list("dolocationid")
    )

    contexts = materialize(
        _with_day_quarter(test_trips).select(*_CONTEXT_KEYS).distinct(), "situations"
    )
    candidates = (
        contexts.withColumn("dolocationid", explode(top_destinations.scalar()))
        .unionByName(
            contexts.join(route_counts, "pulocationid"), allowMissingColumns=True
        )
        .groupBy(*_CONTEXT_KEYS, "dolocationid")
        .agg(
            expr("zeroifnull(sum(trips)) AS here"),
            expr("zeroifnull(sum(by_quarter[day_quarter])) AS here_and_now"),
        )
        .join(city_shares, "dolocationid")
    )
    probability = col("city_share")
    for count_column, prior_weight in (
        ("here", CITY_WEIGHT),
        ("here_and_now", LOCATION_WEIGHT),
    ):
        total = F.sum(count_column).over(Window.partitionBy(*_CONTEXT_KEYS))
        probability = (col(count_column) + prior_weight * probability) / (
            total + prior_weight
        )
    scored = candidates.withColumn("probability", probability)
    order = [desc("probability"), "dolocationid"]
    suggestions = top_n_per_group(
        scored, _CONTEXT_KEYS, order, count, "suggestion_rank"
    )
    return suggestions.select(
        *_CONTEXT_KEYS, "suggestion_rank", "dolocationid", "probability"
    )


def destination_model(
    spark: SparkSession, data_dir: str, month: Month = TEST_MONTH
) -> DataFrame:
    """Suggest five destinations per context seen in ``month``, trained on the prior two months."""
    return suggest_destinations(*load_train_test_trips(spark, data_dir, month))
