"""Revenue reports: breakdowns by source and month-over-month changes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    expr,
    lag,
    lit,
    rank,
    try_divide,
    when,
    zeroifnull,
)

from tripmart.functions.amounts import from_hundredths, to_hundredths
from tripmart.functions.calendar import in_partitions, in_date_range
from tripmart.operators.enrich import filter_airports, with_calendar, with_zone
from tripmart.operators.ranking import with_running_total
from tripmart.operators.tally import (
    FARE_MEASURES,
    avg_fare,
    aggregate_trips,
    aggregate_by_zone,
    total_revenue,
)
from tripmart.operators.trip_ends import pickup_dropoff_counts, trip_ends
from tripmart.periods import REPORT_MONTH, Month
from tripmart.schemas import MONTH, PICKUP, ROUTE
from tripmart.sources.tables import read_trips, read_zones


def monthly_kpis(trips: DataFrame) -> DataFrame:
    """Return monthly trips, active days, revenue and average fare, with month-over-month ratios."""
    measures = ("trip_count", "revenue_cents", *FARE_MEASURES)
    daily = aggregate_trips(trips.dropna(subset=PICKUP), ["trip_date"], *measures)
    monthly = aggregate_trips(
        daily.withColumn("active_days", lit(1)), MONTH, "active_days", *measures
    )
    # Duplicate each month so it appears in its own window partition and in the next month's.
    exploded = monthly.withColumn("months_back", expr("explode(array(0, 1))"))
    pair_window = Window.partitionBy(expr("year * 12 + month + months_back")).orderBy(
        *MONTH
    )

    def mom_ratio(measure: str) -> Column:
        return try_divide(measure, lag(measure).over(pair_window))

    ratios = {
        "trips_ratio": mom_ratio("trip_count"),
        "revenue_ratio": mom_ratio("revenue_cents"),
    }
    return (
        exploded.withColumns(ratios)
        .filter("months_back = 0")
        .select(
            *MONTH, "trip_count", "active_days", total_revenue(), avg_fare(), *ratios
        )
    )


def revenue_movers(trips: DataFrame, zones: DataFrame, month: Month) -> DataFrame:
    """Compare each pickup zone's revenue and rank in ``month`` with the previous month."""
    previous_month = month.shifted(-1)
    trips_in_range = trips.filter(in_date_range(PICKUP, previous_month.through(month)))
    monthly = aggregate_by_zone(
        trips_in_range, zones, ["pu_zone", *MONTH], "revenue_cents"
    )

    def sum_cents(target_month: Month) -> Column:
        return zeroifnull(
            F.sum(when(in_partitions([target_month]), col("revenue_cents")))
        )

    def rank_by(revenue_col: str) -> Column:
        """Rank zones by revenue. The unpartitioned window is bounded by the zone lookup's size."""
        return rank().over(Window.orderBy(desc(revenue_col)))

    zone_revenue = monthly.groupBy("pu_zone").agg(
        sum_cents(previous_month).alias("before"), sum_cents(month).alias("now")
    )
    return zone_revenue.select(
        "pu_zone",
        from_hundredths("before").alias("previous_revenue"),
        from_hundredths("now").alias("revenue"),
        from_hundredths(col("now") - col("before")).alias("revenue_delta"),
        rank_by("before").alias("previous_rank"),
        rank_by("now").alias("revenue_rank"),
    )


def decompose_revenue_change(
    trips: DataFrame, zones: DataFrame, month: Month
) -> DataFrame:
    """Decompose each pickup borough's month-over-month revenue change into price, volume and mix.

    ``volume_effect`` is the change in trip count valued at the previous average amount.
    ``mix_effect`` comes from shifts towards more expensive, cheaper or new routes, and
    ``price_effect`` from price changes on the same routes. The three sum to the total change, to
    the cent.
    """
    trips_in_range = trips.filter(
        in_date_range(PICKUP, month.shifted(-1).through(month))
    )
    is_current = in_date_range(PICKUP, month.days)
    cents = to_hundredths("total_amount")
    routes = (
        trips_in_range.dropna(subset="total_amount")
        .groupBy(*ROUTE)
        .agg(
            count_if(~is_current).alias("old_trips"),
            count_if(is_current).alias("new_trips"),
            F.sum(when(is_current, 0).otherwise(cents)).alias("old"),
            F.sum(when(is_current, cents).otherwise(0)).alias("new"),
        )
    )
    cents_at_old_avg = expr(
        "coalesce(floor(try_divide(old, old_trips) * new_trips + 0.5D), new)"
    )
    routes = with_zone(
        routes.withColumn("at_old_prices", cents_at_old_avg), zones, "pu"
    )
    measures = ("old_trips", "new_trips", "old", "new", "at_old_prices")
    return aggregate_trips(routes, ["pu_borough"], *measures).select(
        "pu_borough",
        from_hundredths("old").alias("previous_revenue"),
        from_hundredths("new").alias("revenue"),
        from_hundredths(cents_at_old_avg - col("old")).alias("volume_effect"),
        from_hundredths(col("at_old_prices") - cents_at_old_avg).alias("mix_effect"),
        from_hundredths(col("new") - col("at_old_prices")).alias("price_effect"),
    )


def airport_shares(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return monthly pickups, dropoffs, pickup revenue and share of total revenue per airport."""
    endpoints = trip_ends(with_calendar(trips.dropna(subset=PICKUP), *MONTH))
    pickup_cents = zeroifnull(
        F.sum(when(col("is_pickup"), to_hundredths("total_amount")))
    )
    location_totals = endpoints.groupBy(*MONTH, "locationid").agg(
        *pickup_dropoff_counts(), pickup_cents.alias("cents")
    )
    share = try_divide("cents", F.sum("cents").over(Window.partitionBy(*MONTH)))
    metrics = {"pickup_revenue": from_hundredths("cents"), "revenue_share": share}
    return (
        location_totals.withColumns(metrics)
        .join(filter_airports(zones), "locationid")
        .select(*MONTH, "locationid", "zone", "pickups", "dropoffs", *metrics)
    )


def revenue_concentration(trips: DataFrame) -> DataFrame:
    """Return the revenue rank and cumulative revenue share of each route with positive revenue."""
    routes = aggregate_trips(trips.dropna(subset=ROUTE), ROUTE, "revenue_cents").filter(
        "revenue_cents > 0"
    )
    ranked = with_running_total(
        routes, [desc("revenue_cents"), *ROUTE], "revenue_cents"
    )
    return ranked.select(
        *ROUTE,
        total_revenue(),
        expr("position AS route_rank"),
        expr("running_total / grand_total AS cumulative_share"),
    )


def payment_mix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each payment type's trip share and tip-to-fare ratio per pickup borough.

    Refunds and rows with a zero fare or a null fare or tip count as trips but are excluded from
    the tip rate.
    """
    is_tip_eligible = expr("fare_amount > 0 AND tip_amount >= 0")
    amounts = {
        "tip_cents": when(is_tip_eligible, to_hundredths("tip_amount")),
        "tippable_cents": when(is_tip_eligible, to_hundredths("fare_amount")),
    }
    keys = ("pu_borough", "payment_type")
    totals = aggregate_by_zone(
        trips.withColumns(amounts), zones, keys, "trip_count", *amounts
    )
    borough_trips = F.sum("trip_count").over(Window.partitionBy("pu_borough"))
    return totals.select(
        *keys,
        "trip_count",
        (col("trip_count") / borough_trips).alias("trip_share"),
        try_divide("tip_cents", "tippable_cents").alias("tip_rate"),
    )


def monthly_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs for every pickup month, including months outside the expected range."""
    return monthly_kpis(read_trips(spark, data_dir))


def zone_revenue_movers(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return each pickup zone's revenue and rank for ``month`` and the previous month."""
    return revenue_movers(
        read_trips(spark, data_dir), read_zones(spark, data_dir), month
    )


def revenue_change_causes(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return the price-volume-mix breakdown of each borough's month-over-month revenue change."""
    return decompose_revenue_change(
        read_trips(spark, data_dir), read_zones(spark, data_dir), month
    )


def airport_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's monthly pickups, dropoffs and revenue share."""
    return airport_shares(read_trips(spark, data_dir), read_zones(spark, data_dir))


def route_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank routes by revenue to show how concentrated it is in the top routes."""
    return revenue_concentration(read_trips(spark, data_dir))


def payment_mix_and_tips(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return the payment type mix and tip rates per pickup borough for ``month``."""
    return payment_mix(
        read_trips(spark, data_dir, month.days), read_zones(spark, data_dir)
    )
