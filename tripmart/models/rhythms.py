"""K-means clustering of pickup locations by daily demand profile, such as office or nightlife."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from tripmart.functions.calendar import DAY_TYPE_HOURS, day_type_hour
from tripmart.operators.tally import aggregate_trips
from tripmart.runtime.literals import literal_array, create_literal_df
from tripmart.runtime.scratch import cached, materialize
from tripmart.runtime.session import map_concurrently
from tripmart.schemas import BIGINT, DOUBLE, PICKUP, schema
from tripmart.sources.tables import read_trips

NUM_CLUSTERS = 5
MIN_TRIPS = 20
RESTARTS = 6
MAX_ITERATIONS = 1000
# K-means samples initial centroids per partition, so a fixed count keeps results reproducible.
PROFILE_PARTITIONS = 4

_CLUSTER_SCHEMA = schema(
    pulocationid=BIGINT, trip_count=BIGINT, cluster_id=BIGINT, centre_distance=DOUBLE
)


def build_daily_profiles(trips: DataFrame) -> DataFrame:
    """Build each location's ``profile``: its share of trips per weekday and weekend hour.

    Locations with fewer than ``MIN_TRIPS`` trips are excluded.
    """
    pickups = trips.dropna(subset=[PICKUP, "pulocationid"])
    counts = aggregate_trips(
        pickups.withColumn("slot", day_type_hour(PICKUP)),
        ["pulocationid", "slot"],
        "trip_count",
    )
    locations = counts.groupBy("pulocationid").agg(
        expr("sum(trip_count) AS trip_count"),
        expr("map_from_entries(collect_list((slot, trip_count))) AS by_slot"),
    )
    slots = f"sequence(0, {DAY_TYPE_HOURS - 1})"
    shares = f"transform({slots}, slot -> coalesce(by_slot[slot] / trip_count, 0D))"
    return locations.filter(col("trip_count") >= MIN_TRIPS).select(
        "pulocationid", "trip_count", expr(shares).alias("profile")
    )


def _fit_best_model(profiles: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means with several seeds and return the lowest-cost model with no empty clusters.

    Falls back to the lowest-cost model overall if every run leaves a cluster empty.
    """
    repartitioned = profiles.repartition(PROFILE_PARTITIONS, "pulocationid")
    with cached(repartitioned.sortWithinPartitions("pulocationid")) as train_df:

        def fit(seed: int) -> KMeansModel:
            # The block solver fails when there are fewer distinct points than clusters.
            kmeans = KMeans(
                k=num_clusters,
                seed=seed,
                tol=1e-9,
                maxIter=MAX_ITERATIONS,
                solver="row",
            )
            return kmeans.fit(train_df)

        models = map_concurrently(profiles.sparkSession, fit, range(RESTARTS))
        models.sort(key=lambda model: round(model.summary.trainingCost, 9))
        for model in models:
            if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
                return model
        return models[0]


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return each location's ``cluster_id`` (the smallest member id) and ``centre_distance``."""
    profiles = materialize(profiles, "profiles").withColumn(
        "features", array_to_vector("profile")
    )
    if profiles.isEmpty():
        return create_literal_df(profiles.sparkSession, [], _CLUSTER_SCHEMA)
    model = _fit_best_model(profiles, num_clusters)
    centroid = array(*map(literal_array, model.clusterCenters()))[col("prediction")]
    squared_diffs = "zip_with(profile, centre, (share, mean) -> pow(share - mean, 2))"
    members = (
        model.transform(profiles)
        .withColumn("centre", centroid)
        .withColumn(
            "centre_distance",
            expr(f"sqrt(reduce({squared_diffs}, 0D, (a, b) -> a + b))"),
        )
    )
    cluster_ids = members.groupBy("prediction").agg(
        F.min("pulocationid").alias("cluster_id")
    )
    return members.join(cluster_ids, "prediction").select(*_CLUSTER_SCHEMA.names)


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup locations into five clusters by daily demand profile, using all trips."""
    return cluster_profiles(build_daily_profiles(read_trips(spark, data_dir)))
