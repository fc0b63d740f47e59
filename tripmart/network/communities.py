"""Community detection on the trip graph, giving operating areas as an alternative to boroughs."""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tripmart.operators.tally import aggregate_trips
from tripmart.operators.trip_ends import trip_ends
from tripmart.runtime.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_with_metrics,
)
from tripmart.schemas import ROUTE
from tripmart.sources.tables import read_trips, read_zones

# The search converges when no single move would increase modularity by more than this.
MIN_GAIN = 0.0005


@dataclass(frozen=True)
class _CommunityAssignment:
    """Each location's current ``community``, ``best`` community and modularity ``gain`` if moved."""

    members: DataFrame
    modularity: float
    top_gain: float
    top_mover: int | None


def _build_edges(trips: DataFrame) -> DataFrame:
    """Count trips between each ``locationid`` and ``neighbour``, summing both directions."""
    endpoints = trip_ends(
        aggregate_trips(
            trips.filter("pulocationid <> dolocationid"), ROUTE, "trip_count"
        )
    )
    endpoints = endpoints.withColumn(
        "neighbour", expr("IF(is_pickup, dolocationid, pulocationid)")
    )
    return aggregate_trips(endpoints, ["locationid", "neighbour"], "trip_count")


def _evaluate_communities(
    members: DataFrame,
    edges: DataFrame,
    total_degree: int,
    checkpoint: IterationCheckpoint,
) -> _CommunityAssignment:
    """Compute an assignment's modularity and each location's best move.

    ``pull`` is the modularity a location contributes as a member of a community. A location's
    values have a positive sum, so the maximum is always for a community it shares trips with.
    """
    community_degrees = members.groupBy(expr("community AS target")).agg(
        expr("sum(trip_ends) AS size")
    )
    neighbours = members.selectExpr("locationid AS neighbour", "community AS target")
    community_edges = edges.join(neighbours, "neighbour").select(
        "locationid", "target", "trip_count"
    )
    community_edges = community_edges.union(
        members.selectExpr("locationid", "community", "0L")
    )
    contributions = (
        aggregate_trips(community_edges, ["locationid", "target"], "trip_count")
        .join(members, "locationid")
        .join(community_degrees, "target")
        .withColumn("others", expr("IF(target = community, size - trip_ends, size)"))
        .withColumn(
            "pull",
            expr(
                f"2 * (trip_count - trip_ends * (others / {total_degree})) / {total_degree}"
            ),
        )
    )
    best_moves = contributions.groupBy("locationid", "trip_ends", "community").agg(
        expr("max(struct(pull, target)).target AS best"),
        expr("max(IF(target = community, pull, NULL)) AS own_pull"),
        expr("max(pull) - max(IF(target = community, pull, NULL)) AS gain"),
    )
    scored_members, metrics = checkpoint.store_observing(
        best_moves,
        expr(
            f"zeroifnull(sum(own_pull / 2 - pow(trip_ends / {total_degree}, 2))) AS modularity"
        ),
        expr("zeroifnull(max(gain)) AS top_gain"),
        expr("max(struct(gain, locationid)).locationid AS top_mover"),
    )
    return _CommunityAssignment(scored_members, **metrics)


def communities(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each location's ``community_id``, the smallest location id in its community.

    Starts with one community per borough and moves many locations to their best community in
    parallel. Parallel moves can conflict, so an iteration is accepted only if modularity increases.
    Otherwise it is retried with half as many locations, down to the single best move, which is
    guaranteed to improve modularity.
    """
    edges, metrics = materialize_with_metrics(
        _build_edges(trips), "links", expr("sum(trip_count) AS ends")
    )
    total_degree = metrics["ends"] or 1
    initial_members = (
        edges.groupBy("locationid")
        .agg(expr("sum(trip_count) AS trip_ends"))
        .join(zones, "locationid", "left")
        .selectExpr("locationid", "trip_ends", "xxhash64(borough) AS community")
    )
    current_checkpoint = IterationCheckpoint("communities")
    candidate_checkpoint = IterationCheckpoint("communities")
    current = _evaluate_communities(
        materialize(initial_members, "boroughs"),
        edges,
        total_degree,
        current_checkpoint,
    )
    sample_modulus = 1
    for iteration in count():
        if current.top_gain <= MIN_GAIN:
            break
        is_sampled = f"pmod(xxhash64(locationid, {iteration}), {sample_modulus}) = 0"
        should_move = f"gain > 0 AND {is_sampled} OR locationid = {current.top_mover}"
        candidate_members = current.members.selectExpr(
            "locationid",
            "trip_ends",
            f"IF({should_move}, best, community) AS community",
        )
        candidate = _evaluate_communities(
            candidate_members, edges, total_degree, candidate_checkpoint
        )
        if candidate.modularity > current.modularity + MIN_GAIN / 2:
            current, current_checkpoint, candidate_checkpoint = (
                candidate,
                candidate_checkpoint,
                current_checkpoint,
            )
        else:
            sample_modulus *= 2
    community_ids = current.members.groupBy("community").agg(
        expr("min(locationid) AS community_id")
    )
    return current.members.join(community_ids, "community").select(
        "locationid", "trip_ends", "community_id"
    )


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's community (operating area), using all trips."""
    return communities(read_trips(spark, data_dir), read_zones(spark, data_dir))
