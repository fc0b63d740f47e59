"""Shortest-path travel times between all locations, including pairs with no direct trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tripmart.operators.joins import broadcast_if_small
from tripmart.operators.plausible import filter_plausible_durations
from tripmart.operators.quantiles import MEDIAN, exact_quantiles
from tripmart.runtime.scratch import IterationCheckpoint, materialize
from tripmart.schemas import ROUTE
from tripmart.sources.tables import read_trips

MIN_TRIPS_PER_LEG = 3


def build_route_legs(trips: DataFrame) -> DataFrame:
    """Return the median ``leg_seconds`` of each route with enough trips for a reliable estimate."""
    valid_trips = filter_plausible_durations(
        trips.filter("pulocationid <> dolocationid")
    )
    routes = exact_quantiles(
        valid_trips, ROUTE, "duration_seconds", {"leg_seconds": MEDIAN}
    )
    return routes.filter(col("row_count") >= MIN_TRIPS_PER_LEG).drop("row_count")


def relax_paths(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Extend the last iteration's ``improved`` paths by one edge, accepting strictly lower costs.

    All candidate paths have the same number of legs, more than any existing path. Scalar minimums
    are therefore sufficient and, unlike a struct minimum, avoid a sort-based aggregation.
    """
    candidates = (
        paths.filter("improved")
        .join(edges, expr("target = origin"))
        .selectExpr(
            "source", "destination", "cost + length", "legs + 1", "origin", "true"
        )
    )
    existing = paths.selectExpr(
        "source", "target", "cost", "legs", "previous", "false AS is_new"
    )
    merged = (
        existing.union(candidates)
        .groupBy("source", "target")
        .agg(
            expr("min(cost) AS cost"),
            expr("min(cost) IS DISTINCT FROM min(IF(is_new, NULL, cost)) AS improved"),
            expr("min(legs) AS old_legs"),
            expr("max(legs) AS new_legs"),
            expr("min(IF(is_new, NULL, previous)) AS old_previous"),
            # The hash breaks ties between equal-cost paths deterministically, regardless of row order.
            expr(
                "min_by(previous, cost + hash(previous) / pow(2, 33)) AS new_previous"
            ),
        )
    )
    update_exprs = (
        f"IF(improved, new_{name}, old_{name}) AS {name}"
        for name in ("legs", "previous")
    )
    return merged.selectExpr("source", "target", "cost", *update_exprs, "improved")


def find_shortest_paths(
    edges: DataFrame, sources: DataFrame, scratch_dir: str | None = None
) -> DataFrame:
    """Find the minimum path ``cost`` from each ``source`` to every other reachable ``target``.

    ``edges`` is a materialized table of ``origin``, ``destination`` and integer ``length``. Ties are
    broken by fewest ``legs``; ``previous`` is the target's predecessor on the path. Runs
    Bellman-Ford relaxation from all sources at once until no path improves.
    """
    edges = broadcast_if_small(edges)
    checkpoint = IterationCheckpoint("chains", scratch_dir)
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    paths = sources.selectExpr(
        "source",
        "source AS target",
        "0L AS cost",
        "0 AS legs",
        "source previous",
        "true improved",
    )
    while True:
        # Repartition first, because the join output is much larger than the checkpointed table.
        paths = relax_paths(paths.repartition(num_partitions, "source"), edges)
        paths, metrics = checkpoint.store_observing(
            paths, expr("any(improved) AS growing")
        )
        if not metrics["growing"]:
            return paths.filter("source <> target").drop("improved")


def find_fastest_paths(legs: DataFrame) -> DataFrame:
    """Return each connected pair's minimum travel time and the fewest legs that achieve it."""
    edges = legs.select(*ROUTE, "leg_seconds").toDF("origin", "destination", "length")
    edges = materialize(edges, "legs")
    return find_shortest_paths(
        edges, edges.selectExpr("origin AS source").distinct()
    ).selectExpr(
        "source AS from_locationid",
        "target AS to_locationid",
        "cost AS travel_seconds",
        "legs",
    )


def travel_time_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate travel times between all locations as shortest paths over the routes of all trips."""
    return find_fastest_paths(build_route_legs(read_trips(spark, data_dir)))
