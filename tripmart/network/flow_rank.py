"""PageRank on the trip graph: the stationary distribution of a car following passenger trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide, zeroifnull

from tripmart.operators.joins import materialize_for_join
from tripmart.operators.tally import aggregate_trips
from tripmart.runtime.scratch import IterationCheckpoint
from tripmart.schemas import ROUTE
from tripmart.sources.tables import read_trips

DAMPING_FACTOR = 0.85
RELATIVE_ERROR = 1e-4
ITERATIONS_PER_CHECK = 6


def _build_transitions(trips: DataFrame) -> DataFrame:
    """Compute transition probabilities as each route's ``share`` of trips from its ``origin``.

    Every location gets a self-loop, possibly with share 0, so that no iteration drops it.
    """
    routes = aggregate_trips(trips.dropna(subset=ROUTE), ROUTE, "trip_count")
    with_self_loops = routes.selectExpr(
        """stack(3, pulocationid, dolocationid, trip_count,
                    pulocationid, pulocationid, 0L,
                    dolocationid, dolocationid, 0L) AS (origin, destination, trip_count)"""
    )
    edges = aggregate_trips(with_self_loops, ["origin", "destination"], "trip_count")
    outgoing_trips = F.sum("trip_count").over(Window.partitionBy("origin"))
    share = zeroifnull(try_divide("trip_count", outgoing_trips))
    return edges.select("origin", "destination", share.alias("share"))


def compute_pagerank(
    trips: DataFrame, damping_factor: float = DAMPING_FACTOR
) -> DataFrame:
    """Compute each location's PageRank ``score`` in the trip graph.

    Iterates visits = 1 + damping_factor * inflow, whose solution is proportional to the scores, so
    teleportation and dangling nodes need no global sum. When an iteration changes no location's
    visits by more than r, their relative error is at most r, and that of the scores at most 2 r.
    """
    transitions = materialize_for_join(_build_transitions(trips), "moves")
    ranks = transitions.filter("origin = destination").select(
        col("origin").alias("locationid"), lit(1 / (1 - damping_factor)).alias("visits")
    )
    update_exprs = [
        expr(f"1 + {damping_factor}D * sum(share * visits) AS visits"),
        expr("max(IF(origin = destination, visits, NULL)) AS before"),
    ]
    metric_exprs = [
        expr("max(abs(visits - before)) AS change"),
        expr("avg(visits - before) AS drift"),
        expr("sum(visits) AS total"),
    ]
    checkpoint = IterationCheckpoint("visits")
    while True:
        for _ in range(ITERATIONS_PER_CHECK):
            inflows = ranks.join(transitions, expr("locationid = origin"))
            ranks = inflows.groupBy(expr("destination AS locationid")).agg(
                *update_exprs
            )
        ranks, metrics = checkpoint.store_observing(ranks, *metric_exprs)
        if (metrics["change"] or 0) <= RELATIVE_ERROR / 2.5:
            return ranks.select(
                "locationid", (col("visits") / metrics["total"]).alias("score")
            )
        # The total converges far more slowly than the proportions, so rescale it to its estimated limit.
        ranks = ranks.withColumn(
            "visits", 1 + (col("visits") - 1) / (1 - metrics["drift"])
        )


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's PageRank: its long-run share of visits by a car following trips."""
    return compute_pagerank(read_trips(spark, data_dir))
