"""Fleet rebalancing: planning the empty drives that move cars back to where demand is.

Shortest paths are computed from every location with a surplus. An auction then assigns the surplus
cars to locations with a shortage, and the assignments are traced along their paths into edge flows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, greatest, least, lit, zeroifnull

from tripmart.functions.amounts import from_hundredths, to_hundredths
from tripmart.network.auction import assign_cars
from tripmart.network.shortest_paths import find_shortest_paths
from tripmart.operators.quantiles import MEDIAN, exact_quantiles
from tripmart.periods import REPORT_MONTH, Month
from tripmart.runtime.scratch import IterationCheckpoint, materialize, scratch_folder
from tripmart.schemas import ROUTE
from tripmart.sources.tables import read_trips

# The plan's mileage is guaranteed to be within this factor of the optimum.
MAX_COST_RATIO = 1.04

_EDGE_KEYS = ["origin", "destination"]


def _build_edges(trips: DataFrame) -> DataFrame:
    """Build edges in both directions with median ``length`` and net flow to origin (``brought``)."""
    valid_trips = trips.filter(
        "pulocationid <> dolocationid AND trip_distance > 0"
    ).withColumns(
        {
            "low": least(*ROUTE),
            "high": greatest(*ROUTE),
            "miles": to_hundredths("trip_distance"),
        }
    )
    flow_to_low = {"to_low": expr("IF(dolocationid = low, 1, -1)")}
    return exact_quantiles(
        valid_trips, ["low", "high"], "miles", {"length": MEDIAN}, flow_to_low
    ).selectExpr(
        "stack(2, low, high, to_low, high, low, -to_low) AS (origin, destination, brought)",
        "length",
    )


def _compute_edge_flows(
    assignments: DataFrame, paths: DataFrame, scratch_dir: str
) -> DataFrame:
    """Sum cars per edge by backtracking each assignment from target to source, one edge at a time."""
    checkpoint = IterationCheckpoint("drives", scratch_dir)
    last_edges = paths.selectExpr(
        "source", "previous AS origin", "target AS destination"
    )
    flows = assignments.filter("cars > 0").selectExpr(
        "source", "target AS destination", "cars"
    )
    flows = flows.join(last_edges, ["source", "destination"]).withColumn(
        "latest", lit(True)
    )
    while True:
        is_unfinished = expr("latest AND origin <> source")
        flows, metrics = checkpoint.store_observing(
            flows, bool_or(is_unfinished).alias("unfinished")
        )
        if not metrics["unfinished"]:
            return flows.groupBy(_EDGE_KEYS).agg(F.sum("cars").alias("cars"))
        frontier = flows.filter(is_unfinished).selectExpr(
            "source", "origin AS destination", "cars"
        )
        frontier = frontier.join(last_edges, ["source", "destination"])
        flows = flows.withColumn("latest", lit(False)).unionByName(
            frontier.withColumn("latest", lit(True))
        )


def empty_drives(trips: DataFrame, allowed_ratio: float = MAX_COST_RATIO) -> DataFrame:
    """Compute the ``cars`` to send along each directed edge to balance all locations.

    The search stops only when linear programming duality proves that the mileage is within a factor
    of ``allowed_ratio`` of the optimum. A ratio of 1 gives an optimal plan.
    """
    if allowed_ratio < 1:
        raise ValueError("no plan is shorter than the shortest")
    with scratch_folder(trips.sparkSession) as scratch_dir:
        edges = materialize(_build_edges(trips), "links", scratch_dir)
        balances = edges.groupBy("origin").agg(F.sum("brought").alias("surplus"))
        sources = balances.filter("surplus > 0").toDF("source", "surplus")
        targets = balances.filter("surplus < 0").selectExpr(
            "origin target", "-surplus shortage"
        )
        paths = find_shortest_paths(
            edges.drop("brought"), sources.select("source"), scratch_dir
        )
        pairs = paths.join(sources, "source").join(targets, "target")
        flows = _compute_edge_flows(
            assign_cars(pairs, allowed_ratio, scratch_dir), paths, scratch_dir
        )
        plan = edges.join(flows, _EDGE_KEYS, "left").select(
            col("origin").alias("from_locationid"),
            col("destination").alias("to_locationid"),
            from_hundredths("length").alias("miles"),
            zeroifnull("cars").alias("cars"),
        )
        return materialize(plan, "empty_drives")


def fleet_rebalancing_plan(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Plan the empty drives that offset a month's net flow of cars at near-minimum mileage."""
    return empty_drives(read_trips(spark, data_dir, month.days))
