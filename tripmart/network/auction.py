"""Auction algorithm with cost scaling that assigns surplus cars to locations with a shortage.

The state is a single table with one row per ``source`` and ``target``: the ``cost`` per car, the
source's ``surplus``, the target's ``shortage`` and ``price``, and the ``cars`` assigned so far. In
each round, sources bid for the targets with the lowest cost plus price, and targets accept the
highest bids. Each phase uses one window, so a task never holds more than one location's row or
column of the cost matrix.

Based on Bertsekas and Castañón, "The auction algorithm for the transportation problem" (1989).
"""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from tripmart.runtime.scratch import IterationCheckpoint

ROUNDS_PER_CHECK = 5
# The bid increment (epsilon) starts at about this fraction of the mean cost per car, then shrinks.
# Increments are powers of two so that their floating-point sums are exact.
INITIAL_STEP_FRACTION = 0.5
STEP_DIVISOR = 4

_STATIC_COLUMNS = ("source", "target", "cost", "surplus", "shortage")
_SOURCE_WINDOW = (
    "PARTITION BY source ORDER BY outlay, target ROWS BETWEEN UNBOUNDED PRECEDING"
)
_TARGET_WINDOW = (
    "PARTITION BY target ORDER BY bid DESC, source ROWS BETWEEN UNBOUNDED PRECEDING"
)
_BEFORE = "AND 1 PRECEDING"
_ALL = "AND UNBOUNDED FOLLOWING"


def _with_demand(pairs: DataFrame, assigned_expr: str) -> DataFrame:
    """Add ``outlay`` (cost plus price) and ``wanted`` (the source's demand for the target).

    Each source keeps the cars in ``assigned_expr`` and allocates the rest by lowest ``outlay``.
    """
    unassigned = f"surplus - sum({assigned_expr}) OVER ({_SOURCE_WINDOW} {_ALL})"
    cheaper_capacity = (
        f"zeroifnull(sum(shortage - {assigned_expr}) OVER ({_SOURCE_WINDOW} {_BEFORE}))"
    )
    demand = f"least({assigned_expr} + greatest({unassigned} - {cheaper_capacity}, 0), shortage)"
    return pairs.selectExpr("*", "cost + price AS outlay").selectExpr(
        "*", f"{demand} AS wanted"
    )


def _run_bidding_round(pairs: DataFrame, epsilon: float) -> DataFrame:
    """Run one auction round, updating assignments and prices.

    A source bids up to the outlay of its best alternative with spare capacity, plus ``epsilon``.
    """
    best, second_best = (
        f"nth_value(IF(wanted < shortage, outlay, NULL), {rank}) IGNORE NULLS"
        f" OVER ({_SOURCE_WINDOW} {_ALL})"
        for rank in (1, 2)
    )
    best_alternative = (
        f"IF(wanted < shortage AND outlay = {best}, {second_best}, {best})"
    )
    bid = f"greatest(coalesce({best_alternative}, outlay) - cost + {epsilon!r}D, price)"
    higher_bid_demand = f"zeroifnull(sum(wanted) OVER ({_TARGET_WINDOW} {_BEFORE}))"
    clearing_price = f"max(IF(wanted > 0 AND wanted >= room, bid, NULL)) OVER ({_TARGET_WINDOW} {_ALL})"
    return (
        _with_demand(pairs, "cars")
        .selectExpr(*_STATIC_COLUMNS, "price", "wanted", f"{bid} AS bid")
        .selectExpr("*", f"greatest(shortage - {higher_bid_demand}, 0) AS room")
        .selectExpr(
            *_STATIC_COLUMNS,
            "least(wanted, room) cars",
            f"coalesce({clearing_price}, price) price",
        )
    )


def _compute_cost_and_bound(pairs: DataFrame) -> Row:
    """Return the ``total`` cost, a lower ``bound`` on the optimal cost and the ``fleet`` size.

    Only valid when all cars or none are assigned. The bound is the dual objective value: the
    sources' minimum outlay at current prices, minus all prices paid.
    """
    return (
        _with_demand(pairs, "0")
        .selectExpr(
            "zeroifnull(sum(cars * double(cost))) AS total",
            "zeroifnull(sum(wanted * outlay - cars * price)) AS bound",
            "zeroifnull(sum(wanted)) AS fleet",
        )
        .first()
    )


def assign_cars(pairs: DataFrame, allowed_ratio: float, scratch_dir: str) -> DataFrame:
    """Assign ``cars`` to cover all shortages, within ``allowed_ratio`` times the optimal cost.

    Costs must be integers. Within each connected component, every source-target pair must be
    present and total surplus must equal total shortage. Only aggregates are collected to the driver.
    """
    checkpoint = IterationCheckpoint("auction", scratch_dir)
    pairs = checkpoint.store(
        pairs.selectExpr(*_STATIC_COLUMNS, "0L AS cars", "0D AS price")
    )
    initial_stats = _compute_cost_and_bound(pairs)
    lower_bound = initial_stats.bound
    mean_cost = initial_stats.bound / max(initial_stats.fleet, 1)
    epsilon = 2.0 ** math.floor(math.log2(max(mean_cost * INITIAL_STEP_FRACTION, 1)))
    while True:
        for _ in range(ROUNDS_PER_CHECK):
            pairs = _run_bidding_round(pairs, epsilon)
        pairs, metrics = checkpoint.store_observing(
            pairs, expr("zeroifnull(sum(cars)) AS placed")
        )
        if metrics["placed"] == initial_stats.fleet:
            stats = _compute_cost_and_bound(pairs)
            lower_bound = max(lower_bound, stats.bound)
            if stats.total <= allowed_ratio * math.ceil(lower_bound):
                return pairs.select("source", "target", "cars")
            pairs = pairs.withColumn("cars", expr("0L"))
            epsilon = epsilon / STEP_DIVISOR
