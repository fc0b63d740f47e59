"""Balancing of one month's origin-destination matrix to the next month's marginal totals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from tripmart.functions.calendar import in_date_range
from tripmart.periods import REPORT_MONTH, Month
from tripmart.runtime.scratch import IterationCheckpoint
from tripmart.schemas import PICKUP, ROUTE
from tripmart.sources.tables import read_trips

NUM_ITERATIONS = 20
CHECKPOINT_INTERVAL = 5


def _build_route_matrix(trips: DataFrame, month: Month) -> DataFrame:
    """Return the prior month's routes with both months' counts and the marginals for ``month``."""
    previous_month = month.shifted(-1)
    in_month = in_date_range(PICKUP, month.days)
    routes = (
        trips.filter(in_date_range(PICKUP, previous_month.through(month)))
        .dropna(subset=ROUTE)
        .groupBy(*ROUTE)
        .agg(
            count_if(~in_month).alias("base_trips"),
            count_if(in_month).alias("actual_trips"),
        )
    )
    total = F.sum("actual_trips")
    marginals = {
        f"{location_col}_target": total.over(Window.partitionBy(location_col))
        for location_col in ROUTE
    }
    return routes.withColumns(marginals).filter("base_trips > 0")


def estimate_route_trips(
    trips: DataFrame, month: Month, num_iterations: int = NUM_ITERATIONS
) -> DataFrame:
    """Estimate trips in ``month`` on the prior month's routes, assuming only the marginals changed.

    Uses iterative proportional fitting: each iteration scales each pickup location's routes to its
    pickup total in ``month``, then each dropoff location's routes to its dropoff total.
    """
    routes = _build_route_matrix(trips, month).withColumn(
        "expected_trips", expr("double(base_trips)")
    )
    scaling_exprs = [expr(f"""zeroifnull(try_divide(
                expected_trips * {location_col}_target, sum(expected_trips) OVER (PARTITION BY {location_col})
            ))""") for location_col in ROUTE]
    checkpoint = IterationCheckpoint("route_matrix")
    for iteration in range(num_iterations):
        if iteration % CHECKPOINT_INTERVAL == 0:
            routes = checkpoint.store(routes)
        for scaling_expr in scaling_exprs:
            routes = routes.withColumn("expected_trips", scaling_expr)
    return routes.select(*ROUTE, "base_trips", "actual_trips", "expected_trips")


def route_matrix_balancing(
    spark: SparkSession, data_dir: str, month: Month = REPORT_MONTH
) -> DataFrame:
    """Return a month's actual trips per route alongside estimates based on the prior month."""
    return estimate_route_trips(read_trips(spark, data_dir), month)
