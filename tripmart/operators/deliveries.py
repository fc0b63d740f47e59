"""Selection of the latest delivery when a monthly file is delivered more than once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.joins import materialize_for_join


def get_latest_deliveries(resends: DataFrame) -> DataFrame:
    """Return the latest ``delivered_at`` per resent ``source_file``, materialized for joining."""
    latest = resends.groupBy("source_file").agg(
        F.max("delivered_at").alias("delivered_at")
    )
    return materialize_for_join(latest, "deliveries")
