"""Build the four insight dashboard tables from raw trips and the zone file."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripmart.functions.calendar import WEEKDAY, WEEKEND, in_date_range
from tripmart.operators.tally import aggregate_grouping_sets
from tripmart.periods import INSIGHT_MONTH, DateRange, Month
from tripmart.reports import insights
from tripmart.runtime.scratch import materialize, scratch_path
from tripmart.runtime.session import map_concurrently, run_concurrently
from tripmart.schemas import PICKUP, ROUTE
from tripmart.sources.line_archive import ZONE_FILE_KEY, restored_month
from tripmart.sources.trip_csv import read_trip_csv
from tripmart.sources.zone_csv import read_zone_csv


def compute_insight_aggregates(trips: DataFrame) -> list[DataFrame]:
    """Compute daily aggregates by hour, by pickup and by dropoff location in a single pass."""
    grouping_sets = [("trip_date", key) for key in ("hour", *ROUTE)]
    return aggregate_grouping_sets(trips, grouping_sets, "trip_count", "revenue_cents")


def build_insight_tables(
    aggregates: Sequence[DataFrame], zones: DataFrame
) -> dict[str, DataFrame]:
    """Build the four dashboard tables, keyed by name, from ``compute_insight_aggregates``."""
    by_hour, by_pickup, by_dropoff = aggregates
    return {
        "heatmap": insights.weekday_hour_matrix(by_hour),
        "top_revenue": insights.highest_revenue_zones(by_pickup, zones),
        "daily_borough": insights.trips_per_day_and_destination(by_dropoff, zones),
        "day_type": insights.busiest_zones_by_day_type(
            by_pickup, zones, named_only=True
        ),
    }


def write_insights(
    spark: SparkSession,
    trip_path: str,
    zone_path: str,
    date_range: DateRange,
    output_path: str,
) -> dict[str, DataFrame]:
    """Write each insight table for ``date_range`` to ``<output_path>/<name>`` and read it back."""
    aggregates, zones = run_concurrently(
        spark,
        lambda: compute_insight_aggregates(
            read_trip_csv(spark, trip_path).filter(in_date_range(PICKUP, date_range))
        ),
        lambda: materialize(read_zone_csv(spark, zone_path), "zones"),
    )
    tables = build_insight_tables(aggregates, zones)

    def write_table(name: str) -> tuple[str, DataFrame]:
        path = f"{output_path}/{name}"
        tables[name].write.mode("overwrite").parquet(path)
        return name, spark.read.schema(tables[name].schema).parquet(path)

    return dict(map_concurrently(spark, write_table, tables))


def build_chart_series(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the four tables in long format: ``insight``, ``label``, ``series`` and ``value``."""
    hours = {name: str(hour) for hour, name in enumerate(insights.HOUR_COLUMNS)}
    day_types = {"weekday": WEEKDAY, "weekend": WEEKEND}

    def unpivot_table(
        name: str, label_col: str, series_names: dict[str, str]
    ) -> DataFrame:
        renamed_df = tables[name].withColumnsRenamed(series_names)
        return renamed_df.unpivot(
            label_col, list(series_names.values()), "series", "value"
        )

    chart_data = {
        "heatmap": unpivot_table("heatmap", "day_of_week", hours).dropna(
            subset="value"
        ),
        "top_revenue": tables["top_revenue"].select(
            "pu_zone", lit(None), "total_revenue"
        ),
        "daily_borough": tables["daily_borough"].select(
            "daily_date", "do_borough", "trip_count"
        ),
        "day_type": unpivot_table("day_type", "pu_zone", day_types),
    }
    series_dfs = [
        df.toDF("label", "series", "value").selectExpr(
            f"'{name}' AS insight",
            "label",
            "string(series) AS series",
            "double(value) AS value",
        )
        for name, df in chart_data.items()
    ]
    return reduce(DataFrame.union, series_dfs)


def insight_dashboard(
    spark: SparkSession, data_dir: str, month: Month = INSIGHT_MONTH
) -> DataFrame:
    """Run the insight job on a month's archived CSV file and the archived zone file."""
    output_path = scratch_path(spark, "insights")
    with restored_month(spark, data_dir, month) as root:
        trip_path = f"{root}/{month.file_key}"
        zone_path = f"{root}/{ZONE_FILE_KEY}"
        return build_chart_series(
            write_insights(spark, trip_path, zone_path, month.days, output_path)
        )
