"""Scalability tests for scan pruning, broadcast limits and shared scratch storage."""

import re

import pytest

from tests.support import assert_same_rows, get_query_plan, setting, sql
from tripmart.network.shortest_paths import relax_paths
from tripmart.operators.joins import BROADCAST_LIMIT_SETTING
from tripmart.queries import discover_queries
from tripmart.runtime import scratch, storage
from tripmart.sources.trip_csv import read_trip_csv
from tripmart.statements import load_sql

QUERIES = discover_queries()


def test_monthly_report_pushes_down_month_filter_and_prunes_columns(spark, small_dir):
    plan = get_query_plan(QUERIES["daily_revenue"](spark, small_dir), "formatted")
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2025-02-01T00:00)" in plan
    assert "LessThan(tpep_pickup_datetime,2025-03-01T00:00)" in plan
    assert (
        "ReadSchema: struct<tpep_pickup_datetime:timestamp_ntz,total_amount:double>"
        in plan
    )


@pytest.mark.parametrize(
    "name", ["busiest_pickup_zones", "top_zones_join_back", "zone_peak_hours"]
)
def test_trips_are_scanned_once_and_aggregated_before_lookup_join(
    spark, small_dir, name
):
    plan = get_query_plan(QUERIES[name](spark, small_dir))
    plan_above_scan, _ = re.split(r"FileScan parquet \[tpep_pickup_datetime", plan)
    assert plan_above_scan.rindex("Join") < plan_above_scan.rindex("partial_")


@pytest.mark.parametrize("path", ["raw", "raw/2019-01.csv"])
def test_raw_lines_are_split_once_without_shuffle(spark, example, path):
    plan = get_query_plan(
        read_trip_csv(spark, f"{example}/{path}").filter("total_amount > 0")
    )
    assert plan.count("split(") == 1
    assert not re.search("NestedLoopJoin|Exchange hashpartitioning", plan)


def test_trip_enrichment_does_not_shuffle(spark, small_dir):
    assert "Exchange hashpartitioning" not in get_query_plan(
        QUERIES["enriched_trips"](spark, small_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "reports/enriched_trips",
        "quality/raw_file_audit",
        "quality/fare_outliers",
        "quality/refund_matching",
        "quality/resend_change_feed",
        "quality/trip_validation",
        "streaming/stream_daily_report",
        "streaming/stream_trip_dedup",
        "streaming/stream_refund_pairs",
        "network/travel_time_matrix",
    ],
)
def test_results_match_reference_with_broadcast_disabled(spark, awkward_dir, name):
    with (
        setting(spark, BROADCAST_LIMIT_SETTING, -1),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        result_df = QUERIES[name.split("/")[1]](spark, awkward_dir)
        assert "Broadcast" not in get_query_plan(result_df)
        assert_same_rows(result_df, sql(awkward_dir, load_sql(name)))


def test_relax_paths_joins_only_improved_paths_with_non_null_keys(spark, tmp_path):
    columns = [
        "id source",
        "id target",
        "0L cost",
        "0 legs",
        "id previous",
        "id = 1 improved",
    ]
    paths_df = scratch.materialize(
        spark.range(9).selectExpr(*columns), "chains", str(tmp_path)
    )
    edges_df = spark.range(9).selectExpr(
        "id AS origin", "id + 1 AS destination", "1L AS length"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = get_query_plan(relax_paths(paths_df, edges_df), "formatted")
    assert re.findall(r"Join type: (\w+)", plan) == ["Inner"]
    assert "EqualTo(improved,true), IsNotNull(target)" in plan


def test_scratch_storage_uses_configured_shared_directory(spark, tmp_path):
    with (
        setting(spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", False),
        setting(spark, scratch.SHARED_FOLDER_SETTING, str(tmp_path)),
    ):
        (file,) = scratch.materialize(spark.range(0, 3, 1, 1), "numbers").inputFiles()
        with scratch.scratch_folder(spark) as temp_dir:
            storage.write_text(spark, f"{temp_dir}/note.txt", "text")
    assert file.startswith(tmp_path.as_uri()) and temp_dir.startswith(str(tmp_path))
    assert storage.exists(spark, file) and not storage.exists(spark, temp_dir)


def test_cluster_does_not_fall_back_to_local_directory(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(scratch, "SHARED_FOLDER_SETTING", "spark.never.set")
    with pytest.raises(RuntimeError, match="all executors share"):
        scratch.get_shared_dir(spark)
