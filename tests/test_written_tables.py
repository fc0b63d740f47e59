"""Tests for the tables that queries write, verified by reading them back without Spark."""

from datetime import date

import pyarrow.dataset as ds
import pytest

from tests.support import (
    assert_same_rows,
    collect_rows,
    setting,
    make_trip,
    write_data_dir,
)
from tripmart.estimates.sampling import sampled_report_preview
from tripmart.estimates.sketches import approx_distinct_routes
from tripmart.quality.repeats import trip_dedup
from tripmart.quality.validation import trip_validation
from tripmart.reports.flows import dashboard_cube
from tripmart.runtime.scratch import SHARED_FOLDER_SETTING
from tripmart.schemas import CORE_COLUMNS, TRIPS

JANUARY = make_trip("2025-01-10 08:00:00")
FEBRUARY = make_trip()
INVALID_TRIP = make_trip(
    "2025-02-04 08:00:00", do=1, trip_distance=0.0, store_and_fwd_flag=" n"
)
ZONES = [(1, "North", "Park", "Core"), (2, "South", "Quay", "Core")]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs a query on trips and returns its result and sole output dir."""

    def run_query(query, trips):
        data_dir = write_data_dir(tmp_path / "data", trips=trips, zone_lookup=ZONES)
        with (
            setting(spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", False),
            setting(spark, SHARED_FOLDER_SETTING, str(tmp_path / "shared")),
        ):
            result_df = query(spark, data_dir)
        (output_dir,) = tmp_path.glob("shared/*/*")
        assert all(
            file.startswith(output_dir.as_uri()) for file in result_df.inputFiles()
        )
        return result_df, output_dir

    return run_query


def read_stored_rows(path, columns=None):
    return collect_rows(ds.dataset(path).to_table(columns and list(columns)))


def partitions(table_dir):
    return {
        str(file.parent.relative_to(table_dir)) for file in table_dir.rglob("*.parquet")
    }


def values(trip, columns=TRIPS.names):
    return tuple(trip[name] for name in columns)


def test_validation_writes_valid_and_quarantined_rows_by_month_with_verdict(run):
    _, output_dir = run(trip_validation, [JANUARY, FEBRUARY, FEBRUARY, INVALID_TRIP])
    expected = {
        "table=valid/year=2025/month=1": [(*values(JANUARY), "valid")],
        "table=valid/year=2025/month=2": [(*values(FEBRUARY), "valid")] * 2,
        "table=quarantine/year=2025/month=2": [(*values(INVALID_TRIP), "bad_distance")],
    }
    columns = [*TRIPS.names, "verdict"]
    assert {
        name: read_stored_rows(output_dir / name, columns)
        for name in partitions(output_dir)
    } == expected


def test_dedup_writes_each_record_once_in_one_file_per_month(run):
    _, output_dir = run(trip_dedup, [JANUARY, FEBRUARY, INVALID_TRIP, FEBRUARY])
    assert partitions(output_dir) == {"year=2025/month=1", "year=2025/month=2"}
    assert len(list(output_dir.rglob("*.parquet"))) == 2
    assert_same_rows(
        read_stored_rows(output_dir / "year=2025/month=2", [*CORE_COLUMNS, "copies"]),
        [
            (*values(FEBRUARY, CORE_COLUMNS), 2),
            (*values(INVALID_TRIP, CORE_COLUMNS), 1),
        ],
    )


def test_cube_is_written_to_month_partition(run):
    result_df, output_dir = run(dashboard_cube, [JANUARY, FEBRUARY, INVALID_TRIP])
    assert partitions(output_dir) == {"year=2025/month=2"}
    assert (15, None, None, None, None, 2, 24.0, 10.0) in read_stored_rows(output_dir)
    assert_same_rows(result_df, read_stored_rows(output_dir))


def test_preview_uses_stored_sample_of_unmodified_rows(run):
    result_df, output_dir = run(
        sampled_report_preview, [JANUARY, FEBRUARY, INVALID_TRIP] * 500
    )
    sample = read_stored_rows(output_dir)
    assert (
        set(sample) == {values(FEBRUARY), values(INVALID_TRIP)}
        and 70 <= len(sample) <= 130
    )
    assert sum(row[1] for row in collect_rows(result_df)) == 10 * len(sample)


def test_distinct_route_counts_use_one_stored_sketch_per_day(run):
    result_df, output_dir = run(
        approx_distinct_routes, [JANUARY, FEBRUARY, FEBRUARY, INVALID_TRIP]
    )
    daily_counts = [
        (date(2025, 1, 10), 1),
        (date(2025, 2, 3), 2),
        (date(2025, 2, 4), 1),
    ]
    assert_same_rows(
        read_stored_rows(output_dir, ["trip_date", "trip_count"]), daily_counts
    )
    assert {("2025", 4, 2), ("2025-01", 1, 1), ("2025-02", 3, 2)} < set(
        collect_rows(result_df)
    )
