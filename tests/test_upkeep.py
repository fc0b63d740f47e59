"""Tests that the release gate and compaction preserve stored trips across reruns and failures."""

from datetime import timedelta
from itertools import pairwise
from math import ceil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    at,
    get_parquet_mtimes,
    create_df,
    collect_rows,
    sql,
    make_trip,
    write_data_dir,
)
from tripmart.plans import compaction
from tripmart.plans.release_gate import ReleaseGate
from tripmart.schemas import PICKUP, TRIP_RESENDS, TRIPS
from tripmart.sinks.month_tables import MonthTable

SOURCE_FILE = "raw/2025-02.csv"
OUT_OF_MONTH_TRIP = make_trip("2025-01-31 23:59:59", source_file=SOURCE_FILE)


def delivery(day, trip_count):
    delivered_at = day and at(f"2025-03-{day:02d}")
    return [
        trip | {"delivered_at": delivered_at}
        for trip in [*[make_trip()] * trip_count, OUT_OF_MONTH_TRIP]
    ]


def handle(gate, *rows):
    gate.handle(create_df(gate.spark, rows, TRIP_RESENDS))


def test_undersized_deliveries_are_held_and_never_used_as_baseline(spark, tmp_path):
    gate = ReleaseGate(spark, str(tmp_path))
    january_trip = make_trip("2025-01-10 08:00:00")
    handle(gate, january_trip, *delivery(None, 100))
    january_mtimes = get_parquet_mtimes(tmp_path / "published/year=2025/month=1")
    rows = [*delivery(1, 89), *delivery(2, 85), *delivery(4, 90), *delivery(5, 0)]
    handle(gate, *rows)
    mtimes = get_parquet_mtimes(tmp_path)
    handle(gate, january_trip, *rows)

    assert (
        get_parquet_mtimes(tmp_path) == mtimes
        and january_mtimes.items() <= mtimes.items()
    )
    decisions_df = (
        gate.decisions()
        .filter(f"source_file = '{SOURCE_FILE}'")
        .orderBy("delivered_at")
    )
    assert [row[2:] for row in collect_rows(decisions_df)] == [
        (100, 0, "published", 100, 1200.0),
        (89, 100, "held", 100, 1200.0),
        (85, 100, "held", 100, 1200.0),
        (90, 100, "published", 90, 1080.0),
        (0, 90, "held", 90, 1080.0),
    ]
    held_rows = [*delivery(1, 89), *delivery(2, 85), *delivery(5, 0)]
    assert_same_rows(gate.held(), create_df(spark, held_rows, TRIP_RESENDS))
    # An out-of-order delivery must not overwrite a newer one.
    handle(gate, *delivery(3, 200))
    assert_same_rows(gate.published.read().groupBy("month").count(), [(1, 1), (2, 90)])


def test_release_gate_retry_after_failure_writes_no_duplicates(spark, tmp_path):
    class FailingReleaseGate(ReleaseGate):
        def _publish(self, df):
            super()._publish(df)
            raise ConnectionError

    rows = [*delivery(None, 10), *delivery(1, 4)]
    gate = ReleaseGate(spark, str(tmp_path), 50)
    with pytest.raises(ConnectionError):
        handle(FailingReleaseGate(spark, gate.path, 50), *rows)
    handle(gate, *rows)
    tables = (gate.published.read(), gate.held(), gate.decisions())
    assert [table.count() for table in tables] == [10, 5, 2]


@pytest.fixture
def loads():
    """Return three loads that each span February, with a third of its trips at one timestamp."""
    hourly_trips = [
        make_trip(at("2025-02-01") + timedelta(hours=n)) for n in range(120)
    ]
    rows = [
        *hourly_trips,
        *[make_trip()] * 60,
        *[make_trip(None)] * 3,
        make_trip("2025-01-10 08:00:00"),
    ]
    return [rows[start::3] for start in range(3)]


@pytest.fixture
def table(spark, tmp_path, loads):
    table = compaction.trip_table(spark, f"{tmp_path}/trips")
    for load in loads:
        compaction.append_trips(table, create_df(spark, load).coalesce(2))
    return table


def test_compacts_only_fragmented_partitions_into_time_clustered_files(
    spark, table, loads
):
    january_mtimes = get_parquet_mtimes(f"{table.path}/year=2025/month=1")
    assert compaction.compact(table, max_rows=25) == 2
    mtimes = get_parquet_mtimes(table.path)
    assert compaction.compact(table, max_rows=25) == 0

    assert (
        get_parquet_mtimes(table.path) == mtimes
        and january_mtimes.items() <= mtimes.items()
    )
    assert_same_rows(
        table.read().select(*TRIPS.names), create_df(spark, sum(loads, []))
    )
    february_files = get_parquet_mtimes(f"{table.path}/year=2025/month=2")
    pickups_per_file = sorted(
        pq.read_table(file)[PICKUP].to_pylist() for file in february_files
    )
    assert len(pickups_per_file) <= 2 * ceil(180 / 25) and all(
        0 < len(pickups) <= 25 for pickups in pickups_per_file
    )
    assert all(
        max(earlier) <= min(later) for earlier, later in pairwise(pickups_per_file)
    )
    assert len(list(Path(table.path).glob("year=__*/*/*.parquet"))) == 1


def test_empty_file_triggers_compaction(spark, table):
    compaction.compact(table)
    create_df(spark, []).write.mode("append").parquet(f"{table.path}/year=2025/month=1")
    assert compaction.compact(table) == 1
    assert len(get_parquet_mtimes(f"{table.path}/year=2025/month=1")) == 1


def test_interrupted_compaction_is_recovered_before_next_append(
    spark, table, loads, monkeypatch
):
    def delete_february_and_fail(*_, **__):
        """Fail after clearing the old partition but before writing its replacement."""
        for file in Path(table.path).glob("year=2025/month=2/*.parquet"):
            file.unlink(missing_ok=True)
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(compaction, "write_partitions", delete_february_and_fail)
        compaction.compact(table)
    compaction.append_trips(table, create_df(spark, loads[0]))
    assert_same_rows(
        table.read().select(*TRIPS.names), create_df(spark, sum(loads, loads[0]))
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_compaction_preserves_all_trips_in_one_file_per_month(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected_sql = f"""SELECT year({PICKUP}), month({PICKUP}), count(*),
                          sum(total_amount::DECIMAL(18, 2))::DOUBLE, count(DISTINCT source_file),
                          1, count(*)
                   FROM trips GROUP BY ALL"""
    assert_same_rows(
        compaction.trip_table_compaction(spark, data_dir), sql(data_dir, expected_sql)
    )


def test_compaction_handles_duplicates_and_nulls_in_three_table_reads(
    spark, tmp_path, monkeypatch
):
    null_amount_trip = make_trip("2025-01-10 08:00:00", total_amount=None)
    refund = make_trip(total_amount=-0.1, source_file="raw/2025-03.csv")
    data_dir = write_data_dir(
        tmp_path,
        trips=[make_trip(), make_trip(), refund, null_amount_trip, make_trip(None)],
    )
    original_read, read_paths = MonthTable.read, []

    def spy_read(table):
        read_paths.append(table.path)
        return original_read(table)

    monkeypatch.setattr(MonthTable, "read", spy_read)
    assert_same_rows(
        compaction.trip_table_compaction(spark, data_dir),
        [
            (2025, 1, 1, None, 1, 1, 1),
            (2025, 2, 3, 23.9, 2, 1, 3),
            (None, None, 1, 12.0, 1, 1, 1),
        ],
    )
    assert len(read_paths) == 3


def test_uninterrupted_compaction_does_not_count_staged_rows(table, monkeypatch):
    df_class, collected_files = type(table.read()), []
    original_collect = df_class.collect

    def spy_collect(df):
        collected_files.extend(df.inputFiles())
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", spy_collect)
    assert compaction.compact(table) == 2
    assert collected_files and not any(
        "/_compaction/" in file for file in collected_files
    )
