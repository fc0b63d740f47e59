"""Tests for month partition isolation, idempotency and failure recovery in sinks."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    assert_same_rows,
    at,
    get_parquet_mtimes,
    create_df,
    get_query_plan,
    collect_rows,
    make_trip,
    write_lines,
)
from tripmart.operators.enrich import with_calendar
from tripmart.periods import Month
from tripmart.plans import corrections, month_loads
from tripmart.plans.report_job import month_filter, read_reports, write_reports
from tripmart.runtime.scratch import unique_name
from tripmart.schemas import (
    BIGINT,
    MONTH,
    MONTH_FIELDS,
    ROUTE_TOTALS,
    RUN_REQUESTS,
    STRING,
    TRIP_RESENDS,
    ZONES,
    schema,
)
from tripmart.sinks import catalog, lookup_database
from tripmart.sinks.month_merge import adding, merge_once, replacing
from tripmart.sinks.month_tables import MonthTable, write_by_month

COUNTS_SCHEMA = schema(MONTH_FIELDS, name=STRING, count=BIGINT)
KEYS = (*MONTH, "name")
JANUARY, FEBRUARY = Month(2025, 1), Month(2025, 2)
EXISTING_ROWS = [(2025, 1, "a", 1), (2025, 2, "a", 2), (2025, 2, None, 3)]


@pytest.fixture
def table(spark, tmp_path):
    return write_by_month(
        create_df(spark, EXISTING_ROWS, COUNTS_SCHEMA), f"{tmp_path}/counts"
    )


def test_read_lists_only_requested_partitions(table):
    assert all(
        FEBRUARY.partition in file for file in table.read([FEBRUARY]).inputFiles()
    )
    assert table.read([Month(2030, 1)]).count() == 0


def test_replace_ignores_rows_outside_target_partitions(spark, table):
    january_mtimes = get_parquet_mtimes(table.folder(JANUARY))
    table.replace(
        create_df(spark, [(2025, 2, "b", 5), (2025, 1, "stray", 9)], COUNTS_SCHEMA),
        [FEBRUARY],
    )
    assert_same_rows(table.read(), [EXISTING_ROWS[0], (2025, 2, "b", 5)])
    assert get_parquet_mtimes(table.folder(JANUARY)) == january_mtimes


def test_replace_with_empty_input_clears_partition(spark, table):
    table.replace(create_df(spark, [], COUNTS_SCHEMA), [FEBRUARY])
    assert collect_rows(table.read()) == EXISTING_ROWS[:1]


def test_overwrite_clears_old_partitions_and_preserves_unrelated_files(spark, table):
    note_path = Path(
        write_lines(Path(table.path) / "_notes/keep.txt", "not part of the table")
    )
    table.overwrite(create_df(spark, [(None, None, "undated", 4)], COUNTS_SCHEMA))
    table.overwrite(create_df(spark, EXISTING_ROWS[:1], COUNTS_SCHEMA))
    assert collect_rows(table.read()) == EXISTING_ROWS[:1] and note_path.exists()


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(4).selectExpr(
        "2025 year", "2 month", "'b' name", "1 DIV id AS count"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, [FEBRUARY])
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert_same_rows(table.read(), EXISTING_ROWS)


@pytest.mark.parametrize("combine, merged", [(adding, 13), (replacing, 10)])
def test_merge_is_idempotent_and_matches_null_keys(spark, table, combine, merged):
    changes_df = create_df(
        spark, [(2025, 2, None, 10), (2025, 3, "c", 1)], COUNTS_SCHEMA
    )
    for _ in range(2):
        merge_once(table, "raw/2025-03.csv", changes_df, combine(KEYS))
    assert_same_rows(
        table.read(), [*EXISTING_ROWS[:2], (2025, 2, None, merged), (2025, 3, "c", 1)]
    )


@pytest.mark.parametrize("next_merge, total", [("first", 12), ("second", 22)])
def test_next_merge_recovers_interrupted_merge(spark, table, next_merge, total):
    class FailingMonthTable(MonthTable):
        def overwrite_months_in(self, df):
            """Fail after clearing the old partition but before writing its replacement."""
            table.replace(create_df(spark, [], COUNTS_SCHEMA), [FEBRUARY])
            raise ConnectionError

    changes_df = create_df(spark, [(2025, 2, "a", 10)], COUNTS_SCHEMA)
    with pytest.raises(ConnectionError):
        merge_once(
            FailingMonthTable(spark, table.path, COUNTS_SCHEMA),
            "first",
            changes_df,
            adding(KEYS),
        )
    merge_once(table, next_merge, changes_df, adding(KEYS))
    assert_same_rows(
        table.read(), [EXISTING_ROWS[0], (2025, 2, "a", total), EXISTING_ROWS[2]]
    )


def test_late_row_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    on_time_trips = [make_trip("2025-01-10 08:00:00"), make_trip("2025-02-10 08:00:00")]
    late_trip = make_trip("2025-02-11 08:00:00", source_file="raw/2025-03.csv")
    arrivals_df = corrections.arrivals(create_df(spark, [*on_time_trips, late_trip]))
    table = corrections.write_on_time_rows(arrivals_df, f"{tmp_path}/routes")
    january_mtimes = get_parquet_mtimes(table.folder(JANUARY))
    corrections.merge_files(table, arrivals_df.filter("late_rows > 0"))
    merged_mtimes = get_parquet_mtimes(tmp_path)
    corrections.merge_files(table, arrivals_df.filter("late_rows > 0"))

    assert (
        get_parquet_mtimes(table.folder(JANUARY)) == january_mtimes
        and get_parquet_mtimes(tmp_path) == merged_mtimes
    )
    assert_same_rows(
        table.read().select("month", "own_rows", "late_rows"), [(1, 1, 0), (2, 1, 1)]
    )
    # Reinitializing the same directory would lose the late rows, which are marked as merged.
    with pytest.raises(PySparkException, match="already exists"):
        corrections.write_on_time_rows(arrivals_df, table.path)


def test_resend_overwrites_only_its_own_partition(spark, tmp_path):
    initial_trips = [make_trip("2025-01-10 08:00:00"), make_trip(pu=1), make_trip(pu=2)]
    table = corrections.write_initial_deliveries(
        create_df(spark, initial_trips), str(tmp_path)
    )
    january_mtimes = get_parquet_mtimes(table.folder(JANUARY))
    delivery = {"source_file": FEBRUARY.file_key, "delivered_at": at("2025-03-05")}
    resent_trips = [
        make_trip(pu=3, **delivery),
        make_trip("2025-01-31 23:59:59", pu=4, **delivery),
    ]
    corrections.overwrite_resent_months(
        table, create_df(spark, resent_trips, TRIP_RESENDS)
    )
    assert_same_rows(table.read().select("month", "pulocationid"), [(1, 1), (2, 3)])
    assert get_parquet_mtimes(table.folder(JANUARY)) == january_mtimes


def test_catalog_load_counts_excluded_rows_and_supports_partition_pruning(
    spark, tmp_path
):
    excluded_trips = [
        make_trip(None),
        make_trip("2025-01-31 23:59:59", source_file=FEBRUARY.file_key),
    ]
    trips_df = create_df(
        spark,
        [make_trip("2025-01-10 08:00:00"), make_trip(), make_trip(), *excluded_trips],
    )
    table = MonthTable(spark, str(tmp_path), ROUTE_TOTALS)
    table_name = unique_name("route_totals")
    excluded_counts = [
        month_loads.load_route_totals(trips_df, m, table, table_name)
        for m in (JANUARY, FEBRUARY)
    ]
    assert excluded_counts == [0, 2]
    assert_same_rows(
        spark.table(table_name).select("month", "trip_count"), [(1, 1), (2, 2)]
    )
    (file,) = catalog.read_month(spark, table_name, FEBRUARY).inputFiles()
    assert FEBRUARY.partition in file


def test_reports_read_only_requested_partition(spark, tmp_path):
    trips = [
        make_trip("2025-01-10 08:00:00"),
        make_trip(),
        make_trip(),
        make_trip("2025-03-10 08:00:00"),
    ]
    table = write_by_month(
        with_calendar(create_df(spark, trips), *MONTH), f"{tmp_path}/trips"
    )
    table_name = unique_name("trips")
    lookup_view = unique_name("lookup")
    catalog.register_all_months(table, table_name)
    create_df(spark, [(1, "North", "Park", "Core")], ZONES).createTempView(lookup_view)
    # Corrupt the other months' files so that the job fails if it reads them.
    for file in (
        get_parquet_mtimes(table.path).keys()
        - get_parquet_mtimes(table.folder(FEBRUARY)).keys()
    ):
        file.write_bytes(bytes(file.stat().st_size))
    write_reports(spark, FEBRUARY, table_name, lookup_view, f"{tmp_path}/reports")
    reports = collect_rows(read_reports(spark, f"{tmp_path}/reports", FEBRUARY))
    assert len(reports) == 5 and ("busiest_locations", "Park", 2.0) in reports
    assert len(month_filter(spark, "unused", FEBRUARY, table_name).collect()) == 2


def test_month_filter_loads_only_requested_partition(spark, small_dir):
    file, *_ = month_filter(spark, small_dir, FEBRUARY).inputFiles()
    table_dir = Path(urlparse(file).path).parents[2]
    assert {str(path.relative_to(table_dir)) for path in table_dir.glob("*/*")} == {
        FEBRUARY.partition
    }


def test_backfill_loads_requested_months_idempotently(spark, tmp_path):
    trips_df = create_df(
        spark,
        [make_trip("2025-01-10 08:00:00"), make_trip(), make_trip(), make_trip(None)],
    )
    run_dates = [date(2025, 2, 1), date(2025, 2, 28), date(2025, 4, 1)]
    requests_df = create_df(spark, enumerate(run_dates), RUN_REQUESTS)
    table = MonthTable(spark, str(tmp_path), month_loads.BACKFILL_SCHEMA)
    for _ in range(2):
        result_df = month_loads.backfill(requests_df, trips_df, table)
    assert_same_rows(
        result_df.select("run_id", "status", "trips_loaded", "rows_left_out"),
        [(0, "loaded", 2, 1), (1, "loaded", 2, 1), (2, "missing", 0, 0)],
    )
    assert collect_rows(table.read().select(*MONTH)) == [(2025, 2)] * 2


def test_lookup_values_round_trip_through_jdbc_catalog(spark):
    table_name = lookup_database.scratch_lookup_table(spark)
    new_rows = [
        (2**40, 'Mill, "Old" ', "Côte \U0001f695" * 1000, None),
        (2, "", "it's", "N/A"),
    ]
    for rows in ([(1, "old", "old", "old")], new_rows):
        assert lookup_database.replace_table(
            create_df(spark, rows, ZONES), table_name
        ) == len(rows)
    assert_same_rows(spark.table(table_name), new_rows)
    assert "JDBC" in get_query_plan(spark.table(table_name))


def test_unreadable_input_leaves_published_lookup_unchanged(spark):
    table_name = lookup_database.scratch_lookup_table(spark)
    published_rows = [(1, "North", "Park", "Core")]
    lookup_database.replace_table(create_df(spark, published_rows, ZONES), table_name)
    with pytest.raises(PySparkException):
        lookup_database.replace_table(
            spark.range(2).selectExpr("1 DIV id AS locationid"), table_name
        )
    assert collect_rows(spark.table(table_name)) == published_rows
