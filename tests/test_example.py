"""End-to-end CLI tests against hand-computed results for the example dataset."""

import json
from datetime import date
from os.path import relpath

import pytest

from tests.support import (
    assert_same_rows,
    at,
    create_df,
    collect_rows,
    make_trip,
    write_data_dir,
)
from tripmart.cli import main
from tripmart.periods import Month
from tripmart.plans.report_job import read_reports
from tripmart.queries import bind_month, discover_queries
from tripmart.runtime.scratch import unique_name
from tripmart.sinks.record_store import RecordStore

JANUARY = Month(2019, 1)
TRIPS_PER_DAY = {5: 1, 6: 1, 7: 2, 8: 2, 12: 1, 13: 1, 31: 1}
REVENUE_PER_DAY = {5: 6.0, 6: 9.5, 7: 36.0, 8: 0.0, 12: 13.0, 13: 13.0, 31: 8.0}
REPORTS = {
    "total_trips_per_day": {
        f"2019-01-{day:02d}": n for day, n in TRIPS_PER_DAY.items()
    },
    "total_revenue_per_day": {
        f"2019-01-{day:02d}": n for day, n in REVENUE_PER_DAY.items()
    },
    "hourly_trip_distribution": {"0": 1, "8": 2, "12": 1, "17": 3, "23": 2},
    "average_fare_by_payment": {"1": 8.25, "2": 20.0, "3": -4.0, None: 7.0},
    "busiest_locations": {"Market": 3, "Airport": 2, "Docks": 2},
}
REPORT_ROWS = [
    (name, *point) for name, points in REPORTS.items() for point in points.items()
]


def run(*command, **options):
    main(
        [
            *command,
            *[f"--{name.replace('_', '-')}={value}" for name, value in options.items()],
        ]
    )


def test_monthly_run_and_report_job(spark, example, tmp_path, capsys):
    database = unique_name("rides")
    inputs = {
        "raw_root": example,
        "zone_file": example / "zones.csv",
        "run_date": "2019-01-15",
    }
    run("run-month", warehouse=relpath(tmp_path / "house"), database=database, **inputs)

    summary = json.loads(capsys.readouterr().out)
    counts = {"accepted": 9, "other_month": 2, "no_pickup": 1, "malformed": 0}
    assert (summary["store_trips"], summary["publish_lookup"]) == (counts, {"zones": 6})
    assert_same_rows(
        read_reports(spark, f"{tmp_path}/house/reports", JANUARY), REPORT_ROWS
    )

    tables = {
        "trip_table": f"{database}.trips",
        "lookup_table": f"{database}.taxi_zone_lookup",
    }
    run("reports", month=JANUARY, output=tmp_path / "again", **tables)
    assert_same_rows(read_reports(spark, f"{tmp_path}/again", JANUARY), REPORT_ROWS)


def test_route_totals_keep_out_of_month_trips_and_overwrite_output(
    spark, example, tmp_path
):
    for month in ("2019-02", "2019-01"):
        run(
            "route-totals",
            input=example / f"raw/{month}.csv",
            output=tmp_path / "routes",
        )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/routes"),
        [
            (2, 2, 1, 1.5, 7.0, 2008, 12),
            (1, 2, 2, 3.0, 36.0, 2019, 1),
            (1, 3, 0, 1.0, 6.0, 2019, 1),
            (2, 1, 2, 2.75, 17.5, 2019, 1),
            (4, 5, 1, 2.0, 13.0, 2019, 1),
            (5, 4, 1, 2.0, 13.0, 2019, 1),
            (99, 1, 1, 1.0, 5.0, 2019, 1),
            (99, 99, 1, None, -5.0, 2019, 1),
            (1, 2, 1, 9.0, 33.0, 2019, 2),
            (1, 4, 1, 2.0, 3.5, None, None),
        ],
    )


def test_insights(spark, example, tmp_path):
    inputs = {"input": example / "raw/2019-01.csv", "zone_file": example / "zones.csv"}
    run("insights", first="2019-01-01", last="2019-01-31", output=tmp_path, **inputs)

    def read_rows(name):
        return collect_rows(spark.read.parquet(f"{tmp_path}/{name}"))

    cells = {
        (row[1], hour): n
        for row in read_rows("heatmap")
        for hour, n in enumerate(row[2:])
        if n
    }
    assert cells == {
        ("Monday", 8): 2,
        ("Tuesday", 17): 2,
        ("Thursday", 23): 1,
        ("Saturday", 17): 1,
        ("Saturday", 23): 1,
        ("Sunday", 0): 1,
        ("Sunday", 12): 1,
    }
    assert read_rows("top_revenue") == [
        ("Market", 42),
        ("Docks", 26),
        ("Airport", 17.5),
        (None, 0),
    ]
    assert read_rows("day_type") == [
        ("Market", 2, 1, 3),
        ("Airport", 1, 1, 2),
        ("Docks", 0, 2, 2),
    ]
    assert_same_rows(
        read_rows("daily_borough"),
        [
            ("2019-01-05", 6, "North", 1),
            ("2019-01-06", 7, "Centre", 1),
            ("2019-01-07", 1, "East", 2),
            ("2019-01-08", 2, "Centre", 1),
            ("2019-01-08", 2, None, 1),
            ("2019-01-12", 6, "East", 1),
            ("2019-01-13", 7, "East", 1),
            ("2019-01-31", 4, "Centre", 1),
        ],
    )


def test_publish_lookup_converts_placeholders_to_nulls(spark, example):
    table = unique_name("zones")
    for _ in range(2):
        run("publish-lookup", zone_file=example / "zones.csv", lookup_table=table)
    zones = sorted(collect_rows(spark.table(table)))
    assert len(zones) == 6
    assert zones[-1] == (265, "Unknown", None, None)


def test_ingest_loads_or_quarantines_every_record(spark, example, tmp_path):
    for _ in range(2):
        run("ingest", raw_root=example, output=tmp_path / "records")
    store = RecordStore(spark, f"{tmp_path}/records")
    assert_same_rows(store.trips.read().groupBy("month").count(), [(1, 9), (2, 1)])
    assert_same_rows(
        store.quarantine.read().selectExpr(
            "source_file", "reason", "left(raw_text, 9)"
        ),
        [
            ("raw/2019-01.csv", "other_month", "1,2019-02"),
            ("raw/2019-01.csv", "other_month", "2,2008-12"),
            ("raw/2019-01.csv", "no_pickup", "1,,2019-0"),
            ("raw/2019-02.csv", "other_month", "1,2019-01"),
            ("raw/2019-02.csv", "malformed", "1,cut off"),
        ],
    )


def test_stream_ingest_processes_each_new_file_exactly_once(spark, example, tmp_path):
    store = RecordStore(spark, f"{tmp_path}/job/records")
    landing_dir = tmp_path / "landing/raw"
    landing_dir.mkdir(parents=True)
    for name, new_name in (
        ("2019-02.csv", "2019-02 (a+b).csv"),
        ("2019-01.csv", "2019-01.csv"),
    ):
        (example / "raw" / name).rename(landing_dir / new_name)
        for _ in range(2):
            run("stream-ingest", raw_root=landing_dir.parent, output=tmp_path / "job")
    assert_same_rows(
        store.trips.read().groupBy("source_file", "month").count(),
        [
            ("raw/2019-01.csv", 12, 1),
            ("raw/2019-01.csv", 1, 9),
            ("raw/2019-01.csv", 2, 1),
            ("raw/2019-02 (a+b).csv", 1, 1),
            ("raw/2019-02 (a+b).csv", 2, 1),
        ],
    )
    assert_same_rows(
        store.quarantine.read().select("reason"), [("malformed",), ("no_pickup",)]
    )


def test_stream_command_joins_zone_lookup(spark, example, tmp_path):
    trips = [make_trip(pu=4), make_trip(pu=5), make_trip(pu=1), make_trip(pu=99)]
    create_df(spark, trips).write.parquet(f"{tmp_path}/inbox")
    paths = {"inbox": tmp_path / "inbox", "output": tmp_path / "job"}
    with pytest.raises(SystemExit, match="--zone-file"):
        run("stream", "leaderboard", **paths)
    run("stream", "leaderboard", zone_file=example / "zones.csv", **paths)
    leaderboard_df = spark.read.parquet(f"{tmp_path}/job/leaderboard").drop("edition")
    assert_same_rows(
        leaderboard_df, [(2025, 2, 1, "Docks", 2), (2025, 2, 2, "Market", 1)]
    )


def test_merge_files_merges_new_files_incrementally(spark, tmp_path):
    january = [make_trip("2025-01-10 08:00:00")]
    february = [
        make_trip(),
        make_trip("2025-01-20 08:00:00", source_file="raw/2025-02.csv"),
    ]
    for index, trips in enumerate([january, january + february]):
        data_dir = write_data_dir(tmp_path / f"data{index}", trips=trips)
        run("merge-files", data_dir=data_dir, output=tmp_path / "routes")
    routes_df = spark.read.parquet(f"{tmp_path}/routes")
    assert_same_rows(
        routes_df.select("month", "own_rows", "late_rows"), [(1, 1, 1), (2, 1, 0)]
    )


def test_backfill_and_resend_commands(spark, tmp_path, capsys):
    data_dir = write_data_dir(
        tmp_path,
        trips=[make_trip("2025-01-10 08:00:00"), make_trip(), make_trip()],
        trip_resends=[make_trip(delivered_at=at("2025-03-05"), total_amount=7.5)],
        run_requests=[(1, date(2025, 2, 9)), (2, date(2025, 6, 1))],
    )
    run("backfill", data_dir=data_dir, output=tmp_path / "loaded")
    results = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    assert [result["status"] for result in results] == ["loaded", "missing"]
    assert spark.read.parquet(f"{tmp_path}/loaded").count() == 2

    run("rerun-resent", data_dir=data_dir, output=tmp_path / "routes")
    routes_df = spark.read.parquet(f"{tmp_path}/routes")
    assert_same_rows(routes_df.select("month", "total_revenue"), [(1, 12.0), (2, 7.5)])


def test_query_command_filters_to_requested_month(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path, trips=[make_trip("2024-02-29 23:59:59"), make_trip()]
    )
    run(
        "query",
        "daily_trips",
        data_dir=data_dir,
        month="2024-02",
        output=tmp_path / "result",
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/result")) == [
        (date(2024, 2, 29), 1)
    ]


def test_full_history_queries_reject_month_argument():
    with pytest.raises(ValueError, match="monthly_kpi_trend"):
        bind_month(discover_queries()["monthly_kpi_trend"], JANUARY)


def test_list_command_describes_every_query(capsys):
    run("list")
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()
    assert all(description.endswith(".") for description in descriptions.values())
