"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import SparkSession

from tripmart.periods import DateRange, Month
from tripmart.plans import compaction, corrections
from tripmart.plans.ingest import ingest_raw_files
from tripmart.plans.insight_job import write_insights
from tripmart.plans.lookup_jobs import publish_zone_file
from tripmart.plans.month_loads import BACKFILL_SCHEMA, backfill
from tripmart.plans.monthly_run import run_month
from tripmart.plans.release_gate import MIN_PERCENT, ReleaseGate, union_deliveries
from tripmart.plans.report_job import write_reports
from tripmart.plans.route_jobs import build_route_totals
from tripmart.plans.steps import DEFAULT_RETRY, RetryPolicy
from tripmart.plans.warehouse import Warehouse
from tripmart.queries import bind_month, discover_queries
from tripmart.runtime.scratch import materialize
from tripmart.runtime.session import build_session
from tripmart.sinks import lookup_database
from tripmart.sinks.month_tables import MonthTable
from tripmart.sources.tables import read_resends, read_run_requests, read_trips
from tripmart.sources.zone_csv import read_zone_csv
from tripmart.streaming.demand import busy_spells_job, demand_windows_job
from tripmart.streaming.job import StreamJob, read_trip_stream
from tripmart.streaming.raw_files import raw_ingest_job
from tripmart.streaming.repeats import dedup_job, refund_pairs_job
from tripmart.streaming.totals import (
    daily_report_job,
    leaderboard_job,
    route_totals_job,
)

# Streaming jobs that read trip Parquet files. Those in ZONE_STREAMS also need the zone lookup.
TRIP_STREAMS = {
    "route-totals": route_totals_job,
    "demand-windows": demand_windows_job,
    "busy-spells": busy_spells_job,
    "dedup": dedup_job,
    "refund-pairs": refund_pairs_job,
}
ZONE_STREAMS = {"daily-report": daily_report_job, "leaderboard": leaderboard_job}


def _create_catalog_session() -> SparkSession:
    """Create a session with a persistent catalog and attach the lookup database, if configured."""
    spark = build_session(lasting_catalog=True)
    lookup_database.attach_catalog(spark)
    return spark


def _run_month(args: Namespace) -> None:
    """Run the monthly pipeline from raw file to reports, or resume an interrupted run."""
    lookup_table = (
        args.lookup_table or f"{args.database}.{lookup_database.LOOKUP_TABLE}"
    )
    warehouse = Warehouse(
        _create_catalog_session(), args.warehouse, args.database, lookup_table
    )
    retry = RetryPolicy(args.retries, timedelta(seconds=args.retry_seconds))
    summary = run_month(
        warehouse, args.run_date, args.raw_root, args.zone_file, args.run_id, retry
    )
    print(json.dumps(summary))


def _write_route_totals(args: Namespace) -> None:
    """Aggregate raw CSV files into monthly route totals, overwriting existing output."""
    build_route_totals(build_session(), args.input, args.output)


def _ingest(args: Namespace) -> None:
    """Load all raw files into trip and quarantine tables, overwriting existing output."""
    ingest_raw_files(build_session(), args.raw_root, args.output)


def _write_insights(args: Namespace) -> None:
    """Write the four insight tables for a date range of raw trips."""
    date_range = DateRange(args.first, args.last)
    write_insights(build_session(), args.input, args.zone_file, date_range, args.output)


def _write_reports(args: Namespace) -> None:
    """Write a month's five reports from a catalog trip table and a lookup table."""
    write_reports(
        _create_catalog_session(),
        args.month,
        args.trip_table,
        args.lookup_table,
        args.output,
    )


def _publish_lookup(args: Namespace) -> None:
    """Overwrite the lookup table with the records from a zone file."""
    publish_zone_file(_create_catalog_session(), args.zone_file, args.lookup_table)


def _backfill(args: Namespace) -> None:
    """Backfill the months in a data directory's run requests and print each request's outcome."""
    spark = build_session()
    table = MonthTable(spark, args.output, BACKFILL_SCHEMA, regroup=False)
    requests = read_run_requests(spark, args.data_dir)
    trips = read_trips(spark, args.data_dir)
    for outcome in backfill(requests, trips, table).orderBy("run_id").toLocalIterator():
        print(json.dumps(outcome.asDict()))


def _rerun_resent(args: Namespace) -> None:
    """Update route totals from each file's latest delivery, running the initial load if needed."""
    spark = build_session()
    table = MonthTable(spark, args.output, corrections.DELIVERED_TOTALS_SCHEMA)
    if table.read().isEmpty():
        corrections.write_initial_deliveries(
            read_trips(spark, args.data_dir), args.output
        )
    corrections.overwrite_resent_months(table, read_resends(spark, args.data_dir))


def _merge_files(args: Namespace) -> None:
    """Merge new files into the route aggregates, assigning late rows to their pickup months."""
    spark = build_session()
    arrivals = materialize(
        corrections.arrivals(read_trips(spark, args.data_dir)), "arrivals"
    )
    corrections.merge_files(
        MonthTable(spark, args.output, corrections.MERGED_AGGREGATE_SCHEMA), arrivals
    )


def _release(args: Namespace) -> None:
    """Publish new deliveries through the release gate, holding back truncated ones."""
    spark = build_session()
    gate = ReleaseGate(spark, args.output, args.min_percent)
    trips = read_trips(spark, args.data_dir)
    resends = read_resends(spark, args.data_dir)
    gate.handle(union_deliveries(trips, resends))
    for decision in gate.decisions().orderBy("source_file", "delivered_at").collect():
        print(json.dumps(decision.asDict(), default=str))


def _compact(args: Namespace) -> None:
    """Compact trip table months with too many files, oversized files or overlapping time ranges."""
    spark = build_session()
    schema = spark.read.parquet(args.table, mergeSchema=True).schema
    table = MonthTable(spark, args.table, schema)
    print(json.dumps({"months_rewritten": compaction.compact(table, args.max_rows)}))


def _run_streaming_job(job: StreamJob, trigger_interval: str | None) -> None:
    if trigger_interval:
        job.start(trigger_interval).awaitTermination()
    else:
        job.catch_up()


def _run_stream(args: Namespace) -> None:
    """Incrementally update a table from the trip Parquet files that land in a directory."""
    if args.job in ZONE_STREAMS and not args.zone_file:
        raise SystemExit(f"{args.job} needs --zone-file")
    spark = build_session()
    trips = read_trip_stream(spark, args.inbox, args.files_per_batch)
    if args.job in ZONE_STREAMS:
        zones = materialize(read_zone_csv(spark, args.zone_file), "zones")
        job = ZONE_STREAMS[args.job](trips, args.output, zones)
    else:
        job = TRIP_STREAMS[args.job](trips, args.output)
    num_partitions = args.state_partitions or job.state_partitions
    _run_streaming_job(replace(job, state_partitions=num_partitions), args.every)


def _stream_ingest(args: Namespace) -> None:
    """Append raw files that have landed since the last run to the trip and quarantine tables."""
    job = raw_ingest_job(
        build_session(), args.raw_root, args.output, args.files_per_batch
    )
    _run_streaming_job(job, args.every)


def _run_query(args: Namespace) -> None:
    """Run a predefined query on a data directory, and show its result or write it as Parquet."""
    query = discover_queries()[args.name]
    if args.month:
        query = bind_month(query, args.month)
    result = query(build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _list_queries(_: Namespace) -> None:
    """List the predefined queries with their descriptions."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tripmart", description="Monthly ride reporting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *required: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required:
            subparser.add_argument(option, required=True)
        return subparser

    monthly = add_command(
        "run-month", _run_month, "--raw-root", "--zone-file", "--warehouse"
    )
    monthly.add_argument("--run-date", required=True, type=date.fromisoformat)
    monthly.add_argument("--database", default="rides")
    monthly.add_argument("--lookup-table", help="default: a table in --database")
    monthly.add_argument(
        "--run-id", help="default: the run date; a new id starts afresh"
    )
    monthly.add_argument("--retries", type=int, default=DEFAULT_RETRY.retries)
    monthly.add_argument(
        "--retry-seconds", type=float, default=DEFAULT_RETRY.delay.total_seconds()
    )

    add_command("route-totals", _write_route_totals, "--input", "--output")
    add_command("ingest", _ingest, "--raw-root", "--output")

    insights = add_command(
        "insights", _write_insights, "--input", "--zone-file", "--output"
    )
    insights.add_argument("--first", required=True, type=date.fromisoformat)
    insights.add_argument("--last", required=True, type=date.fromisoformat)

    reports = add_command(
        "reports", _write_reports, "--trip-table", "--lookup-table", "--output"
    )
    reports.add_argument("--month", required=True, type=Month.parse, metavar="YYYY-MM")

    add_command("publish-lookup", _publish_lookup, "--zone-file", "--lookup-table")

    add_command("backfill", _backfill, "--data-dir", "--output")
    add_command("rerun-resent", _rerun_resent, "--data-dir", "--output")
    add_command("merge-files", _merge_files, "--data-dir", "--output")

    release = add_command("release", _release, "--data-dir", "--output")
    release.add_argument("--min-percent", type=float, default=MIN_PERCENT)
    compact = add_command("compact", _compact, "--table")
    compact.add_argument("--max-rows", type=int, default=compaction.MAX_FILE_ROWS)

    stream = add_command("stream", _run_stream, "--inbox", "--output")
    stream.add_argument("job", choices=[*TRIP_STREAMS, *ZONE_STREAMS])
    stream.add_argument("--zone-file")
    stream.add_argument(
        "--state-partitions", type=int, help="fixed for good by the first start"
    )
    for streaming in (
        stream,
        add_command("stream-ingest", _stream_ingest, "--raw-root", "--output"),
    ):
        streaming.add_argument(
            "--every", help='such as "5 minutes"; default: catch up and stop'
        )
        streaming.add_argument(
            "--files-per-batch", type=int, help="default: all that are waiting"
        )

    query = add_command("query", _run_query, "--data-dir")
    query.add_argument("name", choices=list(discover_queries()), metavar="name")
    query.add_argument("--month", type=Month.parse, metavar="YYYY-MM")
    query.add_argument("--output", help="a folder that doesn't exist yet")

    add_command("list", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tripmart").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    args.run(args)
