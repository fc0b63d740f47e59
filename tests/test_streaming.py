"""Tests that streaming jobs match batch results despite out-of-order data and restarts."""

import os
import random
from dataclasses import replace
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    sql,
    make_trip,
)
from tripmart.schemas import BIGINT, PICKUP, TRIPS, schema
from tripmart.sinks.stream_tables import AppendTable
from tripmart.sources.tables import read_zones
from tripmart.statements import load_sql
from tripmart.streaming.demand import busy_spells_job, demand_windows_job
from tripmart.streaming.job import StreamJob, read_trip_stream
from tripmart.streaming.raw_files import raw_ingest_job
from tripmart.streaming.repeats import PAYMENTS, dedup_job, refund_pairs_job
from tripmart.streaming.replay import replay_trips
from tripmart.streaming.totals import (
    daily_report_job,
    leaderboard_job,
    route_totals_job,
)

JOBS = {
    "stream_route_month": route_totals_job,
    "stream_daily_report": daily_report_job,
    "stream_top_zones": leaderboard_job,
    "stream_zone_demand_windows": demand_windows_job,
    "stream_busy_spells": busy_spells_job,
    "stream_trip_dedup": dedup_job,
    "stream_refund_pairs": refund_pairs_job,
}


def make_shuffled_batches(data_dir, num_batches):
    trips = pq.read_table(f"{data_dir}/trips.parquet")
    indices = random.Random(3).sample(range(len(trips)), len(trips))
    return [trips.take(indices[start::num_batches]) for start in range(num_batches)]


def crash_before_commit(job):
    """Fail the job after it writes its next micro-batch but before Spark commits that batch."""

    def write_and_crash(batch_df, batch_id):
        job.write_batch(batch_df, batch_id)
        raise ConnectionError("lost before the commit")

    with pytest.raises(StreamingQueryException, match="lost before the commit"):
        replace(job, write_batch=write_and_crash).catch_up()


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_after_out_of_order_data_and_retry(
    spark, awkward_dir, tmp_path, name
):
    build, input_dir = JOBS[name], tmp_path / "inbox"
    if build in (daily_report_job, leaderboard_job):
        build = partial(build, zones=read_zones(spark, awkward_dir))

    def create_job():
        return build(read_trip_stream(spark, str(input_dir)), f"{tmp_path}/job")

    input_dir.mkdir()
    first_batch, second_batch, backdated_batch = make_shuffled_batches(awkward_dir, 3)
    pq.write_table(first_batch, input_dir / "first.parquet")
    create_job().catch_up()
    pq.write_table(second_batch, input_dir / "second.parquet")
    crash_before_commit(create_job())
    pq.write_table(backdated_batch, input_dir / "archived.parquet")
    os.utime(input_dir / "archived.parquet", (1e9, 1e9))
    create_job().catch_up()
    assert_same_rows(
        create_job().read(), sql(awkward_dir, load_sql(f"streaming/{name}"))
    )


@pytest.mark.parametrize("build, stored", [(dedup_job, 3), (refund_pairs_job, 2)])
def test_single_day_batch_reads_only_its_own_partition(spark, tmp_path, build, stored):
    def ingest_trips(name, *trips):
        pq.write_table(
            create_arrow_table(trips, TRIPS), tmp_path / f"inbox/{name}.parquet"
        )
        job = build(read_trip_stream(spark, f"{tmp_path}/inbox"), f"{tmp_path}/job")
        job.catch_up()
        return job

    (tmp_path / "inbox").mkdir()
    ingest_trips(
        "first", make_trip("2025-02-03 23:59:59"), make_trip("2025-02-04 00:00:00")
    )
    (other_day_file,) = tmp_path.glob("job/*/day=2025-02-04/*/*.parquet")
    original_bytes = other_day_file.read_bytes()
    # Corrupt the file so that the batch fails if it reads it.
    other_day_file.write_bytes(bytes(len(original_bytes)))
    late_trips = [
        make_trip("2025-02-03 23:59:59", total_amount=amount)
        for amount in (12.0, -12.0)
    ]
    job = ingest_trips("second", *late_trips)
    other_day_file.write_bytes(original_bytes)
    assert job.read().count() == stored


def create_payments_df(spark, source_file, *amounts, **overrides):
    rows = [
        make_trip(source_file=source_file, total_amount=amount, **overrides)
        for amount in amounts
    ]
    return create_df(spark, rows)


def run_pairing_batch(payments_df, path, batch_id):
    job = refund_pairs_job(payments_df, str(path))
    job.write_batch(job.rows, batch_id)
    return job.read().select("amount", "charge_file", "refund_file")


def test_payment_batch_is_read_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    payments_df = (
        create_payments_df(spark, "a", 12.0, -12.0, 7.0)
        .coalesce(1)
        .mapInArrow(count_rows, TRIPS)
    )
    assert_same_rows(run_pairing_batch(payments_df, tmp_path, 0), [(12.0, "a", "a")])
    assert rows_read.value == 3


def test_late_charge_matches_refund_without_reading_earlier_charges(spark, tmp_path):
    run_pairing_batch(create_payments_df(spark, "a", 7.0), tmp_path, 0)
    (earlier_charges_file,) = tmp_path.glob("*/day=*/*/*.parquet")
    run_pairing_batch(create_payments_df(spark, "b", -12.0), tmp_path, 1)
    # Corrupt the file so that the batch fails if it reads it.
    earlier_charges_file.write_bytes(bytes(earlier_charges_file.stat().st_size))
    assert_same_rows(
        run_pairing_batch(create_payments_df(spark, "c", 12.0), tmp_path, 2),
        [(12.0, "c", "b")],
    )


def test_pairs_duplicates_once_each_and_skips_null_keys_and_invalid_amounts(
    spark, tmp_path
):
    assert_same_rows(
        run_pairing_batch(
            create_payments_df(spark, "a", 5.0, -5.0, vendorid=None), tmp_path, 0
        ),
        [],
    )
    run_pairing_batch(
        create_payments_df(spark, None, 5.0, 5.0, -5.0, 0.0, -0.0, None, float("nan")),
        tmp_path,
        1,
    )
    expected = [
        *[(5.0, None, None), (5.0, None, "b")] * 2,
        (5.0, "b", None),
        (5.0, "b", "b"),
    ]
    assert_same_rows(
        run_pairing_batch(create_payments_df(spark, "b", 5.0, -5.0), tmp_path, 2),
        expected,
    )


def test_job_resumes_from_combined_charge_and_refund_table(spark, tmp_path):
    combined_table = AppendTable(
        spark, f"{tmp_path}/payments", schema(PAYMENTS, copies=BIGINT)
    )
    combined_table.append(
        create_payments_df(spark, "a", 7.0, -12.0).selectExpr("*", "1L AS copies"), 0
    )
    pairs_df = run_pairing_batch(
        create_payments_df(spark, "b", -7.0, 12.0), tmp_path, 1
    )
    assert_same_rows(pairs_df, [(7.0, "a", "b"), (12.0, "b", "a")])


def test_job_uses_requested_state_partition_count(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        create_arrow_table([make_trip()], TRIPS), tmp_path / "inbox/only.parquet"
    )
    original_conf = spark.conf.getAll
    job = route_totals_job(
        read_trip_stream(spark, f"{tmp_path}/inbox"), f"{tmp_path}/job", 11
    )
    job.catch_up()
    assert len(list(tmp_path.glob("job/checkpoint/state/0/[0-9]*"))) == 11
    assert spark.conf.getAll == original_conf


def test_raw_ingest_batch_retry_is_idempotent(spark, example, tmp_path):
    job = raw_ingest_job(spark, str(example), f"{tmp_path}/job", files_per_batch=1)
    crash_before_commit(job)
    job.catch_up()
    assert job.read().count() == 13


@pytest.mark.parametrize("file_count, in_place", [(1, False), (6, True)])
def test_replay_runs_three_batches_with_one_restart(
    spark, awkward_dir, tmp_path, file_count, in_place
):
    chunks = make_shuffled_batches(awkward_dir, file_count)
    batches = []
    start_batch_ids = []
    (tmp_path / "trips.parquet").mkdir()
    for index, chunk in enumerate(chunks):
        pq.write_table(chunk, tmp_path / f"trips.parquet/{index}.parquet")

    def create_recording_job(trips_df, path):
        assert trips_df.columns == [PICKUP]
        start_batch_ids.append(len(batches))
        files_df = trips_df.select("_metadata.file_path")
        return StreamJob(
            path, files_df, lambda df, _: batches.append(df.collect()), list
        )

    replay_trips(spark, str(tmp_path), [], create_recording_job)
    assert (len(batches), start_batch_ids) == (3, [0, 1])
    assert sum(map(len, batches)) == sum(
        len(chunk[PICKUP].drop_null()) for chunk in chunks
    )
    assert {
        "/trips.parquet/" in row.file_path for batch in batches for row in batch
    } == {in_place}
