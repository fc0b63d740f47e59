"""The monthly run can be repeated, broken off and resumed without losing or doubling anything."""

from collections import Counter
from datetime import date, timedelta
from functools import wraps

import pytest

from tests.example import FEBRUARY_LINE, HEADER, JANUARY_LINES
from tests.support import (
    assert_same_rows,
    get_parquet_mtimes,
    collect_rows,
    write_lines,
)
from tripmart.periods import Month
from tripmart.plans.monthly_run import MonthlyRun, run_month
from tripmart.plans.recovery_drill import reconcile_warehouse
from tripmart.plans.report_job import read_reports
from tripmart.plans.steps import IMMEDIATE_RETRY, RetryPolicy
from tripmart.plans.warehouse import Warehouse
from tripmart.runtime.scratch import unique_name
from tripmart.sinks.lookup_database import scratch_lookup_table

JANUARY = date(2019, 1, 1)
FEBRUARY = date(2019, 2, 1)
EXPECTED_INVENTORY = [(2019, 1, 9, 7, 7, 9, 85.5), (2019, 2, 1, 1, 1, 1, 5.5)]
STEPS = (
    "store_trips",
    "store_route_totals",
    "load_catalog",
    "publish_lookup",
    "write_reports",
)


@pytest.fixture
def house(spark, tmp_path):
    return Warehouse(
        spark, f"{tmp_path}/house", unique_name("rides"), scratch_lookup_table(spark)
    )


@pytest.fixture
def run(house, example):
    def start(run_date, run_id=None, retry=IMMEDIATE_RETRY):
        return run_month(
            house, run_date, str(example), f"{example}/zones.csv", run_id, retry
        )

    return start


def spy_on_steps(monkeypatch, failing):
    """Count the tries of each step. Those in ``failing`` do their work and then raise."""
    tries = Counter()

    def watched(step):
        @wraps(step)
        def attempt(self):
            tries[step.__name__] += 1
            counts = step(self)
            if step.__name__ in failing:
                raise ConnectionError(step.__name__)
            return counts

        return attempt

    for name in STEPS:
        monkeypatch.setattr(MonthlyRun, name, watched(getattr(MonthlyRun, name)))
    return tries


def test_a_month_leaves_the_files_of_other_months_alone(house, run):
    run(JANUARY)
    january_files = get_parquet_mtimes(house.root)
    run(FEBRUARY)
    run(FEBRUARY, run_id="once more")
    assert january_files.items() <= get_parquet_mtimes(house.root).items()
    assert_same_rows(reconcile_warehouse(house), EXPECTED_INVENTORY)


@pytest.mark.parametrize("step", STEPS)
def test_a_restart_repeats_only_the_step_that_failed(house, run, monkeypatch, step):
    failing = {step}
    tries = spy_on_steps(monkeypatch, failing)
    with pytest.raises(ConnectionError, match=step):
        run(JANUARY, retry=RetryPolicy(retries=0))
    assert bool(get_parquet_mtimes(house.report_root)) == (step == "write_reports")

    failing.clear()
    summary = run(JANUARY)
    assert run(JANUARY) == summary
    assert tries == Counter([*STEPS, step])
    assert collect_rows(reconcile_warehouse(house)) == EXPECTED_INVENTORY[:1]


def test_a_step_is_tried_three_times_five_minutes_apart(monkeypatch):
    waits, tries = [], []
    monkeypatch.setattr("tripmart.plans.steps.sleep", waits.append)

    def step():
        tries.append(len(waits))
        raise ConnectionError

    with pytest.raises(ConnectionError):
        RetryPolicy().run("step", step)
    assert (tries, waits) == ([0, 1, 2], [300, 300])


def test_a_file_that_lands_during_the_wait_is_found(run, example, monkeypatch):
    def deliver(_):
        write_lines(
            example / "raw/2019-03.csv", HEADER, FEBRUARY_LINE.replace("-02-", "-03-")
        )

    with pytest.raises(FileNotFoundError):
        run(date(2019, 3, 1))
    monkeypatch.setattr("tripmart.plans.steps.sleep", deliver)
    summary = run(date(2019, 3, 1), retry=RetryPolicy(delay=timedelta(hours=1)))
    assert summary["store_trips"]["accepted"] == 1


def test_a_new_delivery_without_valid_trips_empties_the_month(
    spark, house, run, example
):
    run(JANUARY)
    write_lines(example / "raw/2019-01.csv", HEADER, JANUARY_LINES[-1])
    run(JANUARY, run_id="resent")
    assert (
        spark.table(house.trip_table).count()
        == spark.table(house.route_table).count()
        == 0
    )
    assert read_reports(spark, house.report_root, Month.of(JANUARY)).count() == 0
    assert house.records.quarantine.read().count() == 1
