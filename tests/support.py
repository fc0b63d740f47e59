"""Helpers for building small test inputs and comparing results."""

import io
import math
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tripmart import schemas

TABLE_SCHEMAS = {
    "trips": schemas.TRIPS,
    "trip_resends": schemas.TRIP_RESENDS,
    "trip_csv_lines": schemas.TRIP_LINES,
    "zone_lookup": schemas.ZONES,
    "zone_csv_lines": schemas.ZONE_LINES,
    "run_requests": schemas.RUN_REQUESTS,
}


def at(text):
    return datetime.fromisoformat(text)


def make_trip(pickup="2025-02-03 08:00:00", pu=1, do=2, seconds=600, **overrides):
    """Build a valid trip whose source file matches its pickup month. Keyword arguments override columns."""
    start = at(pickup) if isinstance(pickup, str) else pickup
    return {
        "source_file": f"raw/{start:%Y-%m}.csv" if start else "raw/2025-02.csv",
        "vendorid": 1,
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": start + timedelta(seconds=seconds) if start else None,
        "passenger_count": 1,
        "trip_distance": 2.0,
        "rate_code": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": pu,
        "dolocationid": do,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.0,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "total_amount": 12.0,
    } | overrides


def create_arrow_table(rows, schema):
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(spark, rows, schema=schemas.TRIPS):
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_data_dir(folder, **tables):
    """Write all input tables as Parquet, leaving unspecified ones empty, and return the directory path."""
    Path(folder).mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def write_lines(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path)


def get_parquet_mtimes(folder):
    """Map each Parquet file under ``folder`` to its modification time, for detecting rewrites."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


@contextmanager
def setting(spark, key, value):
    """Temporarily set a Spark session config value, restoring the previous state on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def get_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def sql(data_dir, text):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(text).to_arrow_table()


def collect_rows(result):
    """Return the rows of a DataFrame or Arrow table as tuples, preserving order."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows):
    def sort_key(row):
        return [(v is None, round(v, 6) if isinstance(v, float) else v) for v in row]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected, exact=()):
    """Assert that rows match in any order. Floats use a tolerance, except at column indices in ``exact``."""
    actual, expected = (
        r if isinstance(r, list) else collect_rows(r) for r in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        for index, (actual_value, expected_value) in enumerate(
            zip(actual_row, expected_row, strict=True)
        ):
            is_close = (
                isinstance(actual_value, float)
                and isinstance(expected_value, float)
                and index not in exact
                and math.isclose(
                    actual_value, expected_value, rel_tol=1e-11, abs_tol=1e-12
                )
            )
            assert (
                actual_value == expected_value or is_close
            ), f"{actual_row} != {expected_row}"
