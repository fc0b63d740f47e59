"""Check that every query with a reference SQL file returns the same result as that SQL."""

import re
from importlib.resources import files

import pytest

from tests.support import assert_same_rows, get_query_plan, collect_rows, sql
from tripmart.queries import discover_queries
from tripmart.statements import load_sql

QUERIES = {
    f"{query.__module__.split('.')[1]}/{name}": query
    for name, query in discover_queries().items()
}
QUERIES_WITH_SQL = [
    name for name in QUERIES if files("tripmart").joinpath(f"{name}.sql").is_file()
]

SLOW_OPERATORS = "CartesianProduct|NestedLoopJoin|EvalPython"
# Monetary amounts must match exactly, with no floating-point tolerance.
MONEY_COLUMNS = {
    "total_revenue",
    "revenue",
    "previous_revenue",
    "revenue_delta",
    "pickup_revenue",
    "report_revenue",
    "excess_amount",
    "fare_limit",
    "reported_revenue",
    "net_revenue",
}
ORDERED_QUERIES = [
    "reports/daily_trips",
    "reports/daily_revenue",
    "reports/hourly_trips",
    "reports/busiest_pickup_zones",
    "reports/dow_hour_heatmap",
    "reports/top_revenue_zones",
    "reports/top_trip_zones",
    "reports/top_zones_day_type_split",
    "reports/mondays",
]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    result_df = QUERIES[name](spark, data_dir)
    assert not re.search(SLOW_OPERATORS, get_query_plan(result_df))
    actual = result_df.toArrow()
    expected = sql(data_dir, load_sql(name))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    exact_indices = [
        index
        for index, column in enumerate(actual.column_names)
        if column in MONEY_COLUMNS
    ]
    assert_same_rows(actual, expected, exact_indices)
    if name in ORDERED_QUERIES:
        assert collect_rows(actual) == collect_rows(expected)
