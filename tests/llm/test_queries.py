"""Test the built-in corpus queries against their reference SQL and on empty tables."""

from importlib.resources import files

import pytest

from tests.llm.support import query_corpus, table, write_corpus
from tests.support import assert_same_rows
from tripmart.llm import queries
from tripmart.llm.spans import SPANS_TYPE
from tripmart.queries import get_module_queries
from tripmart.statements import load_sql

QUERIES = get_module_queries(queries)
QUERIES_WITH_SQL = [
    name for name in QUERIES if files("tripmart.llm").joinpath(f"{name}.sql").is_file()
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, name):
    actual = QUERIES[name](spark, sample_dir).toArrow()
    expected = query_corpus(sample_dir, load_sql(f"llm/{name}"))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, name):
    assert QUERIES[name](spark, write_corpus(tmp_path)).collect() == []


def test_personal_data_report_is_empty_for_empty_inputs(spark):
    examples_df = table(spark, [], f"text STRING, spans {SPANS_TYPE}")
    assert queries.personal_data_report(table(spark, []), examples_df).collect() == []
