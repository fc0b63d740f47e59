"""Test helpers for building small synthetic corpora."""

import random
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import create_arrow_table, create_df
from tripmart.llm.tables import SCHEMAS

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouä"]
_FUNCTION_WORDS = ["the", "of", "and", "a", "to", "in", "is"]

# Names that collide with the operators' temporary columns or need escaping in expressions.
CONFLICTING_COLUMNS = [
    "key",
    "key_",
    "found",
    "Value",
    "id",
    "node",
    "content",
    "position",
    "a.b",
    "x`y",
]


def words(rng, count):
    def generate_word():
        if rng.random() < 0.3:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))

    return [generate_word() for _ in range(count)]


def make_sentence(seed, word_count=60):
    """Generate a deterministic sentence that is distinct for each seed."""
    return " ".join(words(random.Random(seed), word_count)).capitalize() + "."


def table(spark, rows, schema="doc_id BIGINT, text STRING"):
    return create_df(spark, rows, StructType.fromDDL(schema))


def create_docs_df(spark, texts):
    return table(spark, list(enumerate(texts)))


def to_string_array(*texts):
    return pa.array(texts, pa.string())


def with_conflicting_columns(df, *extra_columns):
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns`` to ``df`` as literal columns."""
    return df.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_extra_columns_preserved(df):
    actual = df.toArrow()
    assert len(set(actual.column_names)) == actual.num_columns
    assert all(
        set(actual[name].to_pylist()) == {"extra"} for name in CONFLICTING_COLUMNS
    )


def write_corpus(data_dir, **tables):
    """Write the corpus tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        arrow_table = create_arrow_table(
            tables.get(name, []), StructType.fromDDL(schema)
        )
        pq.write_table(arrow_table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def read_rows(data_dir, table_name, *columns):
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))


def query_corpus(data_dir, query):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def reference_components(num_nodes, edges):
    """Return each node's id, its degree and the minimum id in its connected component."""
    labels = list(range(num_nodes))
    degrees = Counter(node for edge in edges for node in edge)
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return [(node, degrees[node], labels[node]) for node in range(num_nodes)]
