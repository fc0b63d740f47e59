"""Labelled text spans, each with a kind, a start and an exclusive end offset in code points."""

from collections.abc import Iterable
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, transform

SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def spans_to_arrow(spans_per_text: Iterable[list[Span]]) -> pa.Array:
    return pa.array(list(spans_per_text), _ARROW_SPANS_TYPE)


def filter_spans_by_kind(spans: Column | str, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column | str) -> Column:
    """Format spans as a single string, such as ``email:4:19,card:30:46``."""
    entries = transform(
        spans, lambda span: concat_ws(":", *(span[f] for f in Span._fields))
    )
    return array_join(entries, ",")
